from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from emberline.llm import shingles
from emberline.llm.graphs import components
from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.prefix_filters import Tile
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    perturb_text,
    prose,
    table,
)


def near_duplicate_texts() -> list[str | None]:
    """Generate a shuffled corpus of near-duplicates.

    Includes a large cluster near the similarity threshold, a chain of incremental edits, texts
    that share a passage, and exact duplicates.
    """
    chain = [prose(2, 120)]
    for seed in range(25):
        chain.append(perturb_text(chain[-1], 1, seed))
    texts = [
        *EDGE_CASE_TEXTS,
        *(perturb_text(prose(1, 150), seed % 7, seed) for seed in range(110)),
        *chain,
        *(f"{prose(3, 90)} {prose(100 + seed, seed)}" for seed in range(30)),
        *(prose(seed % 20) for seed in range(30)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_weight"),
    [(3, "0.9", 10**6), (5, "0.8", 6_000), (1, "1", 6_000)],
)
def test_groups_match_brute_force(spark, width, threshold, block_weight):
    texts = dict(enumerate(near_duplicate_texts()))
    join = JaccardJoin(width, float(threshold), block_weight=block_weight)
    actual = collect_by_id(join.groups(documents(spark, texts.values())))
    expected = brute_force.jaccard_groups(texts, width, threshold)
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    for doc_id, text in texts.items():
        assert actual[doc_id].n_shingles == len(brute_force.shingles(text, width))


def test_every_pair_option_links_all_similar_distinct_sets(spark):
    texts = near_duplicate_texts()
    first_ids = {}
    expected = []
    for doc_id, text in enumerate(texts):
        shingle_set = frozenset(brute_force.shingles(text, 5))
        if shingle_set and first_ids.setdefault(shingle_set, doc_id) != doc_id:
            expected.append((first_ids[shingle_set], doc_id, 1.0))
    for left, right in combinations(first_ids, 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            expected.append(
                (
                    first_ids[left],
                    first_ids[right],
                    len(left & right) / len(left | right),
                )
            )
    links = JaccardJoin(block_weight=20_000, every_pair=True).links(
        documents(spark, texts)
    )
    assert sorted(map(tuple, links.collect())) == sorted(expected)


@pytest.mark.parametrize("block_weight", [20_000, 10**6])
def test_counts_each_link_once_including_exact_duplicates(spark, block_weight):
    rows = list(enumerate(near_duplicate_texts()))
    rows += [
        rows[0],
        (1, prose(1, 150)),
        (1, perturb_text(prose(1, 150), 1, 999)),
        (None, prose(1, 150)),
    ]
    shingle_sets = [
        set() if doc_id is None else brute_force.shingles(text, 5)
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            sum(
                5 * len(left & right) >= 4 * len(left | right) > 0
                for right in shingle_sets
            )
            - any(left),
        )
        for (doc_id, _), left in zip(rows, shingle_sets, strict=True)
    ]
    docs = table(spark, ({"doc_id": doc_id, "text": text} for doc_id, text in rows))
    actual = (
        JaccardJoin(block_weight=block_weight).groups(docs, count_links=True).collect()
    )
    assert Counter((row.doc_id, row.n_links) for row in actual) == Counter(expected)


def test_count_links_handles_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, []), count_links=True).collect() == []


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in zip("aabb", (9, 10, 8, 9))
    ]
    links = JaccardJoin(width=1, threshold=0.9).links(documents(spark, texts))
    assert list(map(tuple, links.collect())) == [(0, 1, 0.9)]


@pytest.mark.parametrize("n_orders", [1, 4])
def test_prefix_filters_have_no_false_negatives(n_orders):
    rng = random.Random(n_orders)
    threshold = Fraction(3, 5)
    for _ in range(400):
        left, right = (set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(2))
        shingle_ids = np.array([*left, *right])
        indices = np.arange(2)
        sizes = np.array([len(left), len(right)])
        offsets = np.array([0, len(left), len(shingle_ids)])
        tile = Tile(sizes, indices, indices, shingle_ids, 2 + shingle_ids % 5, offsets)
        links = list(tile.links(threshold, n_orders))
        assert bool(links) == (
            Fraction(len(left & right), len(left | right)) >= threshold
        )


def test_counts_shingles_unique_to_each_document(spark):
    texts = near_duplicate_texts()
    docs = documents(spark, texts)
    shingle_sets = [brute_force.shingles(text, 3) for text in texts]
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    unshared_df = shingles.count_unshared_shingles(docs, 3, doc_freq.total())
    assert (
        unshared_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    actual = collect_by_id(
        shingles.with_set_digests(docs, 3)
        .join(unshared_df, "set_key", "left")
        .fillna(0)
    )
    for doc_id, doc_shingles in enumerate(shingle_sets):
        assert actual[doc_id].n_private == sum(
            doc_freq[shingle] == 1 for shingle in doc_shingles
        )


def test_drop_duplicates_keeps_one_row_per_group(spark):
    base, other = prose(1, 200), prose(2)
    rows = [
        (5, base),
        (3, perturb_text(base, 1, 0)),
        (9, base.upper()),
        (7, other),
        (7, other),
    ]
    rows += [(None, base), (11, None), (12, None)]
    docs = table(spark, ({"doc_id": doc_id, "text": text} for doc_id, text in rows))
    deduped_df = JaccardJoin().drop_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 7, None, 11, 12]
    )


@pytest.mark.parametrize("links_per_shard", [60, 10**6])
def test_connected_components_of_paths_stars_and_cycles(spark, links_per_shard):
    rng = random.Random(2)
    path = rng.sample(range(-100, 100), 150)
    edges = [*zip(path, path[1:]), *((999, 200 + leaf) for leaf in range(100))]
    edges += [(rng.randrange(400, 500), rng.randrange(500, 600)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [*edges, (7_000, 7_000), (None, 1)], "a long, b long"
    )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components(edges_df, links_per_shard).collect()) == sorted(
        expected.items()
    )
