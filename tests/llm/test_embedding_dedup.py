from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm.embedding_dedup import NeighbourDescent
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, table

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "node": pa.string()}
)
EMBEDDING_DIM = 24


def embeddings(spark, vectors):
    return table(
        spark, ({"vec_id": i, "embedding": vector} for i, vector in vectors), SCHEMA
    )


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= direction * (orthogonal @ direction)
    return cosine * direction + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = list(rng.normal(size=(700, EMBEDDING_DIM)))
    neighbours = [
        make_vector_at_cosine(base[i], (0.8999, 0.9001, 0.95)[i % 3], rng)
        for i in range(60)
    ]
    # Two dense clusters that saturate their neighbour lists but still connect, plus a sparser one.
    nearby_centre = make_vector_at_cosine(base[100], 0.93, rng)
    clusters = [
        make_vector_at_cosine(centre, 0.999, rng)
        for centre in (base[100], nearby_centre)
        for _ in range(70)
    ]
    clusters += [make_vector_at_cosine(base[101], 0.95, rng) for _ in range(50)]
    copies = [base[102]] * 40 + [3 * base[102], -base[102], base[100], base[103][:-1]]
    invalid = [
        None,
        [],
        *[[0.0] * EMBEDDING_DIM, [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2,
    ]
    vectors = dict(
        enumerate(
            [*(v.tolist() for v in base + neighbours + clusters + copies), *invalid]
        )
    )

    graph = NeighbourDescent(bucket_size=64).search(embeddings(spark, vectors.items()))
    links = brute_force.cosine_links(vectors, 0.9)
    degrees = Counter(np.ravel(links))
    groups = brute_force.connected_components(vectors, links)
    expected = {i: (i, degrees[i], groups[i], groups[i] == i) for i in vectors}
    assert {
        i: tuple(row) for i, row in collect_by_id(graph.vectors, "vec_id").items()
    } == expected
    assert {(link.a, link.b) for link in graph.links.collect()} <= set(links)
    assert graph.recall >= 0.99


def test_descent_warns_on_low_recall_and_recovers_from_weak_projections(spark):
    points = np.random.default_rng(1).normal(size=(1_500, 5))
    df = embeddings(spark, enumerate(points.tolist()))
    weak_settings = {
        "threshold": 0.95,
        "bucket_size": 12,
        "projections_per_iteration": 1,
    }
    with pytest.warns(UserWarning, match="ended at a recall"):
        assert (
            NeighbourDescent(**weak_settings, max_iterations=1).search(df).recall < 0.7
        )
    graph = NeighbourDescent(**weak_settings).search(df)
    n_links = len(brute_force.cosine_links(dict(enumerate(points.tolist())), 0.95))
    assert graph.links.count() >= 0.99 * n_links


def test_handles_null_ids_duplicate_ids_and_extreme_magnitudes(spark):
    rows = [(4, [1e300, 0.0]), (4, [0.0, 1.0]), (None, [1e-300, 0.0]), (2, [0.0, 2.0])]
    actual = (
        NeighbourDescent()
        .search(embeddings(spark, [*rows, (None, None)]))
        .vectors.collect()
    )
    expected = [(4, 1, 4, True), (4, 1, 2, False), (None, 1, 4, False), (2, 1, 2, True)]
    assert Counter(map(tuple, actual)) == Counter([*expected, (None, 0, None, False)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0])]])
def test_table_without_valid_vectors_has_no_links(spark, rows):
    graph = NeighbourDescent().search(embeddings(spark, rows))
    assert sorted(map(tuple, graph.vectors.collect())) == [
        (i, 0, i, True) for i, _ in rows
    ]
    assert graph.links.isEmpty()
