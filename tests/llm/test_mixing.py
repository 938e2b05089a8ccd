from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from emberline.llm import mixing
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, table

# The two non-ASCII source names sort in opposite orders by code point and by UTF-16 code unit.
SOURCE_ROWS = {
    "": 40,
    "B": 3,
    "a": 900,
    "a b": 200,
    "z": 25,
    "～": 150,
    "😀": 300,
    None: 90,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = [source for source, n_rows in SOURCE_ROWS.items() for _ in range(n_rows)]
    rows = [
        {
            "doc_id": doc_id,
            "source": source,
            "text": "w " * int(rng.lognormvariate(3, 1)),
        }
        for doc_id, source in enumerate(sources)
    ]
    return table(
        spark, [*rows, *rows[:5], {"source": "empty"}, {"source": "z", "text": "no id"}]
    )


@pytest.fixture(scope="module")
def weights(docs):
    return mixing.assign_round_robin_weights(docs, (1, 2, 3))


@pytest.mark.parametrize("rows_per_cell", [4, mixing.ROWS_PER_CELL])
def test_sampled_size_is_within_one_document_of_source_target(
    docs, weights, rows_per_cell
):
    measured = mixing.measure_documents(docs)
    targets = mixing.compute_source_targets(measured, weights)
    rows_by_source = defaultdict(list)
    for row in mixing.sample_systematically(
        measured, targets, 1, rows_per_cell
    ).collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == docs.count()

    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    expected = brute_force.source_targets(sizes)
    assert sum(expected[source] == 3 * sizes[source] for source in sizes) > 2
    for source, rows in rows_by_source.items():
        rate = expected[source] / max(sizes[source], 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [expected[source]] * len(rows)
        )
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        max_doc_size = max(row["size"] for row in rows)
        assert abs(sum(row.taken for row in rows) - expected[source]) <= max_doc_size


def test_document_size_is_word_count(spark):
    measured = collect_by_id(
        mixing.measure_documents(documents(spark, EDGE_CASE_TEXTS))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert measured[doc_id]["size"] == len(brute_force.split_words(text))


def test_plan_depends_on_seed_but_not_on_partitioning(docs, weights):
    def collect_plan(df, seed):
        return Counter(mixing.plan_mix(df, weights, seed=seed).collect())

    assert (
        collect_plan(docs.repartition(5), 0)
        == collect_plan(docs, 0)
        != collect_plan(docs, 1)
    )


def test_mix_replicates_rows_as_planned_without_python_udfs(docs, weights):
    mixed_df = mixing.mix_sources(docs, weights)
    planned_copies = Counter()
    for row in mixing.plan_mix(docs, weights).collect():
        planned_copies[row.doc_id] += row.copies
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == +planned_copies
    assert set(rows) <= set(docs.collect())
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_targets_are_zero_for_unweighted_sources_and_capped_by_max_copies(spark, docs):
    weights = spark.createDataFrame(
        [("B", 1.0), ("z", 5.0), ("a", 0.0)], ["source", "weight"]
    )
    targets = mixing.compute_source_targets(
        mixing.measure_documents(docs), weights, max_copies=2
    )
    for row in targets.collect():
        assert row.target == (2 * row.source_size if row.source in ("B", "z") else 0)
