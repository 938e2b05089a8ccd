"""Tests for the built-in queries and pipeline on the provided tables, edge cases and empty input."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.llm import queries, sql
from emberline.llm.bin_completion import best_fit_decreasing
from emberline.plans.scratch import materialize
from tests.llm import brute_force, corpora
from tests.llm.corpora import collect_by_id, perturb_text, junk, prose

PER_DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.token_counts,
    queries.jaccard_groups,
    queries.source_mix,
    queries.quality_scores,
    queries.lm_scores,
    queries.languages,
    queries.repeat_cuts,
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """n_words kept Score size copies length piece ids start id version row key rank cell
    shingles set_key removed votes quality held_out n_tokens _row _fields _found a.b""".split()


def write_tables(directory, rows: list[dict]) -> str:
    docs = pa.Table.from_pylist(rows, corpora.SCHEMA)
    quality = pa.array([i % 2 for i in range(len(rows))], pa.int32())
    labels = pa.table({"doc_id": docs["doc_id"], "quality": quality})
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("extra", len(rows)))
    pq.write_table(docs, directory / "documents.parquet")
    pq.write_table(labels, directory / "labels.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), corpora.edge_case_rows())


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("none"), [])


@pytest.mark.parametrize("query", [*PER_DOCUMENT_QUERIES, queries.packed_pieces])
def test_query_returns_one_result_per_edge_case_row(spark, awkward_corpus, query):
    result = query(spark, awkward_corpus)
    rows = (
        result if query in PER_DOCUMENT_QUERIES else result.filter("piece = 0")
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.get("doc_id") for row in corpora.edge_case_rows()
    )
    null_columns = {
        name for row in rows for name, value in row.asDict().items() if value is None
    }
    assert null_columns <= {"doc_id", "component_id", "source"}
    assert not any("extra" in tuple(row) for row in rows)


@pytest.mark.parametrize("query", [*PER_DOCUMENT_QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_extra_columns_on_edge_cases(
    spark, awkward_corpus, name, stage
):
    docs = queries.load(spark, awkward_corpus)
    result = stage(spark, docs, awkward_corpus)
    assert result.dtypes == docs.dtypes
    assert {row[len(corpora.SCHEMA) :] for row in result.collect()} == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_each_pipeline_stage_produces_expected_output(spark):
    passage = prose(900, 52)
    texts = [
        *(prose(seed, 150) for seed in range(60)),
        *map(junk, range(9)),
        "too short",
    ]
    texts += [texts[0], perturb_text(texts[1], 2, 0)]
    texts += [f"{prose(901)}\n{passage}", f"{passage}|{prose(902)}"]
    rows = [
        {"doc_id": i, "text": t, "source": "ab"[i % 4 == 0]}
        for i, t in enumerate(texts)
    ]
    docs = corpora.table(spark, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), name)
        stage_outputs[name] = docs.collect()
    filtered, doc_deduped, substring_deduped, mixed, packed = stage_outputs.values()

    assert {row.doc_id for row in filtered} == {*range(60), 70, 71, 72, 73}
    assert {row.doc_id for row in doc_deduped} == {*range(60), 72, 73}
    expected = {i: texts[i] for i in (*range(60), 72)} | {73: f"|{prose(902)}"}
    assert {row.doc_id: row.text for row in substring_deduped} == expected
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    assert set(mixed) < set(substring_deduped)
    assert sum(row.source == "b" for row in mixed) / len(mixed) == pytest.approx(
        2 / 3, abs=0.03
    )
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, sql.BASE_QUALITY_COUNTS_SQL),
        (queries.jaccard_groups, sql.JACCARD_GROUPS_SQL),
    ],
    ids=["quality_verdicts", "jaccard_groups"],
)
def test_query_matches_reference_sql(spark, given_tables, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{given_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        actual = query(spark, given_tables).select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_repeat_cuts_counts_and_digest_match_brute_force(spark, given_tables):
    docs = queries.load(spark, given_tables).orderBy("doc_id").collect()
    masks = brute_force.repeated_byte_masks(
        [doc.text for doc in docs], 400, keep_first=False
    )
    actual = collect_by_id(queries.repeat_cuts(spark, given_tables))
    for doc, removal_mask in zip(docs, masks, strict=True):
        digest = hashlib.sha256(
            brute_force.kept_bytes(doc.text, removal_mask)
        ).hexdigest()
        counts = (
            len(removal_mask),
            removal_mask.sum(),
            len(brute_force.spans(removal_mask)),
        )
        assert actual[doc.doc_id][1:] == (*counts, digest)


def test_models_generalize_to_held_out_documents(spark, given_tables):
    def compute_held_out_mean(query, table_name: str, metric_expr: str) -> float:
        joined_df = query(spark, given_tables).join(
            queries.load(spark, given_tables, table_name), "doc_id"
        )
        return (
            joined_df.filter("held_out")
            .agg(F.avg(F.expr(metric_expr).cast("double")))
            .first()[0]
        )

    assert (
        compute_held_out_mean(queries.quality_scores, "labels", "predicted = quality")
        > 0.97
    )
    assert (
        compute_held_out_mean(queries.languages, "documents", "lang_pred = lang") > 0.98
    )
    assert (
        compute_held_out_mean(
            queries.lm_scores, "documents", "(score - base_score) / n_tokens"
        )
        > 0.1
    )


def test_packing_needs_no_more_sequences_than_best_fit(spark, given_tables):
    pieces = queries.packed_pieces(spark, given_tables).collect()
    best_fit_bins = best_fit_decreasing((piece.length for piece in pieces), 1_024)
    assert len({piece.sequence_id for piece in pieces}) <= len(best_fit_bins)
