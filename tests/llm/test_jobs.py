"""Tests for CLI commands, model persistence and resumable pipeline stages."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.cli import build_parser, run_command
from emberline.llm import jobs, quality_rules
from emberline.llm.boosting import Forest
from emberline.llm.language_id import LanguageIdentifier
from emberline.llm.lm_scoring import LanguageModel
from emberline.llm.model_files import load_model, save_model
from emberline.llm.quality_classifier import classify_quality
from emberline.llm.stages import run_stages
from emberline.llm.text_statistics import with_statistics
from emberline.llm.token_counts import with_token_counts
from tests.comparing import assert_tables_equal
from tests.llm import corpora
from tests.llm.corpora import junk, prose

N_CLEAN = 40
DUPLICATE_ID = N_CLEAN


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write a test corpus and its quality labels, and return their directory.

    The corpus contains clean documents in two languages, followed by a duplicate of the first
    document, low-quality texts and a null text.
    """
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(i, 100, ("aa", "cc")[i % 2]) for i in range(N_CLEAN)]
    texts += [texts[0], *map(junk, range(9)), None]
    rows = [
        {"doc_id": i, "text": text, "lang": ("aa", "cc")[i % 2 * (i < N_CLEAN)]}
        | {"source": "ab"[i % 2]}
        for i, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, corpora.SCHEMA), data_dir / "documents.parquet"
    )
    labels = [
        {"doc_id": i, "quality": int(i <= DUPLICATE_ID)} for i in range(len(rows))
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    return data_dir


@pytest.fixture
def docs(spark, data):
    return spark.read.parquet(f"{data}/documents.parquet")


@pytest.fixture
def command(spark):
    def run(*args):
        run_command(spark, build_parser(jobs.COMMANDS).parse_args(map(str, args)))

    return run


@pytest.fixture
def output_of(spark, data, tmp_path, command):
    def run(name, *flags, source=data / "documents.parquet"):
        command(name, "--source", source, "--output", tmp_path / name, *flags)
        return spark.read.parquet(str(tmp_path / name))

    return run


@pytest.fixture
def trained(data, tmp_path, command):
    def train(name, *flags):
        command(
            name,
            "--source",
            data / "documents.parquet",
            "--model",
            tmp_path / name,
            *flags,
        )
        return "--model", tmp_path / name

    return train


def test_saved_proof_matches_fresh_token_counts(tmp_path, docs, command, output_of):
    command("prove-whole-tokens", "--proof", tmp_path / "proof")
    counts = output_of("count-tokens", "--proof", tmp_path / "proof")
    assert_tables_equal(counts, with_token_counts(docs).select(counts.columns))


def test_saved_quality_classifier_matches_fresh_model(
    spark, data, docs, trained, output_of
):
    labels_path = f"{data}/labels.parquet"
    scores = output_of(
        "score-quality", *trained("train-quality-classifier", "--labels", labels_path)
    )
    assert_tables_equal(scores, classify_quality(docs, spark.read.parquet(labels_path)))


def test_saved_language_identifier_matches_fresh_model(docs, trained, output_of):
    actual = output_of("identify-languages", *trained("train-language-identifier"))
    assert_tables_equal(
        actual,
        LanguageIdentifier.train(docs).with_languages(docs).select(actual.columns),
    )


def test_saved_language_model_matches_fresh_model(docs, trained, output_of):
    scores = output_of("score-texts", *trained("train-language-model"))
    assert_tables_equal(scores, LanguageModel.train(docs).score(docs))


def test_model_persistence_validates_type_and_rejects_overwrite(spark, tmp_path, docs):
    model = quality_rules.fit_label_model(with_statistics(docs))
    path = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        load_model(spark, path, quality_rules.LabelModel)
    save_model(spark, model, path)
    loaded = load_model(spark, path, quality_rules.LabelModel)
    assert loaded.rules == model.rules
    np.testing.assert_equal(loaded.log_odds(), model.log_odds())
    with pytest.raises(ValueError, match="holds a LabelModel"):
        load_model(spark, path, Forest)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)


def test_quality_filter_keeps_clean_documents_and_rejects_existing_output(output_of):
    assert {row.doc_id for row in output_of("filter-by-quality").collect()} == {
        *range(DUPLICATE_ID + 1)
    }
    with pytest.raises(FileExistsError):
        output_of("filter-by-quality")


@pytest.mark.parametrize("name", ["drop-near-duplicates", "remove-repeats"])
def test_deduplication_drops_only_the_duplicate(docs, output_of, name):
    assert_tables_equal(output_of(name), docs.filter(F.col("doc_id") != DUPLICATE_ID))


def test_grouping_counts_links_when_enabled(output_of):
    linked = (
        output_of("group-near-duplicates", "--count-links")
        .filter("n_links > 0")
        .collect()
    )
    assert {(row.doc_id, row.component_id) for row in linked} == {
        (0, 0),
        (DUPLICATE_ID, 0),
    }


def test_embeddings_are_grouped_at_the_given_threshold(tmp_path, output_of):
    vectors = pa.table(
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]]}
    )
    pq.write_table(vectors, tmp_path / "vectors")
    actual = output_of(
        "group-embeddings", "--threshold", 0.7, source=tmp_path / "vectors"
    )
    assert {row.vec_id: row.component_id for row in actual.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }


@pytest.mark.parametrize(("weights", "share"), [([], 1 / 2), (["a=3", "b=1"], 3 / 4)])
def test_mixing_follows_the_given_weights(output_of, weights, share):
    mixed_rows = output_of(
        "mix-sources", *(f"--weight={weight}" for weight in weights)
    ).collect()
    word_counts = Counter(
        row.source for row in mixed_rows for _ in (row.text or "").split()
    )
    assert word_counts["a"] / word_counts.total() == pytest.approx(share, abs=0.04)


def test_packed_sequences_contain_every_document(docs, output_of):
    sequences = output_of("pack-sequences", "--capacity", 512).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 512 for row in sequences)
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        *range(docs.count())
    }


def test_rerun_resumes_from_failed_stage(spark, data, tmp_path, docs):
    started_stages = []

    def build_stages(condition):
        def filter_even_ids(df):
            started_stages.append("even")
            return df.filter("doc_id % 2 = 0")

        return [("even", filter_even_ids), ("few", lambda df: df.filter(condition))]

    with pytest.raises(Exception, match="broken"):
        run_stages(
            docs,
            build_stages("assert_true(doc_id < 9, 'broken') IS NULL"),
            str(tmp_path),
        )
    result = run_stages(docs, build_stages("doc_id < 3"), str(tmp_path))
    assert sorted(row.doc_id for row in result.collect()) == [0, 2]
    assert started_stages == ["even"]

    with pytest.raises(ValueError, match="other input"):
        run_stages(
            spark.read.parquet(f"{data}/labels.parquet"),
            build_stages("true"),
            str(tmp_path),
        )
    with pytest.raises(FileExistsError, match="other data"):
        run_stages(docs, build_stages("true"), str(data))


def test_pipeline_checkpoints_each_stage(spark, data, tmp_path):
    pieces_df = corpus_pipeline.run_with_checkpoints(spark, str(data), str(tmp_path))
    mixed_df = spark.read.parquet(f"{tmp_path}/4-source_mixing")
    assert_tables_equal(
        pieces_df.filter("piece = 0").select("doc_id"), mixed_df.select("doc_id")
    )
    assert_tables_equal(
        corpus_pipeline.run_with_checkpoints(spark, str(data), str(tmp_path)), pieces_df
    )
