"""Parquet-to-Parquet jobs for the corpus operators, also exposed as the package's commands.

Each `output` and saved model goes to a new directory; a job fails fast if the path already exists.
Training and inference are separate jobs, so one model can score many corpora consistently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from emberline.llm import (
    language_id,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
)
from emberline.llm.boosting import Forest
from emberline.llm.embedding_dedup import NeighbourDescent
from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.language_id import LanguageIdentifier
from emberline.llm.lm_scoring import LanguageModel
from emberline.llm.model_files import load_model, save_model
from emberline.llm.repeats import SubstringDeduplicator
from emberline.llm.stages import Step, require_path_absent, write_result
from emberline.llm.text_statistics import with_statistics
from emberline.llm.token_counts import DEFAULT_MODEL, WholeTokens
from emberline.llm.tokenizer_files import read_tokenizer
from emberline.plans.scratch import leaving_no_files, materialize

EQUAL_WEIGHTS: Mapping[str, float] = MappingProxyType({})


def filter_by_quality(
    spark: SparkSession, source: str, output: str, min_quality: float = 0.5
) -> None:
    """Keep documents that pass a weighted vote of the quality rules."""

    def filter_docs(docs: DataFrame) -> DataFrame:
        return quality_rules.drop_low_quality(docs, min_quality=min_quality)

    _run_step(spark, filter_docs, source, output)


def group_near_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    width: int = JaccardJoin.width,
    threshold: float = JaccardJoin.threshold,
    count_links: bool = False,
) -> None:
    """Write each document's near-duplicate group and, optionally, its link count."""
    join = JaccardJoin(width, threshold)
    _run_step(spark, lambda docs: join.groups(docs, count_links), source, output)


def drop_near_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    width: int = JaccardJoin.width,
    threshold: float = JaccardJoin.threshold,
) -> None:
    """Keep one document per near-duplicate group."""
    _run_step(spark, JaccardJoin(width, threshold).drop_duplicates, source, output)


def remove_repeats(
    spark: SparkSession,
    source: str,
    output: str,
    min_bytes: int = SubstringDeduplicator.min_bytes,
) -> None:
    """Remove duplicate substrings from the texts, keeping the first occurrence of each."""
    _run_step(spark, SubstringDeduplicator(min_bytes).remove_from, source, output)


def group_embeddings(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = NeighbourDescent.threshold,
) -> None:
    """Write each vector's links, its similarity group, and whether deduplication keeps it."""
    _run_step(
        spark, lambda df: NeighbourDescent(threshold).search(df).vectors, source, output
    )


def mix_sources(
    spark: SparkSession,
    source: str,
    output: str,
    weight: Mapping[str, float | str] = EQUAL_WEIGHTS,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> None:
    """Upsample and downsample documents to match the source weights, which are equal by default.

    If any weight is specified, sources without a weight are excluded.
    """

    def resample_docs(docs: DataFrame) -> DataFrame:
        if weight:
            weight_rows = [(name, float(value)) for name, value in weight.items()]
            weights = spark.createDataFrame(weight_rows, "source string, weight double")
        else:
            weights = mixing.assign_round_robin_weights(docs, [1])
        return mixing.mix_sources(docs, weights, share, max_copies, seed)

    _run_step(spark, resample_docs, source, output)


def pack_sequences(
    spark: SparkSession,
    source: str,
    output: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    end_id: int = packing.EOS_TOKEN_ID,
    tokenizer: str = "",
) -> None:
    """Tokenise the documents and write one row for each packed training sequence."""

    def pack_docs(docs: DataFrame) -> DataFrame:
        chunks = packing.pack_documents(docs, capacity, end_id, tokenizer or None)
        return packing.assemble_sequences(chunks)

    _run_step(spark, pack_docs, source, output)


def prove_whole_tokens(spark: SparkSession, proof: str, tokenizer: str = "") -> None:
    """Save a SentencePiece model along with the strings it encodes as a single token."""
    save_model(
        spark,
        WholeTokens.prove(read_tokenizer(tokenizer or None, DEFAULT_MODEL)),
        proof,
    )


def count_tokens(spark: SparkSession, source: str, proof: str, output: str) -> None:
    """Count each document's bytes and tokens using the `WholeTokens` model saved at `proof`."""
    whole_tokens = load_model(spark, proof, WholeTokens)

    def compute_counts(docs: DataFrame) -> DataFrame:
        return whole_tokens.with_counts(docs).select("doc_id", "n_bytes", "n_tokens")

    _run_step(spark, compute_counts, source, output)


def train_quality_classifier(
    spark: SparkSession,
    source: str,
    labels: str,
    model: str,
    max_training_rows: int = quality_classifier.MAX_TRAINING_ROWS,
) -> None:
    """Train a quality classifier on labelled documents and save it."""

    def train(docs: DataFrame) -> Forest:
        statistics = materialize(_compute_statistics(docs), "statistics")
        labels_df = spark.read.parquet(labels)
        return quality_classifier.fit_quality_model(
            statistics, labels_df, max_training_rows
        )

    _train_and_save(spark, train, source, model)


def score_quality(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Score each document's quality with a saved classifier."""
    forest = load_model(spark, model, Forest)

    def score_docs(docs: DataFrame) -> DataFrame:
        scores = quality_classifier.with_quality_scores(
            _compute_statistics(docs), forest
        )
        return scores.select("doc_id", "score", "predicted")

    _run_step(spark, score_docs, source, output)


def train_language_identifier(
    spark: SparkSession,
    source: str,
    model: str,
    max_training_rows: int = language_id.MAX_TRAINING_ROWS,
) -> None:
    """Train a language identifier on documents with a language label and save it."""
    _train_and_save(
        spark,
        lambda docs: LanguageIdentifier.train(docs, max_training_rows),
        source,
        model,
    )


def identify_languages(
    spark: SparkSession, source: str, model: str, output: str
) -> None:
    """Write each document's predicted language and its probability using a saved identifier."""
    identifier = load_model(spark, model, LanguageIdentifier)

    def predict_languages(docs: DataFrame) -> DataFrame:
        return identifier.with_languages(docs).select("doc_id", "lang_pred", "score")

    _run_step(spark, predict_languages, source, output)


def train_language_model(spark: SparkSession, source: str, model: str) -> None:
    """Train a language model on every token in the documents and save it."""
    _train_and_save(spark, LanguageModel.train, source, model)


def score_texts(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Write each document's log probability under a saved language model."""
    _run_step(spark, load_model(spark, model, LanguageModel).score, source, output)


COMMANDS = (
    filter_by_quality,
    group_near_duplicates,
    drop_near_duplicates,
    remove_repeats,
    group_embeddings,
    mix_sources,
    pack_sequences,
    prove_whole_tokens,
    count_tokens,
    train_quality_classifier,
    score_quality,
    train_language_identifier,
    identify_languages,
    train_language_model,
    score_texts,
)


def _run_step(spark: SparkSession, step: Step, source: str, output: str) -> None:
    write_result(spark, lambda: step(spark.read.parquet(source)), output)


def _train_and_save(
    spark: SparkSession, train_fn: Callable[[DataFrame], object], source: str, path: str
) -> None:
    require_path_absent(spark, path)
    with leaving_no_files(spark):
        save_model(spark, train_fn(spark.read.parquet(source)), path)


def _compute_statistics(docs: DataFrame) -> DataFrame:
    return with_statistics(docs.select("doc_id", "text")).drop("text")
