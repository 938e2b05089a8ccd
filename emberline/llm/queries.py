"""Predefined queries over a directory of `documents`, `labels` and `embeddings` Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import mixing, packing, texts
from emberline.llm.embedding_dedup import NeighbourDescent
from emberline.llm.frames import in_fold
from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.language_id import LanguageIdentifier
from emberline.llm.lm_scoring import LanguageModel
from emberline.llm.quality_classifier import classify_quality
from emberline.llm.quality_rules import evaluate_quality
from emberline.llm.repeats import SubstringDeduplicator
from emberline.llm.token_counts import with_token_counts

CONTEXT_TOKENS = 4_096
SOURCE_WEIGHTS = (1, 2, 3)


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    return evaluate_quality(load(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 4,096-token context."""
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = with_token_counts(load(spark, data_dir))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(width=3, threshold=0.9).groups(load(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document, cycling source weights 1, 2, 3 in source name order."""
    docs = load(spark, data_dir)
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a quality classifier, holding out the labels for a third of them."""
    held_out = in_fold(1, 3)
    labels = load(spark, data_dir, "labels").filter(~held_out)
    scores = classify_quality(load(spark, data_dir), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, duplicate group and keep flag."""
    return (
        NeighbourDescent(threshold=0.9)
        .search(load(spark, data_dir, "embeddings"))
        .vectors
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 90% of the corpus."""
    docs = load(spark, data_dir)
    held_out = in_fold(0, 10)
    model = LanguageModel.train(docs.filter(~held_out))
    train_tokens = F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens),
        *("base_score", "score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.train(docs.filter(~held_out)).with_languages(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    pieces = packing.split_into_pieces(load(spark, data_dir))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeat_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all copies of repeated 400-byte substrings."""
    deduped_df = SubstringDeduplicator(min_bytes=400, keep_first=False).with_cuts(
        load(spark, data_dir)
    )
    n_bytes = F.length(texts.text_bytes()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
