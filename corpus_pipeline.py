"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. Each result is materialized as Parquet, so losing an executor
only requires recomputing part of one stage. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import mixing, packing, quality_rules
from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.queries import SOURCE_WEIGHTS, load
from emberline.llm.repeats import SubstringDeduplicator
from emberline.llm.stages import run_stages
from emberline.plans.scratch import materialize_result

# Low enough to catch 50 words of ordinary prose, but high enough to ignore common phrases.
MIN_DUPLICATE_PASSAGE_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Duplicate rows are reduced to one. Rows with no id or no words are not clustered.
    """
    return JaccardJoin(width=5, threshold=0.8).drop_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence, and recompute `n_chars`.

    Documents with no words left are dropped. Null and empty texts pass through unchanged.
    """
    deduped_df = SubstringDeduplicator(
        MIN_DUPLICATE_PASSAGE_BYTES, keep_first=True
    ).remove_from(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources using weights 1, 2, 3, assigned round-robin in source name order.

    Each row appears zero to three times, and the total word count is roughly preserved.
    A null source sorts last.
    """
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and pack the chunks into 1,024-token sequences."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir` and return the packed chunks with their ids."""
    docs = load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage to `output` so that reruns skip completed stages."""
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(load(spark, sf_dir), steps, output)
