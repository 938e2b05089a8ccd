"""Supervised quality scoring with gradient-boosted trees over document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.boosting import BoostingParams, Forest, fit_forest
from emberline.llm.frames import sample_at_most
from emberline.llm.text_statistics import RATIOS, ratio, with_statistics
from emberline.plans.scratch import materialize

COUNT_FEATURES = ("n_words", "n_lines", "longest_word")
N_FEATURES = len(RATIOS) + len(COUNT_FEATURES)
MAX_TRAINING_ROWS = 100_000


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a model that predicts `labels` (`doc_id`, `quality`) from `with_statistics` output.

    At most `max_training_rows` labelled documents, sampled by a hash of their id, are collected to
    the driver. Labels other than 0 and 1 are ignored, and multiple labels for an id are averaged.
    """
    labelled = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(statistics.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = sample_at_most(
        materialize(labelled, "labels"), max_training_rows, "doc_id"
    )
    examples = (
        statistics.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", sampled_labels["label"])
        .agg(F.min(_build_feature_array()).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = _to_feature_matrix(examples["features"].combine_chunks())
    return fit_forest(feature_matrix, examples["label"].to_numpy(), params)


def with_quality_scores(statistics: DataFrame, model: Forest) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5, else 0)."""

    @F.arrow_udf("double")
    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    scored = statistics.withColumn("score", predict_proba(_build_feature_array()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit to `labels` and return each row's `doc_id`, `score` and `predicted`, reading texts once.

    A score depends only on the text, and a null text is scored as an empty one. Rows with null or
    duplicate ids are scored like any other. If there are no usable labels, every score is 0.5.
    """
    statistics = materialize(
        with_statistics(docs.select("doc_id", "text")).drop("text"), "statistics"
    )
    model = fit_quality_model(statistics, labels, max_training_rows)
    return with_quality_scores(statistics, model).select("doc_id", "score", "predicted")


def _build_feature_array() -> Column:
    return F.array(*map(ratio, RATIOS), *COUNT_FEATURES).cast("array<float>")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return arrays.from_lists(features)[0].reshape(-1, N_FEATURES).astype(float)
