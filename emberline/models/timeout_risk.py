"""Predict an order's payment timeout risk by logistic regression on amount and hour of day."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import DAY, HOUR, period_index, period_start
from emberline.functions.values import named
from emberline.plans.scratch import cached, materialize

DAILY_HARMONICS = 2
# Orders are binned by log amount with this step, so training reads only a few weighted rows.
LOG_AMOUNT_STEP = 0.05
# L2 regularisation strength, expressed as an equivalent number of orders.
PRIOR_STRENGTH = 5.0
MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class TimeoutModel:
    """Linear model of the log odds of a timeout: an intercept and one weight per feature used."""

    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> TimeoutModel:
        """Fit on `build_timeout_examples` output; use a smoothed base rate if a class is absent."""
        bins = examples.groupBy(
            *named(
                level=_quantise_log_amount(),
                hour=_created_hour(),
                label=F.col("timed_out").cast("double"),
            )
        ).count()
        with cached(bins) as bins:
            class_counts = dict(bins.groupBy("label").sum("count").collect())
            n_timeouts = class_counts.get(1.0, 0)
            n_paid = class_counts.get(0.0, 0)
            if not n_timeouts or not n_paid:
                return cls(math.log((n_timeouts + 1) / (n_paid + 1)))
            features = array_to_vector(
                F.array(*_build_features(F.col("level"), F.col("hour")))
            )
            estimator = LogisticRegression(
                weightCol="count",
                regParam=PRIOR_STRENGTH / (n_timeouts + n_paid),
                tol=1e-5,
            )
            model = estimator.fit(bins.withColumn("features", features))
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def risk(self) -> Column:
        """Return the timeout probability from `amount` and `created_ms`; never exactly 0 or 1."""
        features = _build_features(_quantise_log_amount(), _created_hour())
        terms = [weight * feature for weight, feature in zip(self.weights, features)]
        log_odds = sum(terms, F.lit(self.intercept))
        clipped = F.greatest(
            F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
        )
        return 1 / (1 + F.exp(-clipped))


def build_timeout_examples(orders: DataFrame) -> DataFrame:
    """Return `get_first_create_events` rows with a non-negative amount, labelled by `timed_out`."""
    return orders.filter("amount >= 0").select(
        "order_id", "amount", "created_ms", F.isnull("paid_ms").alias("timed_out")
    )


def backtest_last_day(examples: DataFrame) -> DataFrame:
    """Train on all days but the last, and predict `risk` for each order on the last day."""
    examples = materialize(examples, "examples")
    last_day = examples.agg(
        F.zeroifnull(F.max(period_start("created_ms", DAY)))
    ).first()[0]
    model = TimeoutModel.fit(examples.filter(F.col("created_ms") < last_day))
    return examples.filter(F.col("created_ms") >= last_day).select(
        "order_id", "timed_out", model.risk().alias("risk")
    )


def _quantise_log_amount() -> Column:
    return F.rint(F.log1p("amount") / LOG_AMOUNT_STEP) * LOG_AMOUNT_STEP


def _created_hour() -> Column:
    return F.pmod(period_index("created_ms", HOUR), F.lit(24))


def _build_features(log_amount: Column, hour: Column) -> list[Column]:
    angles = [
        hour * (2 * math.pi * harmonic / 24)
        for harmonic in range(1, DAILY_HARMONICS + 1)
    ]
    return [
        log_amount,
        *[trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)],
    ]
