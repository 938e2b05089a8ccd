"""Shared column expression helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Compare means at this many decimal places so that summation order cannot affect rankings.
COMPARISON_DECIMALS = 9


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(**values: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` or `struct`."""
    return [to_column(value).alias(name) for name, value in values.items()]


def column_or_default(df: DataFrame, name: str, default: Column) -> Column:
    """Return the named column, falling back to `default` if it is null or missing from `df`."""
    return F.coalesce(name, default) if name in df.columns else default


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN or infinity. Plain comparisons allow Parquet predicate pushdown."""
    value = to_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def round_for_comparison(mean: ColumnOrName) -> Column:
    """Round a mean to remove floating-point noise before ranking or threshold checks."""
    return F.round(mean, COMPARISON_DECIMALS)


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the label of the first matching (condition, label) pair."""
    first, *rest = rules
    case_expr = F.when(*first)
    for condition, label in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def evaluate_once(value: Column) -> Column:
    """Wrap a costly `withColumn` expression in a one-row generator so filters cannot inline it."""
    return F.explode(F.array(value))


def smoothed(values: ColumnOrName) -> Column:
    """Return the final value of exponential smoothing over an array, with alpha = 0.5."""
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, value: F.coalesce((acc + value) / 2, value),
    )
