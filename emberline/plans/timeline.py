"""Skew-tolerant window functions over each key's ordered rows.

`Window.partitionBy(key)` sends all rows of a key to one task. A `Timeline` partitions by key and
slice instead (see `slicing`), and handles slice boundaries in two ways:

* `neighbours` extends each slice with a few overlap rows from adjacent slices;
* `running` and `upcoming` aggregate each slice locally, then merge in its carry: the aggregate of
  the preceding slices. There is one carry row per slice of a hot key, so the carries are always
  small enough to broadcast.

Steps on one timeline share a single shuffle, whose task count grows with the input while task size
stays bounded. Without hot keys, the steps are plain window functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberline.functions.values import ColumnOrName, to_column
from emberline.plans.scratch import materialize
from emberline.plans.slicing import IS_OVERLAP, SLICE, Slicing


@dataclass(frozen=True)
class Neighbour:
    """A window expression that reads at most `behind` preceding and `ahead` following rows."""

    over: Callable[[WindowSpec], Column]
    behind: int = 0
    ahead: int = 0


def before(value: ColumnOrName, offset: int = 1) -> Neighbour:
    return Neighbour(F.lag(value, offset).over, behind=offset)


def lead(value: ColumnOrName, offset: int = 1) -> Neighbour:
    return Neighbour(F.lead(value, offset).over, ahead=offset)


def trailing(aggregate: Column, size: int) -> Neighbour:
    """Aggregate the last `size` rows, including the current row. Large sizes mean fewer slices."""
    return Neighbour(
        lambda window: aggregate.over(window.rowsBetween(1 - size, 0)), behind=size - 1
    )


@dataclass(frozen=True)
class Fold:
    """An associative aggregate that skips nulls. `combine` merges a carry with a local result."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: ColumnOrName) -> Fold:
    return Fold(
        to_column(value),
        F.sum,
        lambda carry, local: F.coalesce(carry + local, carry, local),
    )


def count_fold(condition: Column) -> Fold:
    return total(F.when(condition, 1).otherwise(0))


def max_fold(value: ColumnOrName) -> Fold:
    return Fold(to_column(value), F.max, F.greatest)


def min_fold(value: ColumnOrName) -> Fold:
    return Fold(to_column(value), F.min, F.least)


def nearest_non_null(value: ColumnOrName) -> Fold:
    """Build a fold that returns the non-null value closest to the current row."""
    return Fold(
        to_column(value),
        lambda values: F.last(values, ignorenulls=True),
        lambda carry, local: F.coalesce(local, carry),
        depends_on_order=True,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Steps add columns but never add or remove rows."""

    frame: DataFrame
    slicing: Slicing
    segments: tuple[str, ...] = ()
    hot_rows: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        where: Column | None = None,
    ) -> Timeline:
        """Build a timeline of the rows that match `where`. With no `keys`, all rows form one group.

        The integer `order` columns must uniquely identify a row within its key. `rows` is sampled
        eagerly, and hot keys are read again to compute their carries, so pass a stored or
        materialized table rather than the result of an expensive computation.
        """
        where = F.lit(True) if where is None else where
        return cls(rows.filter(where), Slicing.of(rows, keys, order, where))

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE)

    @property
    def keys(self) -> tuple[str, ...]:
        return (*self.slicing.keys, *self.segments)

    def with_columns(self, **columns: Column) -> Timeline:
        return self._mapped(lambda rows: rows.withColumns(columns))

    def with_hot_rows_stored(self) -> Timeline:
        """Materialize the rows of hot keys so that later folds compute their carries from them.

        Call this before chaining folds. Otherwise each fold doubles the number of input scans.
        """
        if not self.slicing.has_hot_keys:
            return self
        sliced_df = self._sliced(self.frame)
        return replace(
            self,
            hot_rows=materialize(sliced_df.filter(self.slicing.is_hot()), "hot-rows"),
        )

    def within(self, *segments: str) -> Timeline:
        """Partition later steps by `segments` too. Each segment must be a contiguous row range."""
        return replace(self, segments=segments)

    def neighbours(self, **exprs: Neighbour) -> Timeline:
        """Add values from nearby rows. Call this before other steps so they reuse its shuffle."""
        overlapped_df = self.slicing.assign_with_overlap(
            self.rows,
            before=max(expr.behind for expr in exprs.values()),
            after=max(expr.ahead for expr in exprs.values()),
        )
        window = self.slice_window()
        columns = {name: expr.over(window) for name, expr in exprs.items()}
        windowed_df = self.slicing.deal(overlapped_df).withColumns(columns)
        return replace(
            self,
            frame=windowed_df.filter(f"{IS_OVERLAP} = 0").drop(IS_OVERLAP),
            hot_rows=None,
        )

    def running(self, *, inclusive: bool = True, **folds: Fold) -> Timeline:
        """Add aggregates over the key's preceding rows, plus the current row if `inclusive`."""
        return self._folded(folds, inclusive, forwards=True)

    def upcoming(self, *, inclusive: bool = True, **folds: Fold) -> Timeline:
        """Add aggregates over the key's following rows, plus the current row if `inclusive`."""
        return self._folded(folds, inclusive, forwards=False)

    def slice_window(self, forwards: bool = True) -> WindowSpec:
        """Return a per-slice window, for expressions that don't need to cross slice boundaries."""
        order = map(F.asc if forwards else F.desc, self.slicing.order)
        return Window.partitionBy(*self.keys, SLICE).orderBy(*order)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return rows if SLICE in rows.columns else self.slicing.assign(rows)

    def _mapped(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        hot_rows = None if self.hot_rows is None else transform(self.hot_rows)
        return replace(self, frame=transform(self.frame), hot_rows=hot_rows)

    def _folded(
        self, folds: Mapping[str, Fold], inclusive: bool, forwards: bool
    ) -> Timeline:
        sliced = self._mapped(self._sliced)
        frame_end = Window.currentRow if inclusive else -1
        running_window = self.slice_window(forwards).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        # Spark optimizes this shuffle away if an earlier step has already repartitioned the rows.
        local = sliced._mapped(self.slicing.deal).with_columns(
            **{
                name: fold.aggregate(fold.value).over(running_window)
                for name, fold in folds.items()
            }
        )
        if not self.slicing.has_hot_keys:
            return local

        source_df = sliced.frame if self.hot_rows is None else self.hot_rows
        carries_df = self._carries(source_df, folds, forwards)
        carries_df = carries_df.toDF(*[f"_carry_{name}" for name in carries_df.columns])
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_carry_{key}")) for key in (*self.keys, SLICE)
        ]
        combined = {
            name: fold.combine(F.col(f"_carry_{name}"), F.col(name))
            for name, fold in folds.items()
        }

        def apply_carries(rows: DataFrame) -> DataFrame:
            joined_df = rows.join(F.broadcast(carries_df), join_condition, "left")
            return joined_df.withColumns(combined).drop(*carries_df.columns)

        return local._mapped(apply_carries)

    def _carries(
        self, rows: DataFrame, folds: Mapping[str, Fold], forwards: bool
    ) -> DataFrame:
        """Compute each hot slice's carry by aggregating the slices that precede it.

        Only one segment can span a boundary, so there is one row per boundary: at most about
        `MAX_SLICES` in total.
        """
        last_by = F.max_by if forwards else F.min_by

        def aggregate_slice(fold: Fold) -> Column:
            if not fold.depends_on_order:
                return fold.aggregate(fold.value)
            position = F.when(fold.value.isNotNull(), F.struct(*self.slicing.order))
            return last_by(fold.value, position)

        key_window = Window.partitionBy(*self.keys).orderBy(
            F.asc(SLICE) if forwards else F.desc(SLICE)
        )
        preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = {
            name: fold.aggregate(F.col(name)).over(preceding)
            for name, fold in folds.items()
        }
        return (
            rows.filter(self.slicing.is_hot())
            .groupBy(*self.keys, SLICE)
            .agg(*[aggregate_slice(fold).alias(name) for name, fold in folds.items()])
            .withColumns({**carry_cols, "_passed": F.count("*").over(preceding)})
            .filter("_passed > 0")
            .drop("_passed")
        )
