"""Skew handling: detect hot keys and range-partition their rows into slices.

A bounded sample identifies the keys that have too many rows for one task. Slice boundaries are
chosen from each hot key's sampled positions, so its slices are roughly equal in size even if its
rows are unevenly distributed over time. The sample affects only load balancing: results are exact
for any choice of boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.plans.tasks import dealt, estimate_sort_tasks

SLICE = "_slice"
IS_OVERLAP = "_lent"

MIN_SLICE_ROWS_SETTING = "spark.emberline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1_000
TASK_ROWS_SETTING = "spark.emberline.taskRows"
DEFAULT_TASK_ROWS = 100_000

SLICES_PER_PARTITION = 8
# These two cap the sample at about a million fixed-width rows, regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 1
# Above this row count, rebalance the sample before collecting it. Each task adds a few kilobytes
# to the result, and a very large scan has enough tasks to exceed `spark.driver.maxResultSize`.
MAX_ROWS_SAMPLED_DIRECTLY = 1_000_000_000

_slicing_disabled = ContextVar("is_unsliced", default=False)


def fits_one_task(rows: DataFrame) -> bool:
    """Count `rows` and return whether there are too few to be worth distributing across tasks."""
    limit = int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return limit > 0 and rows.count() <= limit


@contextmanager
def in_one_task_if_small(rows: DataFrame) -> Iterator[tuple[DataFrame, bool]]:
    """Yield `rows`, which must be the `with` block's entire input, and whether it fits one task.

    If it does, coalesce it to one partition and disable hot key detection within the block.
    """
    is_small = fits_one_task(rows)
    token = _slicing_disabled.set(is_small)
    try:
        yield rows.coalesce(1) if is_small else rows, is_small
    finally:
        _slicing_disabled.reset(token)


def key_hash(keys: Sequence[str]) -> Column:
    """Return the 64-bit hash that identifies a hot key, so long keys don't inflate the sample."""
    return F.expr(_hash_sql(keys))


def has_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether `key_hash` is in `hashes`. Unlike `isin`, this takes a single JVM call."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"{_hash_sql(keys)} IN ({literals})" if literals else "false")


def estimate_hot_key_slices(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `key_hash` of each hot key to its estimated number of slices."""
    samples, per_slice = _sample(rows, _count(rows), F.lit(True), [key_hash(keys)])
    hashes, counts = np.unique(samples, return_counts=True)
    is_hot = counts >= 2 * per_slice
    return dict(
        zip(
            hashes[is_hot].tolist(), (counts[is_hot] // per_slice).tolist(), strict=True
        )
    )


@dataclass(frozen=True)
class Slicing:
    """Range partitioning of one input's hot keys along integer `order` columns."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    positions: Mapping[int, np.ndarray]
    per_slice: int
    n_tasks: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], where: Column
    ) -> Slicing:
        """Build a slicing by sampling the rows that match `where`. The input must be deterministic."""
        n_rows = _count(rows)
        samples, per_slice = _sample(
            rows, n_rows, where, [key_hash(keys), *map(F.col, order)]
        )
        samples = samples[samples[:, 0].argsort()]
        hashes, starts, counts = np.unique(
            samples[:, 0], return_index=True, return_counts=True
        )
        positions = {
            int(hashes[i]): np.unique(
                samples[starts[i] : starts[i] + counts[i]], axis=0
            )
            for i in np.flatnonzero(counts >= 2 * per_slice)
        }
        n_tasks = estimate_sort_tasks(rows.sparkSession, n_rows)
        return cls(tuple(keys), tuple(order), positions, per_slice, n_tasks)

    @property
    def has_hot_keys(self) -> bool:
        return bool(self.positions)

    @property
    def n_hot_slices(self) -> int:
        """Upper bound on the number of slices across all hot keys."""
        return sum(
            -(-len(samples) // self.per_slice) for samples in self.positions.values()
        )

    def for_cold_keys(self) -> Slicing:
        """Return the slicing for the input with its hot keys filtered out."""
        return replace(self, positions={})

    def is_hot(self) -> Column:
        return has_hash_in(self.keys, self.positions)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing in each key's sort order."""
        if not self.has_hot_keys:
            return rows.withColumn(SLICE, F.lit(0))
        return self._count_marks(rows, [0], self.per_slice)

    def assign_with_overlap(
        self, rows: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Like `assign`, but copy rows near a boundary to the adjacent slice with `IS_OVERLAP` = 1.

        Each slice gets at least `before` preceding and `after` following overlap rows. This holds
        because sampled positions are real rows, so the range between two of them contains at
        least as many rows as samples.
        """
        if not self.has_hot_keys:
            return rows.withColumns({IS_OVERLAP: F.lit(0), SLICE: F.lit(0)})
        stride = max(self.per_slice, 2 * (before + after))
        marked_df = self._count_marks(rows, [-before, 0, after], stride)
        own_slice = "int((_marks + 1) div 3)"
        slices_sql = f"""CASE _marks % 3
            WHEN 1 THEN array({own_slice}, {own_slice} + 1)
            WHEN 2 THEN array({own_slice}, {own_slice} - 1)
            ELSE array({own_slice}) END"""
        return (
            marked_df.withColumnRenamed(SLICE, "_marks")
            .selectExpr("*", f"posexplode({slices_sql}) AS ({IS_OVERLAP}, {SLICE})")
            .drop("_marks")
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and slice, with a partition count based on the input size."""
        # Spark drops a constant `SLICE` from a window's keys, which would cause an extra shuffle.
        return dealt(
            rows, self.n_tasks, (*self.keys, SLICE) if self.has_hot_keys else self.keys
        )

    def _count_marks(
        self, rows: DataFrame, offsets: Sequence[int], stride: int
    ) -> DataFrame:
        """Set `SLICE` to the number of markers at or before a hot row, and to 0 for other rows.

        There is a boundary every `stride` samples, and a marker at each of `offsets` from it.
        The binary search uses one projection per bit of the count, which keeps it in whole-stage
        codegen; a higher-order function would be interpreted, and several times slower.
        """
        markers = [
            samples[boundary + offset].tolist()
            for samples in self.positions.values()
            for boundary in range(stride, len(samples) - stride // 2, stride)
            for offset in offsets
        ]
        position = F.when(self.is_hot(), F.array(key_hash(self.keys), *self.order))
        rows = rows.withColumns({"_position": position, SLICE: F.lit(0)})
        for bit in reversed(range(len(markers).bit_length())):
            # As JSON, the markers are constant-folded into one literal instead of one per number.
            pivots_json = json.dumps(markers[2**bit - 1 :: 2 ** (bit + 1)])
            pivots = f"from_json('{pivots_json}', 'array<array<bigint>>')"
            next_index = f"2 * {SLICE} + if(get({pivots}, {SLICE}) <= _position, 1, 0)"
            rows = rows.withColumn(SLICE, F.expr(next_index))
        return rows.drop("_position")


def _hash_sql(keys: Sequence[str]) -> str:
    # xxhash64 skips nulls, so (null, x) and (x, null) would collide without the null flags.
    hash_args = [f"`{key}`" for key in keys] + [f"`{key}` IS NULL" for key in keys[1:]]
    return f"xxhash64({', '.join(hash_args)})" if keys else "0L"


def _count(rows: DataFrame) -> int:
    # Counting before filtering uses Parquet metadata and avoids reading any column.
    return 0 if _slicing_disabled.get() else rows.count()


def _sample(
    rows: DataFrame, n_rows: int, where: Column, columns: Sequence[Column]
) -> tuple[np.ndarray, int]:
    """Return a sample of the integer `columns` and the number of samples per slice."""
    spark = rows.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    slice_rows = max(min_slice_rows, n_rows // _slice_budget(spark, n_rows))
    per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    if n_rows < 2 * slice_rows:
        return np.empty((0, len(columns)), dtype=np.int64), per_slice
    sample_df = (
        rows.sample(per_slice / slice_rows, SAMPLE_SEED)
        .filter(where)
        .select(
            *[column.cast("bigint").alias(f"c{i}") for i, column in enumerate(columns)]
        )
        .dropna()
    )
    if n_rows > MAX_ROWS_SAMPLED_DIRECTLY:
        sample_df = sample_df.hint("rebalance")
    return (
        np.column_stack([values.to_numpy() for values in sample_df.toArrow().columns]),
        per_slice,
    )


def _slice_budget(spark: SparkSession, n_rows: int) -> int:
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    n_tasks = max(int(n_partitions), estimate_sort_tasks(spark, n_rows) or 1)
    return min(MAX_SLICES, SLICES_PER_PARTITION * n_tasks)
