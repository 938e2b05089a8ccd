"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.plans.joins import join_skewed

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_col = get_unused_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized `df` to a table that grows with the corpus, salting its hot keys."""
    return join_skewed(df, lookup_df, keys, how, is_small=False)


def sample_at_most(df: DataFrame, n: int, key: str) -> DataFrame:
    """Sample about `n` rows, never more, from a materialized `df` by hashing its unique `key`."""
    hash_fraction = F.pmod(F.xxhash64(key), 2**52) / 2**52
    return (
        df.filter(hash_fraction < n / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(n)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. False for nulls."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups; like `applyInArrow`, but for many small groups.

    `func` also receives the group offsets within the batch. Keys must be non-null integers, and
    the caller must ensure that no group is too large for a single task.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = arrays.find_run_offsets(*(batch[key].to_numpy() for key in keys))
            pending = [batch[offsets[-2] :]]
            if len(offsets) > 2:
                yield from func(batch[: offsets[-2]], offsets[:-1])
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_groups, schema)
    )
