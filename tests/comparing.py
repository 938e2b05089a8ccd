"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run `sql` in DuckDB with a view for each Parquet dataset in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    table = _normalize_schema(actual.toArrow())
    expected_rows = [
        dict(zip(table.column_names, row, strict=True)) for row in expected
    ]
    assert_tables_equal(table, pa.Table.from_pylist(expected_rows, table.schema))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual, expected = (
        _normalize_schema(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    n_compared = min(len(actual), len(expected))
    mismatch_mask = np.zeros(n_compared, dtype=bool)
    for name in actual.column_names:
        mismatch_mask |= ~_values_match(
            actual[name][:n_compared], expected[name][:n_compared]
        )
    first_mismatch = int(mismatch_mask.argmax()) if mismatch_mask.any() else n_compared
    assert first_mismatch == len(actual) == len(expected), (
        f"{len(actual)} rows for {len(expected)} expected, differing from row {first_mismatch}:\n"
        f"got      {actual.slice(first_mismatch, 3).to_pylist()}\n"
        f"expected {expected.slice(first_mismatch, 3).to_pylist()}"
    )


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Make all columns nullable and cast timestamps to timezone-naive UTC."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(left.type):
        return np.array(
            [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], dtype=bool
        )
    is_close = np.isclose(
        left.to_numpy(), right.to_numpy(), rtol=1e-10, atol=1e-10, equal_nan=True
    )
    return is_close & (left.is_null().to_numpy() == right.is_null().to_numpy())
