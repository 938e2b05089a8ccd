"""JDBC tables as sources and sinks.

Executors insert rows, each tagged with a unique row ID, into a staging table in parallel batches.
A single transaction then deduplicates by row ID, applies the rows to the target and records the
idempotency token in a write log. This preserves identical input rows, prevents duplicates from task
retries and micro-batch replays, and ensures readers never see a partial write. The statements are
plain SQL, with no vendor-specific upsert syntax.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.plans.scratch import staged_briefly

NO_PARTITION = -1
DERBY_MAX_VARCHAR = 32_672
# java.sql.Types codes for CHAR, VARCHAR, NCHAR and NVARCHAR. Larger text types cannot be sorted.
SORTABLE_TEXT_TYPES = (1, 12, -15, -9)
WRITE_LOG_TABLE = "emberline_writes"
ROW_NUMBER_COLUMN = "emberline_row"
DEFAULT_OPTIONS = {"batchsize": "1000", "fetchsize": "10000", "numPartitions": "8"}


@dataclass(frozen=True)
class _MergeStatements:
    """SQL builder for merging staged rows into a target. Column names must already be quoted."""

    stage: str
    target: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    row_number: str

    def insert(self, only_new: bool = False) -> str:
        column_list = ", ".join(self.columns)
        dedup_query = (
            f"SELECT DISTINCT {column_list}, {self.row_number} FROM {self.stage}"
        )
        source_query = f"SELECT {column_list} FROM ({dedup_query}) s"
        statement = f"INSERT INTO {self.target} ({column_list}) {source_query}"
        if only_new:
            statement += f" WHERE NOT EXISTS (SELECT 1 FROM {self.target} WHERE {self._same_key()})"
        return statement

    def update(self) -> str:
        match = f"FROM {self.stage} s WHERE {self._same_key()}"
        update_columns = [name for name in self.columns if name not in self.key]
        assignments = [
            f"{name} = (SELECT DISTINCT s.{name} {match})" for name in update_columns
        ]
        return f"UPDATE {self.target} SET {', '.join(assignments)} WHERE EXISTS (SELECT 1 {match})"

    def _same_key(self) -> str:
        return " AND ".join(f"s.{name} = {self.target}.{name}" for name in self.key)


class JdbcTable:
    """An existing database table. `options` are Spark JDBC options, including credentials."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.name = name
        self.options = {**DEFAULT_OPTIONS, **(options or {})}

    def exists(self) -> bool:
        with self._connection() as connection:
            return _table_exists(connection, self.name)

    def read(self) -> DataFrame:
        """Read the table and lowercase its column names.

        The read is partitioned by `partitionColumn` if set. Otherwise it is range-partitioned on
        the first integer column, falling back to the first text column.
        """
        df = self._load()
        int_columns = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
        has_partition_column = "partitionColumn" in self.options
        if int_columns and not has_partition_column:
            lower, upper = (
                str(self._extreme(agg, int_columns[0]) or 0) for agg in ("MIN", "MAX")
            )
            df = self._load(
                partitionColumn=int_columns[0], lowerBound=lower, upperBound=upper
            )
        elif not has_partition_column and (predicates := self._text_ranges()):
            reader = self.spark.read
            df = reader.jdbc(
                self.url, self.name, predicates=predicates, properties=self.options
            )
        return df.toDF(*[name.lower() for name in df.columns])

    def greatest(self, column: str) -> int | None:
        """Return an integer column's maximum, pushed down so the database can use its index."""
        return self._extreme("MAX", column)

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Insert rows, skipping the write if `token` is already committed."""
        self._write(rows, (), token, lambda merge: [merge.insert()])

    def update(
        self, rows: DataFrame, key: Sequence[str], token: str | None = None
    ) -> None:
        """Update the given columns of all target rows that match on `key`, without inserting."""
        self._write(rows, key, token, lambda merge: [merge.update()])

    def upsert(
        self, rows: DataFrame, key: Sequence[str], token: str | None = None
    ) -> None:
        """Update target rows that match on a non-null `key`, and insert unmatched source rows."""
        self._write(
            rows,
            key,
            token,
            lambda merge: [merge.update(), merge.insert(only_new=True)],
        )

    def replace(self, rows: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._write(
            rows,
            (),
            token,
            lambda merge: [f"DELETE FROM {merge.target}", merge.insert()],
        )

    def execute(self, statement: str) -> None:
        """Run one statement, such as the DDL that creates the table."""
        with self._connection() as connection:
            _run(connection, statement)

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self.name, properties={**self.options, **options}
        )

    def _extreme(self, agg_func: str, column: str) -> int | None:
        with (
            self._connection() as connection,
            closing(connection.createStatement()) as statement,
        ):
            result = statement.executeQuery(
                f"SELECT {agg_func}({column}) FROM {self.name}"
            )
            result.next()
            value = result.getLong(1)
            return None if result.wasNull() else value

    def _text_ranges(self) -> list[str]:
        """Build partition predicates from the quantiles of the first text column, if any."""
        num_partitions = int(self.options["numPartitions"])
        uses_limit = self.url.startswith(("jdbc:mysql", "jdbc:mariadb", "jdbc:sqlite"))
        limit_sql = (
            "LIMIT 1 OFFSET {}"
            if uses_limit
            else "OFFSET {} ROWS FETCH FIRST 1 ROWS ONLY"
        )
        with self._connection() as connection:
            if not (column := _first_text_column(connection, self.name)):
                return []
            from_clause = f"FROM {self.name} WHERE {column} IS NOT NULL"
            row_count = int(
                _query_scalar_text(connection, f"SELECT COUNT(*) {from_clause}")
            )
            offsets = sorted(
                {row_count * i // num_partitions for i in range(num_partitions)} - {0}
            )
            query = f"SELECT {column} {from_clause} ORDER BY {column}"
            quantiles = [
                _query_scalar_text(connection, f"{query} {limit_sql.format(n)}")
                for n in offsets
            ]
        # Truncate each quantile at the first character that might need escaping in a SQL literal.
        bounds = dict.fromkeys(
            re.match(r"[\w .:/-]*", text, re.ASCII)[0] for text in quantiles
        )
        return _range_predicates(column, [f"'{bound}'" for bound in bounds if bound])

    def _write(
        self,
        rows: DataFrame,
        key: Sequence[str],
        token: str | None,
        build_statements: Callable[[_MergeStatements], list[str]],
    ) -> None:
        target_names = {name.lower(): name for name in self._load().columns}
        log_entry = (self.name, token or uuid.uuid4().hex)
        with self._connection() as connection:
            if _is_write_logged(connection, log_entry):
                return
            quote = connection.getMetaData().getIdentifierQuoteString()
            quoted = {
                name: f"{quote}{target_names[name.lower()]}{quote}"
                for name in rows.columns
            }
            merge = _MergeStatements(
                stage=f"emberline_{uuid.uuid4().hex[:16]}",
                target=self.name,
                columns=tuple(quoted.values()),
                key=tuple(quoted[name] for name in key),
                row_number=f"{quote}{ROW_NUMBER_COLUMN}{quote}",
            )
            numbered_df = rows.withColumn(
                ROW_NUMBER_COLUMN, F.monotonically_increasing_id()
            )
            with (
                # Materialize first so that row IDs stay stable across task retries.
                staged_briefly(numbered_df, "numbered") as materialized_df,
                self._staged(connection, materialized_df, merge),
                _transaction(connection),
            ):
                _run(
                    connection,
                    f"INSERT INTO {WRITE_LOG_TABLE} VALUES (?, ?)",
                    *log_entry,
                )
                for statement in build_statements(merge):
                    _run(connection, statement)

    @contextmanager
    def _staged(
        self, connection, rows: DataFrame, merge: _MergeStatements
    ) -> Iterator[None]:
        """Load `rows` into a staging table with the target's column types, and drop it on exit."""
        is_derby = self.url.startswith("jdbc:derby")
        no_data_clause = "WITH NO DATA" if is_derby else "WHERE 1 = 0"
        id_expr = f"CAST(0 AS DECIMAL(19)) AS {merge.row_number}"
        query = f"SELECT {', '.join(merge.columns)}, {id_expr} FROM {merge.target} {no_data_clause}"
        _run(connection, f"CREATE TABLE {merge.stage} AS {query}")
        try:
            if is_derby:
                self._fill_through_clobs(connection, rows, merge.stage)
            else:
                rows.write.jdbc(self.url, merge.stage, "append", self.options)
            if merge.key:
                index_spec = (
                    f"{merge.stage}_key ON {merge.stage} ({', '.join(merge.key)})"
                )
                _run(connection, f"CREATE INDEX {index_spec}")
            yield
        finally:
            _run(connection, f"DROP TABLE {merge.stage}")

    def _fill_through_clobs(self, connection, rows: DataFrame, stage: str) -> None:
        """Load via a CLOB table: Spark sends null strings as CLOBs, which Derby VARCHARs reject."""
        clob_table = f"{stage}_clobs"
        exprs = [
            (
                f'CAST("{name}" AS VARCHAR({DERBY_MAX_VARCHAR}))'
                if dtype == "string"
                else f'"{name}"'
            )
            for name, dtype in rows.dtypes
        ]
        try:
            rows.write.jdbc(self.url, clob_table, properties=self.options)
            _run(
                connection,
                f"INSERT INTO {stage} SELECT {', '.join(exprs)} FROM {clob_table}",
            )
        finally:
            if _table_exists(connection, clob_table):
                _run(connection, f"DROP TABLE {clob_table}")

    def _connection(self):
        """Connect through Spark's connection factory so that the same JARs and options apply."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        scala_options = jvm.PythonUtils.toScalaMap(self.options)
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.name, scala_options
        )
        connection_factory = sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(options)
        return closing(connection_factory.apply(NO_PARTITION))


@contextmanager
def _transaction(connection) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _run(connection, sql: str, *parameters: str) -> bool:
    """Execute a statement and return whether it produced a row."""
    with closing(connection.prepareStatement(sql)) as statement:
        for position, value in enumerate(parameters, 1):
            statement.setString(position, value)
        return statement.execute() and statement.getResultSet().next()


def _query_scalar_text(connection, sql: str) -> str:
    """Return the query's first value as a string, or an empty string if there are no rows."""
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(sql)
        return result.getString(1) if result.next() else ""


def _first_text_column(connection, name: str) -> str | None:
    quote = connection.getMetaData().getIdentifierQuoteString()
    with closing(connection.createStatement()) as statement:
        metadata = statement.executeQuery(
            f"SELECT * FROM {name} WHERE 1 = 0"
        ).getMetaData()
        for position in range(1, metadata.getColumnCount() + 1):
            if metadata.getColumnType(position) in SORTABLE_TEXT_TYPES:
                return f"{quote}{metadata.getColumnLabel(position)}{quote}"
    return None


def _range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build range predicates so that each row matches exactly one, regardless of collation."""
    if not bounds:
        return []
    ge_terms = [f"{column} >= {bound}" for bound in bounds]
    ranges = [
        " AND ".join([*ge_terms[:i], f"{column} < {bound}"])
        for i, bound in enumerate(bounds)
    ]
    return [*ranges, f"({' AND '.join(ge_terms)} OR {column} IS NULL)"]


def _table_exists(connection, name: str) -> bool:
    try:
        _run(connection, f"SELECT 1 FROM {name} WHERE 1 = 0")
    except Py4JJavaError as error:
        # SQLSTATE class 42 includes undefined object errors, such as a missing table.
        if str(error.java_exception.getSQLState()).startswith("42"):
            return False
        raise
    return True


def _is_write_logged(connection, entry: tuple[str, str]) -> bool:
    if not _table_exists(connection, WRITE_LOG_TABLE):
        columns = "target_table VARCHAR(128) NOT NULL, token VARCHAR(128) NOT NULL"
        _run(
            connection,
            f"CREATE TABLE {WRITE_LOG_TABLE} ({columns}, PRIMARY KEY (target_table, token))",
        )
    return _run(
        connection,
        f"SELECT 1 FROM {WRITE_LOG_TABLE} WHERE target_table = ? AND token = ?",
        *entry,
    )
