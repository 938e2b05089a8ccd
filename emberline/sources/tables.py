"""Parquet-backed tables with atomic, idempotent writes.

Spark may replay a micro-batch after a failure, and plain Parquet has no upsert. Each write
therefore goes to a hidden staging directory, which is renamed to a commit directory whose name
includes the write's *idempotency token*. Readers never see a partial write, and a write whose token
is already committed is skipped. Like a streaming checkpoint, a table requires atomic renames and a
single writer at a time.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.plans.tasks import with_settings
from emberline.sources.folders import Folder
from emberline.sources.jdbc import JdbcTable

SCHEMA_FILE = "_schema.json"
UPSERTS_BEFORE_COMPACTION = 16

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# In a partitioned write, each task buffers one row group per open file: 128 MB in total.
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 8 * 1024 * 1024


class Table(Protocol):
    """Common interface for the Parquet and JDBC tables that jobs write to."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def greatest(self, column: str) -> int | None: ...

    def append(self, rows: DataFrame, token: str | None = None) -> object: ...

    def replace(self, rows: DataFrame, token: str | None = None) -> object: ...

    def upsert(
        self, rows: DataFrame, key: Sequence[str], token: str | None = None
    ) -> object: ...


def open_table(
    spark: SparkSession,
    location: str | Table,
    settings: Mapping[str, str] | None = None,
) -> Table:
    """Open the table at `location`: a directory, or a JDBC URL followed by `#` and the table name.

    `settings` are Spark JDBC options, such as `user` and `batchsize`, and are ignored otherwise.
    """
    if not isinstance(location, str):
        return location
    if location.startswith("jdbc:"):
        url, _, name = location.rpartition("#")
        return JdbcTable(spark, url, name, settings)
    return FolderTable(spark, location)


def get_load_token(source: DataFrame, load_id: str = "") -> str:
    """Return a one-off load's token: `load_id` if set, or a hash of the source file metadata."""
    if load_id:
        return load_id
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    files_df = source.select(
        *(f"_metadata.{name}" for name in metadata_fields)
    ).distinct()
    digest = files_df.agg(
        F.zeroifnull(F.bit_xor(F.xxhash64(*metadata_fields)))
    ).first()[0]
    return f"files_{digest % 2**64:x}"


def read_table(spark: SparkSession, location: str | Table) -> DataFrame:
    return open_table(spark, location).read()


@dataclass(frozen=True)
class Commit:
    """Metadata for one write to a `FolderTable`, encoded in the commit directory's name."""

    number: int
    action: str
    key: tuple[str, ...]
    token: str

    @property
    def name(self) -> str:
        return (
            f"commit={self.number:010d}.{self.action}.{'-'.join(self.key)}.{self.token}"
        )

    @classmethod
    def parse(cls, name: str) -> Commit:
        number, action, key, token = name.removeprefix("commit=").split(".")
        return cls(int(number), action, tuple(filter(None, key.split("-"))), token)


class FolderTable:
    """A table with one subdirectory per commit. An append-only table is readable as plain Parquet.

    Every write returns its commit number and is a no-op if its token is already committed.

    With `expires` set, the instance deletes commits it wrote once two overwrites supersede them. By
    then their batches cannot be replayed, and readers have had a grace period of one full version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        expires: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = tuple(partition_by)
        self.expires = expires
        self._removers: dict[Commit, Callable[[], object]] = {}
        self._schema: StructType | None = None
        self._sizes: dict[Commit, int] = {}
        self._greatest: dict[str, tuple[int, int | None]] = {}

    def commits(self) -> list[Commit]:
        return [
            Commit.parse(name)
            for name in self.folder.names()
            if name.startswith("commit=")
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, token: str) -> bool:
        return any(commit.token == token for commit in self.commits())

    def read(self, since: int = 0, until: int | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to commits in `[since, until)`."""
        end = math.inf if until is None else until
        commits = [commit for commit in self._live() if since <= commit.number < end]
        upserts = [commit for commit in commits if commit.action == "upsert"]
        base_commits = [commit for commit in commits if commit.action != "upsert"]
        if not upserts:
            return self._rows(base_commits)

        key = list(upserts[-1].key)
        changes_df = self._rows(upserts, "commit")
        if len(upserts) > 1:
            latest = F.max_by(
                F.struct(*[c for c in changes_df.columns if c not in key]), "commit"
            )
            changes_df = (
                changes_df.groupBy(*key)
                .agg(latest.alias("_row"))
                .select(*key, "_row.*")
            )
        changes_df = changes_df.select(*self.schema.names)
        if not base_commits:
            return changes_df
        return changes_df.unionByName(
            anti_join(self._rows(base_commits), changes_df, key)
        )

    def written_in(self, *commit_numbers: int) -> DataFrame:
        """Read the rows of the given commits as written, without merging upserts."""
        return self._rows(
            [commit for commit in self.commits() if commit.number in commit_numbers]
        )

    def number_of(self, token: str) -> int:
        """Return the commit number for `token`, or the next number if it is not yet committed."""
        return self._look_up(token)[0]

    def greatest(self, column: str) -> int | None:
        """Return the maximum of a key column. Subsequent calls scan only new commits."""
        since, cached_max = self._greatest.get(column, (0, None))
        until = _next_commit_number(self.commits())
        max_expr = F.greatest(F.max(column), F.lit(cached_max))
        self._greatest[column] = until, self.read(since, until).agg(max_expr).first()[0]
        return self._greatest[column][1]

    def append(self, rows: DataFrame, token: str | None = None) -> int:
        """Append rows. Their keys must be new if the table ever receives upserts."""
        return self._write(rows, "append", (), token)

    def replace(self, rows: DataFrame, token: str | None = None) -> int:
        """Overwrite the table with `rows`."""
        commit_number = self._write(rows, "replace", (), token)
        versions = [
            commit.number for commit in self._removers if commit.action == "replace"
        ]
        for commit in list(self._removers) if len(versions) > 1 else []:
            if commit.number < versions[-2]:
                self._removers.pop(commit)()
        return commit_number

    def upsert(
        self, rows: DataFrame, key: Sequence[str], token: str | None = None
    ) -> int:
        """Insert or replace rows by `key`, which must be unique within `rows`."""
        commit_number = self._write(rows, "upsert", tuple(key), token)
        if self._is_worth_compacting():
            self.replace(self.read())
        return commit_number

    def superseded(self) -> list[str]:
        """List commit directories that `read` no longer needs, for a retention policy to expire.

        Retain them until no reader is using them and no job can replay their batches.
        """
        superseded_commits = self.commits()[: -len(self._live()) or None]
        return [self.folder.child(commit.name).path for commit in superseded_commits]

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            if not self.folder.child(SCHEMA_FILE).exists():
                raise FileNotFoundError(
                    f"no table has been written to {self.folder.path}"
                )
            self._schema = StructType.fromJson(
                json.loads(self.folder.read_text(SCHEMA_FILE))
            )
        return self._schema

    def _is_worth_compacting(self) -> bool:
        """Return whether enough upserts have accumulated to trigger compaction.

        They must also make up at least half the active bytes, so large tables are rarely rewritten.
        """
        active = self._live()
        upserts = [commit for commit in active if commit.action == "upsert"]
        if len(upserts) < UPSERTS_BEFORE_COMPACTION:
            return False
        self._sizes = {
            c: self._sizes.get(c) or self.folder.child(c.name).size() for c in active
        }
        return 2 * sum(self._sizes[commit] for commit in upserts) >= sum(
            self._sizes.values()
        )

    def _look_up(self, token: str) -> tuple[int, bool]:
        """Return `(commit_number, is_committed)` for a token, using a single directory listing."""
        commits = self.commits()
        numbers = [commit.number for commit in commits if commit.token == token]
        return (numbers[0], True) if numbers else (_next_commit_number(commits), False)

    def _live(self) -> list[Commit]:
        commits = self.commits()
        replace_indices = [
            i for i, commit in enumerate(commits) if commit.action == "replace"
        ]
        return commits[max(replace_indices, default=0) :]

    def _rows(self, commits: Sequence[Commit], *extra_columns: str) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("commit", "string")
        )
        paths = [self.folder.child(commit.name).path for commit in commits]
        df = reader.option("basePath", self.folder.path).parquet(*paths)
        return df.select(*self.schema.names, *extra_columns)

    def _write(
        self, rows: DataFrame, action: str, key: tuple[str, ...], token: str | None
    ) -> int:
        token = _resolve_token(token)
        commit_number, is_committed = self._look_up(token)
        if is_committed:
            return commit_number
        self._declare(rows.schema)
        with self.folder.temporary_child("_staging") as staging_dir:
            data_dir = staging_dir.child("rows")
            _write_parquet(rows, data_dir, self.partition_by)
            self._publish(data_dir, Commit(commit_number, action, key, token))
        return commit_number

    def _declare(self, schema: StructType) -> None:
        """Save the table schema on the first write and enforce it on later writes."""
        if self._schema is None and not self.folder.child(SCHEMA_FILE).exists():
            if self.folder.is_file() or any(
                name[0] not in "_." for name in self.folder.names()
            ):
                raise ValueError(
                    f"{self.folder.path} has other data; import that into a new table"
                )
            self._schema = schema.toNullable()
            self.folder.write_text(SCHEMA_FILE, self._schema.json())
        if {f.simpleString() for f in schema} != {
            f.simpleString() for f in self.schema
        }:
            raise ValueError(
                f"{self.folder.path} holds {self.schema.simpleString()}, "
                f"not {schema.simpleString()}"
            )

    def _publish(self, files: Folder, commit: Commit) -> None:
        delete_commit = self.folder.adopt(files, commit.name)
        if self.expires:
            self._removers[commit] = delete_commit


def append_to_tables(
    rows: DataFrame,
    by: str,
    tables: Mapping[str, FolderTable],
    token: str | None = None,
) -> None:
    """Append each row to the table named in its `by` column, in a single pass."""
    _write_to_tables(rows, by, tables, "append", _resolve_token(token))


def overwrite_tables(
    rows: DataFrame, by: str, tables: Mapping[str, FolderTable]
) -> None:
    """Route rows like `append_to_tables`, but overwrite each table."""
    _write_to_tables(rows, by, tables, "replace", _resolve_token(None))


def _write_to_tables(
    rows: DataFrame, by: str, tables: Mapping[str, FolderTable], action: str, token: str
) -> None:
    statuses = {name: table._look_up(token) for name, table in tables.items()}
    numbers = {
        name: number for name, (number, committed) in statuses.items() if not committed
    }
    pending_tables = {name: tables[name] for name in numbers}
    if not pending_tables:
        return
    for table in pending_tables.values():
        table._declare(rows.drop(by).schema)
    first_table = next(iter(pending_tables.values()))
    with first_table.folder.temporary_child("_staging") as staging_dir:
        data_dir = staging_dir.child("rows")
        _write_parquet(rows, data_dir, (by, *first_table.partition_by))
        unmatched_entries = set(data_dir.names()) - {f"{by}={name}" for name in tables}
        if any(entry.startswith(f"{by}=") for entry in unmatched_entries):
            raise ValueError(
                f"no table takes the rows with {sorted(unmatched_entries)}"
            )
        for name, table in pending_tables.items():
            table._publish(
                data_dir.child(f"{by}={name}"), Commit(numbers[name], action, (), token)
            )


def read_tables(
    spark: SparkSession, path: str, by: str, names: Sequence[str]
) -> DataFrame:
    """Union the named tables under `path`, adding the source table's name as column `by`."""
    tables = open_folder_tables(spark, path, names)
    dfs = [table.read().withColumn(by, F.lit(name)) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, dfs)


def open_folder_tables(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    partition_by: Sequence[str] = (),
) -> dict[str, FolderTable]:
    """Open the named tables, each in its own subdirectory of `path`."""
    return {name: FolderTable(spark, f"{path}/{name}", partition_by) for name in names}


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose join key has a match in `other_df`, using null-safe equality."""
    return _null_safe_join(rows, other_df, key, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose join key has no match in `other_df`, using null-safe equality."""
    return _null_safe_join(rows, other_df, key, "left_anti")


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*[F.col(c).alias(f"_other_{c}") for c in key])
    return rows.join(
        keys_df, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in key], how
    )


def _next_commit_number(commits: Sequence[Commit]) -> int:
    return max((commit.number + 1 for commit in commits), default=0)


def _write_parquet(
    rows: DataFrame, target: Folder, partition_by: Sequence[str]
) -> None:
    """Write Parquet without pre-sorting. Tasks sort by partition only at `MAX_OPEN_FILES` files."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if not partition_by:
        writer.parquet(target.path)
        return
    writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
    with with_settings(rows.sparkSession, {OPEN_FILES_SETTING: str(MAX_OPEN_FILES)}):
        writer.parquet(target.path, partitionBy=list(partition_by))


def _resolve_token(token: str | None) -> str:
    if token is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", token):
        raise ValueError(
            f"a token may hold only letters, digits, '_' and '-': {token!r}"
        )
    return token or uuid.uuid4().hex
