"""Materialization and caching of intermediate results that several steps read."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from emberline.session import is_local
from emberline.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that every executor can access.

    It is deleted when the enclosing `scratch_scope` ends, or at application exit if there is none.
    """
    root, scope = _shared_folder(spark), _scope.get()
    if scope is None:
        return root.child_until_exit(f"emberline-{label}").path
    return scope.enter_context(root.temporary_child(f"emberline-{label}")).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a `with` block's scratch folders on exit, so long-running jobs don't accumulate them."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, to truncate lineage and survive executor loss."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate files."""
    folder = create_scratch_folder(spark, label)
    with leaving_no_files(spark):
        return _write_and_reload(compute(), folder)


@contextmanager
def leaving_no_files(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each step of a `with` block, and its scratch folders on exit."""
    with ExitStack() as stack:
        previous = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        stack.callback(spark.conf.set, SHUFFLE_CLEANUP_SETTING, previous)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        stack.enter_context(scratch_scope())
        yield


@contextmanager
def staged_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when this `with` block exits."""
    with _shared_folder(rows.sparkSession).temporary_child(
        f"emberline-{label}"
    ) as folder:
        yield _write_and_reload(rows, folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _shared_folder(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return Folder(spark, root)
    if not is_local(spark.sparkContext.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Folder(spark, tempfile.gettempdir())
