"""Helpers for sizing Spark tasks, running actions concurrently and shipping code to executors."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6

SORT_ROWS_SETTING = "spark.emberline.sortRows"
DEFAULT_SORT_ROWS = 500_000
# This cap is exceeded only if `spark.sql.shuffle.partitions` is set higher.
MAX_SORT_TASKS = 100_000
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

# Per session and setting, the stack of values overridden by active `with_settings` blocks.
_overridden_settings: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_overridden_settings_lock = Lock()


def estimate_sort_tasks(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of tasks needed to sort `n_rows`, or None if one task is enough.

    Spark sizes tasks by compressed bytes, up to a fixed task count. Readings compress so well
    that each task would hold many millions of rows, and keep growing once that count is reached.
    """
    required_tasks = math.ceil(
        n_rows / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )
    if required_tasks <= 1:
        return None
    max_tasks = max(MAX_SORT_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cores = spark.sparkContext.defaultParallelism
    return min(max_tasks, cores * math.ceil(required_tasks / cores))


def dealt(rows: DataFrame, n_tasks: int | None, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into `n_tasks`, if given. Windows and joins on `keys` reuse the shuffle."""
    return rows.repartition(n_tasks, *keys) if n_tasks and keys else rows


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session-wide settings for the duration of a `with` block.

    Blocks that set the same value may overlap across threads. The last to exit restores the
    original value.
    """

    def restore(name: str) -> None:
        with _overridden_settings_lock:
            if (previous := _overridden_settings[spark][name].pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous)

    with ExitStack() as stack:
        with _overridden_settings_lock:
            previous_values = _overridden_settings.setdefault(spark, {})
            for name, value in settings.items():
                previous_values.setdefault(name, []).append(spark.conf.get(name, None))
                stack.callback(restore, name)
                spark.conf.set(name, value)
        yield


def scan_parallelism(
    spark: SparkSession, n_tasks: int | None
) -> AbstractContextManager[None]:
    """Split each file scan in a `with` block into about `n_tasks` tasks, if given.

    A task buffers all the rows that it writes to a wide shuffle, and a default-sized input split
    contains many millions of compressed readings.
    """
    return with_settings(spark, {SCAN_TASKS_SETTING: str(n_tasks)} if n_tasks else {})


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with their tasks, so executors don't need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
