"""Recovery testing helpers that run a streaming job over a stored table with an interruption."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.plans.tasks import estimate_sort_tasks
from emberline.streaming.arrivals import write_arrival_files
from emberline.streaming.runner import RunOptions


class InjectedFailure(RuntimeError):
    """Raised deliberately to make Spark replay a batch."""


def run_in_two_increments(
    df: DataFrame, arrival_col: str, inbox: str, job: Callable[[str], None]
) -> None:
    """Write the early and then the remaining arrivals to `inbox`, running `job` after each."""
    min_arrival, max_arrival, n_rows = df.agg(
        F.min(arrival_col), F.max(arrival_col), F.count("*")
    ).first()
    is_early = F.col(arrival_col) <= (
        (min_arrival + max_arrival) // 2 if min_arrival is not None else 0
    )
    n_files = estimate_sort_tasks(df.sparkSession, n_rows) or 1
    for condition in (is_early, ~is_early):
        write_arrival_files(df.filter(condition), arrival_col, inbox, n_files)
        job(inbox)


def fail_once_options() -> RunOptions:
    """Return options that fail a job after it writes its first batch and restart it immediately."""
    failures = [InjectedFailure("stopping before the batch is recorded as done")]

    def fail_once(_: int) -> None:
        if failures:
            raise failures.pop()

    return RunOptions(restart_delay_s=0, after_batch=fail_once)
