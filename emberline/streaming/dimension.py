"""Caching for a dimension table that may change or become unavailable during stream lookups."""

from __future__ import annotations

import logging
import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from emberline.plans.joins import fits_broadcast
from emberline.plans.scratch import staged_briefly

logger = logging.getLogger(__name__)

SOURCE_ERRORS = (PySparkException, Py4JJavaError, OSError)


@dataclass(frozen=True)
class DimensionSnapshot:
    """A snapshot of a dimension table.

    `status` is 'ok', or 'stale' if a refresh failed. If no load has ever succeeded, the snapshot
    is empty and the status is 'error' or 'timeout'.
    """

    rows: DataFrame
    is_small: bool
    status: str


class DimensionCache(ExitStack):
    """Caches the result of `load`, refreshing it when the snapshot is older than `max_age_s`.

    Batches join against the snapshot, so they put no load on the source and survive short outages.
    A source that returns no first row within `timeout_s` is treated as unavailable; one that
    responds is copied in full with no timeout. Use as a context manager to release the last
    snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[], DataFrame],
        schema: str,
        max_age_s: float = 300.0,
        timeout_s: float | None = None,
    ) -> None:
        super().__init__()
        self.spark = spark
        self.load = load
        self.schema = schema
        self.max_age_s = max_age_s
        self.timeout_s = timeout_s
        self._copy: DimensionSnapshot | None = None
        self._copied_at = 0.0

    def no_older_than(self, max_staleness_s: float) -> DimensionSnapshot:
        """Return a snapshot. Raise if a refresh fails and no cached snapshot is recent enough."""
        now = time.monotonic()
        if self._copy and now - self._copied_at < min(self.max_age_s, max_staleness_s):
            return self._copy
        try:
            self._refresh(now)
        except SOURCE_ERRORS as error:
            if not self._copy or time.monotonic() - self._copied_at >= max_staleness_s:
                raise
            logger.warning("the dimension could not be refreshed: %s", error)
            return replace(self._copy, status="stale")
        return self._copy

    def current(self) -> DimensionSnapshot:
        """Return the latest available snapshot of any age, falling back to an empty one."""
        try:
            return self.no_older_than(math.inf)
        except SOURCE_ERRORS as error:
            logger.warning("the dimension could not be read: %s", error)
            status = "timeout" if isinstance(error, TimeoutError) else "error"
            return DimensionSnapshot(
                self.spark.createDataFrame([], self.schema), True, status
            )

    def _refresh(self, now: float) -> None:
        source = self.load()
        if self.timeout_s is not None:
            with _job_timeout(self.spark, self.timeout_s):
                source.isEmpty()
        with ExitStack() as stack:
            staged = stack.enter_context(staged_briefly(source, "dimension"))
            self._copy, self._copied_at = (
                DimensionSnapshot(staged, fits_broadcast(staged), "ok"),
                now,
            )
            self.close()
            self.push(stack.pop_all())


@contextmanager
def _job_timeout(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel Spark jobs in the `with` block that exceed the timeout, and raise TimeoutError."""
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    expired = threading.Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(0.2 if expired.is_set() else seconds):
            expired.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if expired.is_set():
            raise TimeoutError(f"gave up after {seconds} s") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
