"""Row enrichment from a remote service that only supports single-key lookups."""

from __future__ import annotations

import asyncio
import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.plans.joins import join_skewed
from emberline.plans.scratch import materialize
from emberline.plans.tasks import pickle_module_by_value, estimate_sort_tasks

pickle_module_by_value(__name__)


class LookupClient(Protocol):
    """A service client. Methods may be `async`; a synchronous `lookup` runs in a thread pool."""

    def lookup(self, key: Any) -> Any:
        """Return the value for `key`, which may be None. An exception counts as a failed lookup."""

    def close(self) -> Any: ...


def with_lookup(
    rows: DataFrame,
    key: str,
    client_factory: Callable[[], LookupClient],
    output_col: str,
    *,
    fallback: str = "unknown",
    max_in_flight: int = 100,
    timeout_s: float = 5.0,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Look up each row's `key`, adding the string column `output_col` and `lookup_status`.

    The status is 'ok', 'error' or 'timeout'. Failed lookups get the `fallback` value, so no rows
    are dropped. Each task calls `client_factory` once and makes at most `max_in_flight` concurrent
    requests. Keys are deduplicated and results are materialized eagerly, so recomputing the output
    never calls the service again. The output is unordered unless `order_by` is given.

    The timeout starts when a request is sent. A blocking call cannot be interrupted and holds its
    concurrency slot until it returns, so a synchronous client needs its own timeout to avoid
    hanging indefinitely.
    """

    def lookup_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _LookupRunner(client_factory, max_in_flight, timeout_s) as runner:
            for batch in batches:
                responses = runner.ask(batch["_key"].field(key).to_pylist())
                for idx, name in enumerate(("lookup_status", output_col)):
                    values = pa.array(
                        [response[idx] for response in responses], pa.string()
                    )
                    batch = batch.append_column(name, values)
                yield batch

    # Wrap the join key in a struct to make the join null-safe. Even a small partition can trigger
    # many slow requests, so the partition count is fixed rather than left to AQE.
    keyed = rows.withColumn("_key", F.struct(key))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = keyed.select("_key").distinct().repartition(n_partitions, "_key")
    schema = keys.withColumns(
        {"lookup_status": F.lit(""), output_col: F.lit("")}
    ).schema.toNullable()
    lookup_results = materialize(
        keys.mapInArrow(lookup_partition, schema), "answers"
    ).withColumn(
        output_col,
        F.when(F.col("lookup_status") == "ok", F.col(output_col)).otherwise(fallback),
    )
    n_tasks = estimate_sort_tasks(rows.sparkSession, rows.count())
    enriched = join_skewed(keyed, lookup_results, ["_key"], n_tasks=n_tasks).drop(
        "_key"
    )
    if not order_by:
        return enriched
    partitioned = (
        enriched.repartitionByRange(n_tasks, *order_by) if n_tasks else enriched
    )
    return partitioned.orderBy(*order_by)


class _LookupRunner:
    """Manage one task's client and the event loop that runs its lookups concurrently."""

    def __init__(
        self,
        client_factory: Callable[[], LookupClient],
        max_in_flight: int,
        timeout_s: float,
    ) -> None:
        self._connect = client_factory
        self._max_in_flight = max_in_flight
        self._timeout_s = timeout_s
        self._loop = asyncio.Runner()
        # A timed-out blocking call keeps its thread, so it still counts as in flight.
        self._threads = ThreadPoolExecutor(max_in_flight)
        self._free_threads = asyncio.Semaphore(max_in_flight)

    def __enter__(self) -> _LookupRunner:
        self._client = self._loop.run(_maybe_await(self._connect))
        return self

    def __exit__(self, *_) -> None:
        try:
            self._loop.run(_maybe_await(self._client.close))
        finally:
            self._threads.shutdown(wait=False, cancel_futures=True)
            self._loop.close()

    def ask(self, keys: Sequence[Any]) -> list[tuple[str, str | None]]:
        """Look up `keys` concurrently and return (status, value) pairs in input order."""
        responses: list = [None] * len(keys)
        pending_keys = enumerate(keys)

        async def run_worker() -> None:
            for idx, key in pending_keys:
                responses[idx] = await self._call(key)

        async def run_workers() -> None:
            await asyncio.gather(*[run_worker() for _ in range(self._max_in_flight)])

        self._loop.run(run_workers())
        return responses

    async def _call(self, key: Any) -> tuple[str, str | None]:
        lookup = self._client.lookup
        try:
            if inspect.iscoroutinefunction(lookup):
                request = lookup(key)
            else:
                await self._free_threads.acquire()
                future = asyncio.wrap_future(self._threads.submit(lookup, key))
                future.add_done_callback(lambda _: self._free_threads.release())
                request = asyncio.shield(future)
            value = await asyncio.wait_for(request, self._timeout_s)
        except TimeoutError:
            return "timeout", None
        except Exception:
            return "error", None
        return "ok", None if value is None else str(value)


async def _maybe_await(func: Callable[[], Any]) -> Any:
    result = func()
    return await result if inspect.isawaitable(result) else result
