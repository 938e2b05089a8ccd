"""Test lookups against fake remote services and a changing dimension table."""

from __future__ import annotations

import asyncio
import time
import uuid
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberline.jobs.enrichment import (
    enrich_readings,
    join_sensor_info,
    look_up_readings,
)
from emberline.operators.remote import with_lookup
from emberline.plans.joins import BROADCAST_BYTES_SETTING
from emberline.plans.scratch import create_scratch_folder
from emberline.plans.tasks import SORT_ROWS_SETTING, pickle_module_by_value
from emberline.queries.common import run_stream
from emberline.queries.enrichment import ZoneFromIdClient
from emberline.sources.feeds import SENSOR_INFO, SENSOR_READINGS
from emberline.sources.folders import Folder
from emberline.sources.tables import FolderTable, read_table
from emberline.streaming.dimension import DimensionCache
from emberline.streaming.runner import RunOptions
from tests.comparing import assert_rows_equal
from tests.samples import frame, setting, write_feed

pickle_module_by_value(__name__)


class BlockingService:
    """Fake service that doubles a key, raises on None and hangs on 0.

    On close, it writes its call count and peak concurrency to a file.
    """

    def __init__(self, report_dir: Path) -> None:
        self.reports = report_dir
        self.asked = []
        self.in_flight = set()
        self.peak = 0

    def lookup(self, key):
        time.sleep(self._begin(key))
        return self._end(key)

    def close(self):
        (self.reports / uuid.uuid4().hex).write_text(f"{len(self.asked)} {self.peak}")

    def _begin(self, key):
        self.asked.append(key)
        self.in_flight.add(key)
        self.peak = max(self.peak, len(self.in_flight))
        return 4 if key == 0 else 0.05

    def _end(self, key):
        self.in_flight.remove(key)
        return 2 * key


class AsyncService(BlockingService):
    async def lookup(self, key):
        try:
            await asyncio.sleep(self._begin(key))
        finally:
            result = self._end(key)
        return result


@pytest.mark.parametrize("service", [BlockingService, AsyncService])
def test_lookup_limits_concurrency_enforces_timeout_and_deduplicates_keys(
    spark, tmp_path, service
):
    df = spark.range(600).selectExpr("id AS seq", "nullif(id % 200, 1) AS key")
    client_factory = partial(service, tmp_path)
    limits = {"max_in_flight": 4, "timeout_s": 1}
    actual = with_lookup(
        df, "key", client_factory, "answer", order_by=["seq"], **limits
    )

    failures = {0: (0, "timeout", "unknown"), 1: (None, "error", "unknown")}
    assert [tuple(row) for row in actual.collect()] == [
        (seq, *failures.get(seq % 200, (seq % 200, "ok", str(seq % 200 * 2))))
        for seq in range(600)
    ]
    call_counts, peaks = zip(
        *[map(int, report.read_text().split()) for report in tmp_path.iterdir()]
    )
    assert sum(call_counts) == 200
    assert max(peaks) == 4


@pytest.mark.parametrize(
    ("order_by", "broadcast_bytes", "n_hot"),
    [
        (["seq"], "1000000", 1_000),
        (["seq"], "0", 1_000),
        ([], "0", 1_000),
        ([], "0", 0),
    ],
)
def test_partition_size_stays_bounded_for_large_input(
    spark, order_by, broadcast_bytes, n_hot
):
    df = spark.range(3_000).selectExpr("id * 7 % 3000 AS seq")
    df = df.withColumn("key", F.expr(f"if(seq < {n_hot}, 'hot', string(seq))"))
    with (
        setting(spark, SORT_ROWS_SETTING, "100"),
        setting(spark, BROADCAST_BYTES_SETTING, broadcast_bytes),
    ):
        actual = with_lookup(df, "key", ZoneFromIdClient, "zone", order_by=order_by)
    actual = actual.select(
        "seq", "zone", F.spark_partition_id().alias("task")
    ).collect()

    assert max(Counter(row.task for row in actual).values()) < 250
    zones = [(row.seq, row.zone) for row in (actual if order_by else sorted(actual))]
    assert zones == [
        (seq, "t" if seq < n_hot else str(seq % 10)) for seq in range(3_000)
    ]


class SlowFirstCallService(BlockingService):
    def _begin(self, key):
        super()._begin(key)
        return 2 if len(self.asked) == 1 else 0


def test_calls_queued_behind_hung_call_get_full_timeout(spark, tmp_path):
    client_factory = partial(SlowFirstCallService, tmp_path)
    limits = {"max_in_flight": 1, "timeout_s": 0.5}
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        actual = with_lookup(spark.range(10), "id", client_factory, "answer", **limits)
    assert_rows_equal(
        actual.groupBy("lookup_status").count(), [("ok", 9), ("timeout", 1)]
    )


def test_streaming_lookup_enriches_rows_and_cleans_up_scratch_files(spark, tmp_path):
    input_dir = write_feed(
        SENSOR_READINGS, [(1, "a7", 1, 1.0), (2, "", 2, 2.0)], tmp_path / "in", 2
    )
    scratch_root = Folder(
        spark, create_scratch_folder(spark, "probe").rpartition("/")[0]
    )
    existing_names = scratch_root.names()
    options = RunOptions(max_files=1, restarts=0)
    output = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/state"
    look_up_readings(
        spark, input_dir, output, checkpoint, ZoneFromIdClient, "zone", options
    )
    assert_rows_equal(
        read_table(spark, output).select("seq", "zone"), [(1, "7"), (2, "unknown")]
    )
    assert not [
        name
        for name in scratch_root.names()
        if "answers" in name and name not in existing_names
    ]


def test_running_job_picks_up_dimension_updates(spark, tmp_path):
    info_table = FolderTable(spark, f"{tmp_path}/info")

    def rename_sensor(batch_id):
        info_table.replace(
            frame(spark, SENSOR_INFO, [("a", f"name {batch_id + 1}", None, None)])
        )

    rename_sensor(-1)
    input_dir = write_feed(
        SENSOR_READINGS, [(1, "a", 1, 10.0), (2, "a", 2, 30.0)], tmp_path / "in", 2
    )
    options = RunOptions(max_files=1, after_batch=rename_sensor)
    output = run_stream(
        enrich_readings, spark, input_dir, info_table, options=options, max_age_s=0
    )
    enriched = read_table(spark, output).select("seq", "display_name", "calibrated")
    assert_rows_equal(enriched, [(1, "name 0", 10.2), (2, "name 1", 29.4)])


def test_unavailable_dimension_does_not_drop_readings(spark, tmp_path):
    input_dir = write_feed(SENSOR_READINGS, [(1, "a", 1, 22.0)], tmp_path / "in")
    output = run_stream(enrich_readings, spark, input_dir, f"{tmp_path}/missing")
    enriched = read_table(spark, output).select(
        "seq", "is_known", "display_name", "lookup_status"
    )
    assert_rows_equal(enriched, [(1, False, "unknown", "error")])


def test_dimension_cache_reuses_fresh_snapshot_and_serves_stale_during_outage(spark):
    load_calls = []

    def load():
        load_calls.append(None)
        if len(load_calls) == 2:
            raise OSError("the database is down")
        return spark.range(len(load_calls))

    with DimensionCache(spark, load, "id bigint") as cache:
        assert cache.current() is cache.current()
        cache.max_age_s = 0
        for status, row_count in [("stale", 1), ("ok", 3)]:
            snapshot = cache.current()
            assert (snapshot.status, snapshot.rows.count()) == (status, row_count)


def test_unresponsive_dimension_times_out(spark):
    hanging_df = spark.range(10**15).filter(F.xxhash64("id") == 0)
    with DimensionCache(spark, lambda: hanging_df, "id bigint", timeout_s=0.5) as cache:
        assert cache.current().status == "timeout"


def test_responsive_dimension_finishes_loading_past_timeout(spark):
    delay_ms = F.when(F.col("id") == 1, 4_000).otherwise(0).cast("long")
    sleep_expr = F.java_method(F.lit("java.lang.Thread"), F.lit("sleep"), delay_ms)
    slow_df = spark.range(2, numPartitions=2).withColumn("slept", sleep_expr)
    with DimensionCache(spark, lambda: slow_df, "id bigint", timeout_s=3) as cache:
        snapshot = cache.current()
        assert (snapshot.status, snapshot.rows.count()) == ("ok", 2)


def test_strict_join_fails_on_unreadable_dimension(spark, tmp_path):
    input_dir = write_feed(SENSOR_READINGS, [(1, "a", 1, 22.0)], tmp_path / "in")
    output = f"{tmp_path}/out"
    options = RunOptions(restarts=0)
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        join_sensor_info(
            spark,
            input_dir,
            f"{tmp_path}/missing",
            output,
            f"{tmp_path}/state",
            options,
        )
    assert not FolderTable(spark, output).exists()


def test_dimension_cache_enforces_max_staleness_during_outage(spark):
    def fail_load():
        raise OSError("the database is down")

    with DimensionCache(
        spark, lambda: spark.range(1), "id bigint", max_age_s=0
    ) as cache:
        assert cache.no_older_than(600).status == "ok"
        cache.load = fail_load
        assert cache.no_older_than(600).status == "stale"
        with pytest.raises(OSError, match="down"):
            cache.no_older_than(0)
