"""Jobs that compute window maxima over out-of-order readings and repair them with late data.

The jobs share one output folder with the tables `windows`, `late` and (streaming only) `audit`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import named
from emberline.operators import lateness
from emberline.operators.lateness import DEFAULT_POLICY, WINDOW_KEY, LatenessPolicy
from emberline.operators.readings import complete, merge
from emberline.plans.scratch import materialize
from emberline.plans.tasks import run_concurrently
from emberline.sources.feeds import SENSOR_READINGS
from emberline.sources.tables import FolderTable, open_folder_tables
from emberline.streaming.arrivals import run_in_arrival_order
from emberline.streaming.progress import ProgressStore, max_time, get_time_range
from emberline.streaming.runner import DEFAULT_OPTIONS, MicroBatch, RunOptions


def keep_window_maxima(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    policy: LatenessPolicy = DEFAULT_POLICY,
) -> None:
    """Maintain per-sensor window maxima over a stream whose files are in arrival order.

    A reading within the allowed lateness updates its window's row in `windows`. Later readings are
    written to `late` instead, with the watermark at arrival. When a window closes, `audit` records
    its on-time count and the closing watermark.
    """
    windows_table, late_table, audit_table = open_folder_tables(
        spark, output, ["windows", "late", "audit"]
    ).values()
    state_table = FolderTable(spark, f"{checkpoint}/revisable", expires=True)
    progress = ProgressStore(spark, f"{checkpoint}/progress")

    def update_windows(
        classified: DataFrame,
        deadlines: DataFrame,
        max_event_ms: int | None,
        batch: MicroBatch,
    ) -> int | None:
        """Update `windows` and `audit`, and return the new maximum event time."""
        maxima = lateness.compute_window_maxima(classified.filter("NOT is_late"))
        if max_event_ms is not None:
            maxima = lateness.merge_maxima(merge(maxima, state_table.read()))
        upserted = windows_table.written_in(
            windows_table.upsert(
                _with_zero_repair_count(maxima), WINDOW_KEY, batch.token
            )
        )

        previously_open = upserted.filter(~policy.is_closed(max_event_ms))
        closures = lateness.audit_window_closures(previously_open, deadlines).dropna(
            subset="closing_seq"
        )
        audit_table.append(closures, batch.token)

        max_event_ms = max_time(max_event_ms, get_time_range(complete(batch.rows))[1])
        state_table.replace(
            upserted.filter(~policy.is_expired(max_event_ms)), batch.token
        )
        return max_event_ms

    def process_batch(batch: MicroBatch) -> None:
        max_event_ms = progress.before(batch.number).get("front_ms")
        readings = complete(batch.rows)
        deadlines = lateness.compute_window_deadlines(readings, policy, max_event_ms)
        classified = lateness.with_lateness(readings, deadlines, policy, max_event_ms)

        def write_late_readings() -> None:
            late_readings = classified.filter("is_late").drop("is_on_time", "is_late")
            late_readings = lateness.with_watermark_for_subset(
                late_readings, readings, policy, max_event_ms
            )
            late_table.append(late_readings, batch.token)

        writes = [
            lambda: update_windows(classified, deadlines, max_event_ms, batch),
            write_late_readings,
        ]
        new_max_event_ms, _ = run_concurrently(spark, writes)
        progress.record(batch.number, front_ms=new_max_event_ms)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_in_arrival_order(stream, process_batch, checkpoint, options)


def store_window_maxima(
    spark: SparkSession,
    source: str,
    output: str,
    policy: LatenessPolicy = DEFAULT_POLICY,
) -> None:
    """Write the window maxima of stored readings to `windows`.

    Readings beyond the allowed lateness are written to `late` instead.
    """
    windows_table, late_table = open_folder_tables(
        spark, output, ["windows", "late"]
    ).values()
    readings = SENSOR_READINGS.read(spark, source)
    classified = lateness.with_lateness(
        readings, lateness.compute_window_deadlines(readings, policy), policy
    )
    writes = [
        lambda: windows_table.replace(
            _with_zero_repair_count(
                lateness.compute_window_maxima(classified.filter("NOT is_late"))
            )
        ),
        lambda: late_table.replace(classified.filter("is_late")),
    ]
    run_concurrently(spark, writes)


def repair_window_maxima(spark: SparkSession, output: str) -> DataFrame:
    """Merge the `late` readings into `windows` and return each changed window's old and new values.

    `n_repaired` counts the late readings already merged into a window, which makes the repair
    idempotent.
    """
    windows_table, late_table = open_folder_tables(
        spark, output, ["windows", "late"]
    ).values()
    late_maxima = lateness.compute_window_maxima(
        late_table.read().withColumn("is_on_time", F.lit(False))
    )
    n_before = F.zeroifnull("stored.n")
    n_repaired = F.zeroifnull("stored.n_repaired")
    repairs = (
        late_maxima.alias("late")
        .join(windows_table.read().alias("stored"), list(WINDOW_KEY), "left")
        .filter(F.col("late.n") > n_repaired)
        .select(
            *WINDOW_KEY,
            *named(
                n_before=n_before,
                max_before="stored.max_temperature",
                n=n_before - n_repaired + F.col("late.n"),
                max_temperature=F.greatest(
                    "stored.max_temperature", "late.max_temperature"
                ),
                first_seq=F.coalesce("stored.first_seq", "late.first_seq"),
                first_ts_ms=F.coalesce("stored.first_ts_ms", "late.first_ts_ms"),
                n_revising=F.zeroifnull("stored.n_revising"),
                n_repaired="late.n",
            ),
        )
    )
    repairs = materialize(repairs, "repairs")
    windows_table.upsert(repairs.select(*windows_table.schema.names), WINDOW_KEY)
    return repairs.select(
        "sensor_id",
        "window_start_ms",
        "n_before",
        "max_before",
        *named(n_after="n", max_after="max_temperature"),
    )


def _with_zero_repair_count(maxima: DataFrame) -> DataFrame:
    return maxima.withColumn("n_repaired", F.lit(0).cast("bigint"))
