"""Standard reports over SQL views, with a single entry point to generate them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, SECOND
from emberline.functions.values import named
from emberline.operators import (
    aggregates,
    behavior,
    patterns,
    ranking,
    readings,
    running,
    windows,
)
from emberline.operators.enrichment import with_placement
from emberline.plans.tasks import run_concurrently
from emberline.sources.feeds import SENSOR_META, SENSOR_READINGS, USER_BEHAVIOR
from emberline.sources.tables import FolderTable
from emberline.streaming.views import register_readings

Report = str | Callable[[SparkSession], DataFrame]


def _load_readings(spark: SparkSession) -> DataFrame:
    return spark.table("readings").select(*readings.READING_COLUMNS)


def _make_readings_report(operator: Callable[..., DataFrame], *args: object) -> Report:
    return lambda spark: operator(_load_readings(spark), *args)


def _build_warm_sensors_report(spark: SparkSession) -> DataFrame:
    return aggregates.warm_sensors(aggregates.sensor_stats(_load_readings(spark)))


def _build_dashboard_report(spark: SparkSession) -> DataFrame:
    return aggregates.dashboard(
        aggregates.dashboard_partial_aggregates(_load_readings(spark))
    )


def _load_readings_with_placement(spark: SparkSession) -> DataFrame:
    return with_placement(_load_readings(spark), spark.table("placements"))


def _build_page_traffic_report(spark: SparkSession) -> DataFrame:
    return behavior.count_views_and_visitors(
        behavior.filter_page_views(spark.table("actions")), ["item_id"]
    )


# Each report is a SQL query or a function over the `readings`, `placements` and `actions` views.
REPORTS: Mapping[str, Report] = {
    "temperatures": "SELECT sensor_id, temperature FROM readings",
    "warm_readings": "SELECT * EXCEPT (processing_time) FROM readings WHERE temperature > 20",
    "sensor_stats": _make_readings_report(aggregates.sensor_stats),
    "warm_sensors": _build_warm_sensors_report,
    "fleet_stats": _make_readings_report(aggregates.fleet_stats),
    "dashboard": _build_dashboard_report,
    "above_average": _make_readings_report(aggregates.above_average),
    "last_arrived": _make_readings_report(aggregates.last_arrived),
    "newest_readings": _make_readings_report(
        ranking.latest, ["sensor_id"], readings.EVENT_ORDER
    ),
    "hottest_overall": _make_readings_report(ranking.hottest, 3),
    "hottest_per_sensor": _make_readings_report(ranking.hottest, 2, ["sensor_id"]),
    "hottest_per_area": _make_readings_report(ranking.hottest_per_area),
    "warmest_per_minute": _make_readings_report(ranking.warmest_sensors_per_window),
    "five_second_windows": _make_readings_report(windows.window_stats, 5 * SECOND),
    "sliding_windows": _make_readings_report(
        windows.window_stats, 10 * SECOND, 5 * SECOND
    ),
    "minute_windows": _make_readings_report(windows.window_stats, MINUTE),
    "cumulative_windows": _make_readings_report(windows.cumulative_sums),
    "levels": _make_readings_report(readings.classify),
    "cleaned": _make_readings_report(readings.clean),
    "threshold_alerts": _make_readings_report(readings.threshold_alerts),
    "trend": _make_readings_report(running.trend),
    "rising_triples": _make_readings_report(patterns.rising_triples),
    "placed_readings": _load_readings_with_placement,
    "page_traffic": _build_page_traffic_report,
}


def deliver_reports(
    spark: SparkSession,
    source: str,
    placements: str,
    actions: str,
    output: str,
    reports: Mapping[str, Report] = REPORTS,
) -> DataFrame:
    """Register the three views, overwrite each report's table in `output`, and return a summary.

    The summary has one row per `report`, with its `n_rows` and `column_names`.
    """
    register_readings(SENSOR_READINGS.read(spark, source), "readings")
    SENSOR_META.read(spark, placements).createOrReplaceTempView("placements")
    USER_BEHAVIOR.read(spark, actions).createOrReplaceTempView("actions")

    def write_report(name: str, report: Report) -> DataFrame:
        report_df = spark.sql(report) if isinstance(report, str) else report(spark)
        table = FolderTable(spark, f"{output}/{name}")
        table.replace(report_df)
        column_names = F.lit(", ".join(report_df.columns))
        summary_columns = named(
            report=F.lit(name), n_rows=F.count("*"), column_names=column_names
        )
        return table.read().agg(*summary_columns)

    writes = [partial(write_report, name, report) for name, report in reports.items()]
    return readings.merge(*run_concurrently(spark, writes))
