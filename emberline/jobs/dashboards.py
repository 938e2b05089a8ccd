"""Streaming jobs that incrementally update published lists, leaderboards and metrics tables.

Per-sensor metrics use streaming aggregations. Metrics that need a row per visitor, or per item and
period, store those rows in Parquet and recompute the groups affected by each batch. This handles
arbitrarily late events without holding streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import DAY, HOUR, MINUTE, period_start, utc_day
from emberline.operators import aggregates, behavior
from emberline.operators.ranking import hottest, hottest_per_area, rank_window_means
from emberline.operators.readings import complete, merge
from emberline.operators.windows import group_by_window
from emberline.sources.feeds import SENSOR_READINGS, USER_BEHAVIOR
from emberline.sources.tables import FolderTable, semi_join, anti_join
from emberline.streaming.runner import (
    DEFAULT_OPTIONS,
    MicroBatch,
    RunOptions,
    run_aggregates,
    run_batches,
)
from emberline.streaming.shelves import BucketedCopy, bucket_by_period


def list_warm_sensors(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    threshold: float = 25.0,
) -> None:
    """Publish sensors whose mean exceeds the threshold, removing those that no longer qualify."""
    output_table = FolderTable(spark, output, expires=True)

    def process_batch(batch: MicroBatch) -> None:
        warm_df = aggregates.warm_sensors(batch.rows, threshold)
        if output_table.exists():
            warm_df = merge(
                anti_join(output_table.read(), batch.rows, ["sensor_id"]), warm_df
            )
        output_table.replace(warm_df, batch.token)

    stats_df = aggregates.sensor_stats(
        SENSOR_READINGS.stream(spark, source, options.max_files)
    )
    run_aggregates(stats_df, process_batch, checkpoint, options)


def publish_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Publish a single row of summary metrics for the entire sensor stream."""
    output_table = FolderTable(spark, output, expires=True)
    partials_table = FolderTable(spark, f"{checkpoint}/tallies", expires=True)

    def process_batch(batch: MicroBatch) -> None:
        partials_table.upsert(batch.rows, ["sensor_id"], batch.token)
        output_table.replace(aggregates.dashboard(partials_table.read()), batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_aggregates(
        aggregates.dashboard_partial_aggregates(stream),
        process_batch,
        checkpoint,
        options,
    )


def publish_leaderboard(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    n: int = 2,
    per: str = "area",
) -> None:
    """Publish the `n` hottest readings per 'area', per 'sensor' or for the whole 'site'.

    A reading that drops out of the top `n` cannot re-enter, so the output is the only state needed.
    """
    rank_functions = {
        "area": lambda readings: hottest_per_area(readings, n),
        "sensor": lambda readings: hottest(readings, n, ["sensor_id"]),
        "site": lambda readings: hottest(readings, n),
    }
    if per not in rank_functions:
        raise ValueError(f"per must be one of {list(rank_functions)}")
    output_table = FolderTable(spark, output, expires=True)

    def process_batch(batch: MicroBatch) -> None:
        candidates_df = (
            merge(batch.rows, output_table.read())
            if output_table.exists()
            else batch.rows
        )
        output_table.replace(rank_functions[per](candidates_df), batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_batches(stream, process_batch, checkpoint, options)


def publish_window_rankings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    n: int = 3,
    size_ms: int = MINUTE,
) -> None:
    """Maintain the `n` warmest sensors per window, re-ranking windows that receive late data."""
    output_table = FolderTable(spark, output, expires=True)
    sums_table = FolderTable(spark, f"{checkpoint}/sums")
    bucketed_sums = BucketedCopy(
        sums_table,
        f"{checkpoint}/shelves",
        hour=bucket_by_period("window_end_ms", HOUR),
    )

    def process_batch(batch: MicroBatch) -> None:
        agg_exprs = F.sum("temperature").alias("total"), F.count("*").alias("n")
        commit = sums_table.append(
            group_by_window(batch.rows, size_ms).agg(*agg_exprs), batch.token
        )
        means_df = (
            bucketed_sums.groups_touched_by(commit, ["window_end_ms"])
            .groupBy("sensor_id", "window_end_ms")
            .agg((F.sum("total") / F.sum("n")).alias("avg_temp"))
        )
        output_table.upsert(
            rank_window_means(means_df, n), ["window_end_ms", "rank_no"], batch.token
        )

    readings_df = complete(SENSOR_READINGS.stream(spark, source, options.max_files))
    run_batches(readings_df, process_batch, checkpoint, options)


def publish_latest_records(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Maintain each sensor's latest reading by event time and latest values by arrival order."""
    output_table = FolderTable(spark, output, expires=True)

    def process_batch(batch: MicroBatch) -> None:
        output_table.upsert(batch.rows, ["sensor_id"], batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_aggregates(
        aggregates.latest_records(stream), process_batch, checkpoint, options
    )


def publish_daily_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Maintain page views `pv` and exact unique visitors `uv` per UTC day and category."""
    group_keys = ["day_ms", "category_id"]
    output_table = FolderTable(spark, output, expires=True)
    visitors_table = FolderTable(spark, f"{checkpoint}/visitors")
    bucketed_visitors = BucketedCopy(
        visitors_table, f"{checkpoint}/shelves", day=bucket_by_period("day_ms", DAY)
    )

    def process_batch(batch: MicroBatch) -> None:
        commit = visitors_table.append(
            behavior.count_views_per_visitor(batch.rows, group_keys), batch.token
        )
        traffic_df = behavior.count_views_and_visitors(
            bucketed_visitors.groups_touched_by(commit, group_keys), group_keys
        )
        updates_df = traffic_df.select(
            utc_day("day_ms").alias("utc_day"), "category_id", "pv", "uv"
        )
        output_table.upsert(updates_df, ["utc_day", "category_id"], batch.token)

    views_df = behavior.filter_page_views(
        USER_BEHAVIOR.stream(spark, source, options.max_files)
    )
    dated_views_df = views_df.dropna(subset="ts_ms").withColumn(
        "day_ms", period_start("ts_ms", DAY)
    )
    run_batches(
        dated_views_df.select(*group_keys, "user_id"),
        process_batch,
        checkpoint,
        options,
    )


def publish_hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    n: int = 3,
    size_ms: int = HOUR,
    slide_ms: int = 5 * MINUTE,
) -> None:
    """Maintain the `n` most viewed items per sliding window."""
    output_table = FolderTable(spark, output, expires=True)
    counts_table = FolderTable(spark, f"{checkpoint}/view_counts")
    bucketed_counts = BucketedCopy(
        counts_table, f"{checkpoint}/shelves", period=bucket_by_period("ts_ms", size_ms)
    )

    def rank_affected_windows(commit: int) -> DataFrame:
        """Recompute rankings only for the windows affected by a commit."""
        new_counts_df = counts_table.written_in(commit)
        windows_df = group_by_window(
            new_counts_df.select("ts_ms").distinct(), size_ms, slide_ms, keys=()
        ).count()
        period_starts = F.sequence(
            "window_start_ms", F.col("window_end_ms") - 1, F.lit(slide_ms)
        )
        periods_df = windows_df.select(
            F.explode(period_starts).alias("ts_ms")
        ).distinct()
        counts_df = merge(
            new_counts_df,
            semi_join(
                bucketed_counts.beside(periods_df, commit), periods_df, ["ts_ms"]
            ),
        )
        ranks_df = behavior.top_viewed_items(counts_df, n, size_ms, slide_ms)
        return semi_join(ranks_df, windows_df, ["window_end_ms"])

    def process_batch(batch: MicroBatch) -> None:
        commit = counts_table.append(
            behavior.count_item_views(batch.rows, slide_ms), batch.token
        )
        if commit:
            ranks_df = rank_affected_windows(commit)
        else:
            ranks_df = behavior.top_viewed_items(
                counts_table.read(), n, size_ms, slide_ms
            )
        output_table.upsert(ranks_df, ["window_end_ms", "rank_no"], batch.token)

    views_df = behavior.filter_page_views(
        USER_BEHAVIOR.stream(spark, source, options.max_files)
    )
    run_batches(
        views_df.select("item_id", "behavior", "ts_ms"),
        process_batch,
        checkpoint,
        options,
    )
