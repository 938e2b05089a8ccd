"""E-commerce clickstream analytics: page views, unique visitors, sessions and conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.times import (
    MIN_TIMESTAMP_MS,
    HOUR,
    MAX_TIMESTAMP_MS,
    MINUTE,
    period_index,
    period_start,
    utc_day,
)
from emberline.functions.values import named
from emberline.operators.ranking import top_n
from emberline.operators.readings import has_key_and_timestamp, merge
from emberline.operators.windows import group_by_window, with_session
from emberline.plans.joins import join_skewed
from emberline.plans.scratch import materialize
from emberline.plans.slicing import Slicing
from emberline.plans.timeline import Timeline


def filter_page_views(events: DataFrame) -> DataFrame:
    return events.filter(_has_behavior("pv"))


def count_views_per_visitor(views: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count page views `pv` per group and user, summing `pv` if the input is pre-aggregated."""
    pv = F.sum("pv") if "pv" in views.columns else F.count("*")
    return views.groupBy(*group_cols, "user_id").agg(pv.alias("pv"))


def count_views_and_visitors(views: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count page views `pv` and exact unique visitors `uv` per group.

    Aggregating by user first spreads a skewed group across partitions.
    """
    visitors = count_views_per_visitor(views, group_cols)
    return visitors.groupBy(*group_cols).agg(
        *named(pv=F.sum("pv"), uv=F.count("user_id"))
    )


def estimate_unique_visitors(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count views and estimate visitors per category and day; category totals have null `utc_day`.

    The daily HyperLogLog sketches are merged for the total, so views are read and shuffled once.
    """
    daily = (
        filter_page_views(events)
        .filter(has_key_and_timestamp("category_id"))
        .groupBy("category_id", utc_day("ts_ms").alias("utc_day"))
        .agg(*named(pv=F.count("*"), sketch=F.hll_sketch_agg("user_id", sketch_bits)))
    )
    grouping_sets = [["category_id", "utc_day"], ["category_id"]]
    return daily.groupingSets(grouping_sets, "category_id", "utc_day").agg(
        *named(
            pv=F.sum("pv"), uv_estimate=F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        )
    )


def count_item_views(events: DataFrame, slide_ms: int = 5 * MINUTE) -> DataFrame:
    """Count `n_views` per item and `slide_ms` period, with the period start as `ts_ms`."""
    return (
        filter_page_views(events)
        .filter(has_key_and_timestamp("item_id"))
        .groupBy("item_id", period_start("ts_ms", slide_ms).alias("ts_ms"))
        .agg(F.count("*").alias("n_views"))
    )


def top_viewed_items(
    view_counts: DataFrame, n: int = 3, size_ms: int = HOUR, slide_ms: int = 5 * MINUTE
) -> DataFrame:
    """Return the `n` most viewed items per sliding window, given `count_item_views` output.

    An item that has fewer views in all windows around a period than `n` others have in the period
    alone cannot rank in those windows. Pruning these avoids exploding most counts into each window.
    """
    if size_ms % slide_ms:
        raise ValueError("a window must be a whole number of periods")
    views_sum = F.sum("n_views").alias("n_views")
    sort_order = [F.desc("n_views"), "item_id"]
    # Even a hot item has just one row per period, so this window needs no slicing for skew.
    item_window = Window.partitionBy("item_id").orderBy(period_index("ts_ms", slide_ms))
    surrounding_window = item_window.rangeBetween(
        -(size_ms // slide_ms), size_ms // slide_ms
    )
    counts = (
        view_counts.repartition("item_id")
        .groupBy("item_id", "ts_ms")
        .agg(views_sum)
        .withColumn("_around", F.sum("n_views").over(surrounding_window))
    )
    cutoffs = top_n(counts, n, sort_order, ["ts_ms"]).filter(F.col("rank_no") == n)
    pruned = counts.join(
        cutoffs.select("ts_ms", *named(_bar="n_views")), "ts_ms", "left"
    ).filter(F.col("_around") >= F.zeroifnull("_bar"))
    totals = group_by_window(pruned, size_ms, slide_ms, ["item_id"]).agg(views_sum)
    ranked = top_n(totals, n, sort_order, ["window_end_ms"])
    return ranked.select("window_end_ms", "rank_no", "item_id", "n_views")


def visits(events: DataFrame, gap_ms: int = 30 * MINUTE) -> DataFrame:
    """Return one row per user session. A session ends after more than `gap_ms` of inactivity.

    Events for cold user keys are shuffled once. Hot keys are sliced; events have no unique id to
    split a large run of duplicates on, so identical rows are pre-aggregated first.
    """
    tie_cols = {
        "_has_item": F.isnotnull("item_id").cast("int"),
        "_item": F.zeroifnull("item_id"),
    }
    counters = {
        "n_events": F.lit(1),
        "n_views": F.when(_has_behavior("pv"), 1).otherwise(0),
        "n_buys": F.when(_has_behavior("buy"), 1).otherwise(0),
    }
    sums = [F.sum(name).alias(name) for name in counters]

    def sessionize(timeline: Timeline) -> DataFrame:
        rows = with_session(timeline, gap_ms, first_ts_ms="ts_ms").rows
        return rows.groupBy("user_id", "first_ts_ms").agg(
            F.max("ts_ms").alias("last_ts_ms"),
            *sums,
            F.count_distinct("item_id").alias("n_items"),
        )

    events = events.withColumns({**tie_cols, **counters})
    slicing = Slicing.of(
        events, ["user_id"], ["ts_ms", *tie_cols], has_key_and_timestamp("user_id")
    )
    valid = events.filter(has_key_and_timestamp("user_id"))
    cold = valid.filter(~slicing.is_hot())
    hot = (
        valid.filter(slicing.is_hot())
        .groupBy("user_id", "ts_ms", "item_id", *tie_cols)
        .agg(*sums)
    )
    return merge(
        sessionize(Timeline(cold, slicing.for_cold_keys())),
        sessionize(Timeline(hot, slicing)),
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count users per item at each ordered funnel stage: view, interest, then purchase.

    A user converts if some 'cart' or 'fav' lies strictly between their first view and their last
    purchase, so three aggregates per user and item avoid sorting their events.
    """
    keys = ["user_id", "item_id"]
    events = events.filter(has_key_and_timestamp("user_id") & F.isnotnull("item_id"))

    def timestamp_if(*behaviors: str) -> Column:
        return F.when(_has_behavior(*behaviors), F.col("ts_ms"))

    stage_times = events.groupBy(*keys).agg(
        *named(
            first_view=F.min(timestamp_if("pv")),
            last_interest=F.max(timestamp_if("cart", "fav")),
            last_buy=F.max(timestamp_if("buy")),
        )
    )
    viewers = materialize(stage_times.filter(F.isnotnull("first_view")), "viewers")
    interest_events = (
        events.filter(_has_behavior("cart", "fav")).select(*keys, "ts_ms").distinct()
    )
    buyers = (
        join_skewed(interest_events, viewers.filter("first_view < last_buy"), keys)
        .filter("first_view < ts_ms AND ts_ms < last_buy")
        .select(*keys)
        .distinct()
    )
    n_bought = F.count("bought")
    n_viewed = F.count("first_view")
    return (
        merge(viewers, buyers.withColumn("bought", F.lit(True)))
        .groupBy("item_id")
        .agg(
            *named(
                n_viewed=n_viewed,
                n_interested=F.count_if(F.col("last_interest") > F.col("first_view")),
                n_bought=n_bought,
                conversion_rate=n_bought / n_viewed,
            )
        )
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """For each cohort of users first seen on a UTC day, count those active `day_no` days later.

    Events are deduplicated by user and day first, so no window grows with a user's traffic.
    """
    has_valid_timestamp = F.col("ts_ms").between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
    # Every user in a cohort is active on its first day, so the maximum is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_day"))
    return (
        events.filter(F.isnotnull("user_id") & has_valid_timestamp)
        .select("user_id", utc_day("ts_ms").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_no"))
        .agg(F.count("*").alias("n_active"))
        .select("cohort_day", "day_no", cohort_size.alias("cohort_size"), "n_active")
        .withColumn("retention_rate", F.col("n_active") / F.col("cohort_size"))
    )


def _has_behavior(*behaviors: str) -> Column:
    return F.col("behavior").isin(*behaviors)
