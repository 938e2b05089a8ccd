"""Queries on e-commerce user behavior, such as page views and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import dashboards
from emberline.operators import behavior
from emberline.queries.common import floor_sql, run_stream
from emberline.sources.feeds import USER_BEHAVIOR
from emberline.sources.tables import read_table


def pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors per item."""
    views_df = behavior.filter_page_views(USER_BEHAVIOR.load(spark, data_dir))
    return behavior.count_views_and_visitors(views_df, ["item_id"])


PV_UV_SQL = """
SELECT item_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY item_id"""


def daily_pv_uv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's final page view and unique visitor counts per day and category."""
    source_path = USER_BEHAVIOR.path_in(data_dir)
    return read_table(
        spark, run_stream(dashboards.publish_daily_traffic, spark, source_path)
    )


DAILY_PV_UV_STREAM_SQL = """
SELECT epoch_ms(ts_ms)::DATE AS utc_day, category_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' AND ts_ms IS NOT NULL GROUP BY ALL"""


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per category, daily and over the whole period."""
    return behavior.estimate_unique_visitors(USER_BEHAVIOR.load(spark, data_dir))


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's three most viewed items per one-hour window, sliding every five minutes."""
    source_path = USER_BEHAVIOR.path_in(data_dir)
    return read_table(
        spark, run_stream(dashboards.publish_hot_items, spark, source_path)
    )


HOT_ITEMS_STREAM_SQL = f"""
SELECT window_end_ms,
    (row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, item_id))::INT
        AS rank_no,
    item_id, count(*) AS n_views
FROM (
    SELECT item_id, {floor_sql(300_000)} + 300000 * unnest(range(1, 13)) AS window_end_ms
    FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_ms IS NOT NULL)
GROUP BY window_end_ms, item_id QUALIFY rank_no <= 3"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and count views, purchases and distinct items per session."""
    return behavior.visits(USER_BEHAVIOR.load(spark, data_dir))


USER_SESSIONS_SQL = """
SELECT user_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS n_events,
    count(*) FILTER (behavior = 'pv') AS n_views, count(*) FILTER (behavior = 'buy') AS n_buys,
    count(DISTINCT item_id) AS n_items
FROM (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts_ms) AS visit
    FROM (
        SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS gap
        FROM user_behavior WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL))
GROUP BY user_id, visit"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each funnel stage: view, then cart or favorite, then purchase."""
    return behavior.conversion_funnel(USER_BEHAVIOR.load(spark, data_dir))


CONVERSION_FUNNEL_SQL = """
WITH actions AS (
    SELECT * FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL
), viewed AS (
    SELECT * FROM actions WHERE behavior = 'pv'
), interested AS (
    SELECT * FROM actions a SEMI JOIN viewed v
        ON a.user_id = v.user_id AND a.item_id = v.item_id AND a.ts_ms > v.ts_ms
    WHERE behavior IN ('cart', 'fav')
), bought AS (
    SELECT * FROM actions a SEMI JOIN interested i
        ON a.user_id = i.user_id AND a.item_id = i.item_id AND a.ts_ms > i.ts_ms
    WHERE behavior = 'buy'
)
SELECT item_id, count(DISTINCT user_id) AS n_viewed,
    count(DISTINCT user_id) FILTER (behavior IN ('cart', 'fav')) AS n_interested,
    count(DISTINCT user_id) FILTER (behavior = 'buy') AS n_bought,
    n_bought / n_viewed AS conversion_rate
FROM (FROM viewed UNION ALL FROM interested UNION ALL FROM bought)
GROUP BY item_id"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same day."""
    return behavior.compute_retention(USER_BEHAVIOR.load(spark, data_dir))


USER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, epoch_ms(ts_ms)::DATE AS day FROM user_behavior
    WHERE user_id IS NOT NULL AND ts_ms BETWEEN -62135596800000 AND 253402300799999
), users AS (
    SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id
)
SELECT cohort_day, (day - cohort_day)::INT AS day_no, cohort_size, count(*) AS n_active,
    count(*) / cohort_size AS retention_rate
FROM active JOIN users USING (user_id)
JOIN (SELECT cohort_day, count(*) AS cohort_size FROM users GROUP BY ALL) USING (cohort_day)
GROUP BY cohort_day, day_no, cohort_size"""
