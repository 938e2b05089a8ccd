"""Queries for sequence patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import event_time
from emberline.operators import incidents, patterns
from emberline.queries.common import (
    EVENT_TIME_WINDOW_SQL,
    COMPLETE_READINGS_SQL,
    floor_sql,
    run_stream,
)
from emberline.queries.orders import CREATE_EVENTS_SQL, LOGIN_FAILURES_SQL
from emberline.sources.feeds import (
    LOGIN_ATTEMPTS,
    ORDER_EVENTS,
    SENSOR_META,
    SENSOR_READINGS,
)
from emberline.streaming.revisions import get_output_names, read_results

TRIPLES_SQL = f"""(
    SELECT sensor_id, row_number() OVER w AS place, r AS a, lead(r, 1) OVER w AS b,
        lead(r, 2) OVER w AS c
    FROM {COMPLETE_READINGS_SQL} r WINDOW w AS {EVENT_TIME_WINDOW_SQL})"""
WARM_TRIPLES_SQL = f"""(
    SELECT * FROM {TRIPLES_SQL}
    WHERE least(a.temperature, b.temperature, c.temperature) > 20 AND c.ts_ms - a.ts_ms < 10000)"""
HOT_RUN_MATCHES_SQL = f"""(
    WITH hot AS (
        SELECT *, row_number() OVER w AS place, count(*) FILTER (temperature <= 25) OVER w AS run
        FROM {COMPLETE_READINGS_SQL} WINDOW w AS {EVENT_TIME_WINDOW_SQL} QUALIFY temperature > 25)
    SELECT a.seq AS first_seq, b.seq AS last_seq, a.sensor_id, b.place - a.place + 1 AS n,
        avg(b.temperature) OVER (PARTITION BY a.seq ORDER BY b.place) AS mean_temperature,
        a.temperature AS first_temperature, b.temperature AS last_temperature,
        a.ts_ms AS start_ms, b.ts_ms AS end_ms
    FROM hot a JOIN hot b ON a.sensor_id = b.sensor_id AND a.run = b.run
        AND b.place >= a.place AND b.ts_ms - a.ts_ms < 15000)"""


def three_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match three consecutive readings from a sensor above 20 degrees within ten seconds."""
    return patterns.three_above(SENSOR_READINGS.load(spark, data_dir)).drop("last_seq")


THREE_ABOVE_SQL = f"""
SELECT a.seq AS first_seq, sensor_id, a.ts_ms AS start_ms, c.ts_ms AS end_ms,
    a.temperature AS temperature_1, b.temperature AS temperature_2, c.temperature AS temperature_3
FROM {WARM_TRIPLES_SQL}"""


def rise_then_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local peaks: a rise immediately followed by a fall within twenty seconds."""
    return patterns.peaks(SENSOR_READINGS.load(spark, data_dir)).drop("end_ms")


RISE_THEN_FALL_SQL = f"""
SELECT b.seq AS peak_seq, sensor_id, b.ts_ms AS peak_ms, a.temperature AS before_temperature,
    b.temperature AS peak_temperature, c.temperature AS after_temperature
FROM {TRIPLES_SQL}
WHERE b.temperature > a.temperature AND b.temperature > c.temperature
    AND c.ts_ms - a.ts_ms < 20000"""


def rising_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match three consecutive, strictly increasing readings above 20 degrees.

    `is_disjoint` flags a non-overlapping subset of the matches.
    """
    return patterns.rising_triples(SENSOR_READINGS.load(spark, data_dir)).drop("end_ms")


RISING_TRIPLES_SQL = f"""
SELECT a.seq AS first_seq, sensor_id, c.seq AS last_seq, a.temperature AS start_temp,
    c.temperature AS end_temp, 3 AS rise_count,
    (place - min(place) OVER (PARTITION BY sensor_id, climb)) % 3 = 0 AS is_disjoint
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY sensor_id ORDER BY place) AS climb
    FROM {TRIPLES_SQL}
    WHERE a.temperature > 20 AND b.temperature > a.temperature AND c.temperature > b.temperature)"""


def high_then_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a reading above 30 degrees followed by one below 15 within thirty seconds."""
    return patterns.high_then_low(SENSOR_READINGS.load(spark, data_dir))


HIGH_THEN_LOW_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER {EVENT_TIME_WINDOW_SQL} AS place FROM {COMPLETE_READINGS_SQL})
SELECT high.seq AS high_seq, high.sensor_id, high.ts_ms AS high_ms,
    high.temperature AS high_temperature, low.seq AS low_seq, low.ts_ms AS low_ms,
    low.temperature AS low_temperature
FROM (SELECT * FROM numbered WHERE temperature > 30) high
ASOF JOIN (SELECT * FROM numbered WHERE temperature < 15) low
    ON high.sensor_id = low.sensor_id AND high.place < low.place
WHERE low.ts_ms - high.ts_ms < 30000"""


def hot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every sequence of consecutive readings above 25 degrees within fifteen seconds."""
    return patterns.hot_stretches(SENSOR_READINGS.load(spark, data_dir)).drop(
        "start_ms", "end_ms"
    )


HOT_RUNS_SQL = f"SELECT * EXCLUDE (start_ms, end_ms) FROM {HOT_RUN_MATCHES_SQL}"


def maximal_hot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal runs of readings above 25 degrees with no gap over ten seconds."""
    return patterns.find_maximal_hot_runs(SENSOR_READINGS.load(spark, data_dir))


MAXIMAL_HOT_RUNS_SQL = f"""
SELECT first(seq ORDER BY ts_ms, seq) AS first_seq, sensor_id, min(ts_ms) AS start_ms,
    max(ts_ms) AS end_ms, max(temperature) AS peak_temperature
FROM (
    SELECT *, count(*) FILTER (temperature <= 25 OR gap > 10000) OVER {EVENT_TIME_WINDOW_SQL} AS run
    FROM (SELECT *, ts_ms - lag(ts_ms) OVER {EVENT_TIME_WINDOW_SQL} AS gap FROM {COMPLETE_READINGS_SQL}))
WHERE temperature > 25 GROUP BY sensor_id, run"""


def heat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hot runs into incidents when they overlap in time within the same workshop."""
    runs_df = patterns.find_maximal_hot_runs(SENSOR_READINGS.load(spark, data_dir))
    return incidents.assign_heat_incidents(runs_df, SENSOR_META.load(spark, data_dir))


HEAT_INCIDENTS_SQL = f"""
WITH RECURSIVE runs AS ({MAXIMAL_HOT_RUNS_SQL}
), placed AS (
    SELECT DISTINCT first_seq, workshop, start_ms, end_ms
    FROM runs JOIN sensor_meta USING (sensor_id)
), links AS (
    SELECT DISTINCT a.first_seq AS here, b.first_seq AS there FROM placed a JOIN placed b
        ON a.workshop = b.workshop AND a.start_ms <= b.end_ms AND b.start_ms <= a.end_ms
), reached AS (
    SELECT first_seq, first_seq AS origin FROM runs
    UNION
    SELECT there, origin FROM reached JOIN links ON here = first_seq WHERE origin < there
)
SELECT runs.*, incident_id, count(*) OVER (PARTITION BY incident_id) AS incident_runs
FROM runs
JOIN (SELECT first_seq, min(origin) AS incident_id FROM reached GROUP BY 1) USING (first_seq)"""


def pattern_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pattern alerts at the end of the sensor, order and login streams."""
    sources = [
        feed.path_in(data_dir)
        for feed in (SENSOR_READINGS, ORDER_EVENTS, LOGIN_ATTEMPTS)
    ]
    output = run_stream(event_time.raise_pattern_alerts, spark, *sources)
    return event_time.pattern_alert_feed(spark, output, end_of_input=True)


PATTERN_ALERTS_JOB_SQL = f"""
SELECT 'three_above' AS kind, a.seq AS first_seq, c.seq AS last_seq, sensor_id AS entity,
    a.ts_ms AS start_ms, c.ts_ms AS end_ms
FROM {WARM_TRIPLES_SQL}
UNION ALL
SELECT 'hot_run', first_seq, last_seq, sensor_id, start_ms, end_ms FROM {HOT_RUN_MATCHES_SQL}
UNION ALL
SELECT 'high_then_low', high_seq, low_seq, sensor_id, high_ms, low_ms FROM ({HIGH_THEN_LOW_SQL})
UNION ALL
SELECT 'login_failures', first_seq, last_seq, user_id, start_ms, end_ms FROM ({LOGIN_FAILURES_SQL})
UNION ALL
SELECT if(paid_ms IS NULL, 'order_timeout', 'order_paid'), create_seq, pay_seq, order_id,
    created_ms, coalesce(paid_ms, created_ms + 900000)
FROM {CREATE_EVENTS_SQL}"""


def trend_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates of change, peaks, rises and cumulative sums at the end of the sensor stream."""
    output = run_stream(
        event_time.watch_trends, spark, SENSOR_READINGS.path_in(data_dir)
    )
    return read_results(
        spark, output, *get_output_names(event_time.TRENDS), end_of_input=True
    )


TREND_WATCH_JOB_SQL = f"""
SELECT 'trend' AS kind, sensor_id, seq AS last_seq, coalesce(p.ts_ms, ts_ms) AS start_ms,
    ts_ms AS end_ms, if(p IS NULL, 1, 2)::BIGINT AS n,
    if(p IS NULL, 0, 100 * (temperature - p.temperature) / nullif(p.temperature, 0)) AS figure
FROM (SELECT *, lag(r) OVER {EVENT_TIME_WINDOW_SQL} AS p FROM {COMPLETE_READINGS_SQL} r)
UNION ALL
SELECT 'peak', sensor_id, c.seq, a.ts_ms, c.ts_ms, 3, b.temperature FROM {TRIPLES_SQL}
WHERE b.temperature > a.temperature AND b.temperature > c.temperature AND c.ts_ms - a.ts_ms < 20000
UNION ALL
SELECT 'rise', sensor_id, c.seq, a.ts_ms, c.ts_ms, 3, c.temperature FROM {TRIPLES_SQL}
WHERE a.temperature > 20 AND b.temperature > a.temperature AND c.temperature > b.temperature
UNION ALL
SELECT 'cumulative', sensor_id, last(seq ORDER BY ts_ms, seq), cycle, cycle + 60000 * minutes,
    count(*), sum(temperature)
FROM (SELECT *, {floor_sql(300_000)} AS cycle FROM {COMPLETE_READINGS_SQL}), range(1, 6) t(minutes)
WHERE ts_ms < cycle + 60000 * minutes GROUP BY sensor_id, cycle, minutes"""
