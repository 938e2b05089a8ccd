"""Queries for alerts triggered by event-time timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import event_time
from emberline.operators import detectors
from emberline.queries.common import (
    EVENT_TIME_WINDOW_SQL,
    COMPLETE_READINGS_SQL,
    run_stream,
)
from emberline.sources.feeds import SENSOR_READINGS
from emberline.streaming.revisions import get_output_names, read_results

READING_STEPS_SQL = f"""(
    SELECT *, row_number() OVER w AS place, lag(temperature) OVER w AS previous,
        lead(ts_ms) OVER w AS next_ms
    FROM {COMPLETE_READINGS_SQL} WINDOW w AS {EVENT_TIME_WINDOW_SQL})"""


def sustained_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert each time a sensor's temperature rises continuously for ten seconds."""
    return detectors.detect_sustained_rises(SENSOR_READINGS.load(spark, data_dir))


SUSTAINED_RISE_SQL = f"""
WITH RECURSIVE rises AS (
    SELECT *, place - row_number() OVER {EVENT_TIME_WINDOW_SQL} AS climb FROM {READING_STEPS_SQL} WHERE temperature > previous
), timers AS (
    SELECT a.sensor_id, a.climb, a.place, a.seq AS start_seq, a.ts_ms + 10000 AS alert_ms,
        last(b ORDER BY b.place) AS last_rise
    FROM rises a JOIN rises b ON a.sensor_id = b.sensor_id AND a.climb = b.climb
        AND b.place >= a.place AND b.ts_ms <= a.ts_ms + 10000
    GROUP BY ALL
), started AS (
    (SELECT * FROM timers QUALIFY place = min(place) OVER (PARTITION BY sensor_id, climb))
    UNION ALL
    SELECT t.* FROM started s
    JOIN timers t ON t.sensor_id = s.sensor_id AND t.place = s.last_rise.place + 1
)
SELECT start_seq, sensor_id, alert_ms, last_rise.temperature AS temperature
FROM started WHERE last_rise.next_ms IS NULL OR last_rise.next_ms > alert_ms"""


def silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert each time a sensor sends no readings for ten seconds."""
    return detectors.detect_silences(SENSOR_READINGS.load(spark, data_dir))


SILENCE_ALERTS_SQL = f"""
SELECT seq AS last_seq, sensor_id, ts_ms AS last_ts_ms, temperature AS last_temperature,
    ts_ms + 10000 AS alert_ms, next_ms AS resumed_ms
FROM {READING_STEPS_SQL} WHERE next_ms IS NULL OR next_ms - ts_ms > 10000"""


def episodes_sql(recovery_col: str) -> str:
    """Build SQL for spike episodes that recover near the spike's `temperature` or `previous`."""
    return f"""
WITH RECURSIVE steps AS {READING_STEPS_SQL}, jumps AS (
    SELECT a.sensor_id, a.place, a.seq, a.ts_ms, a.temperature, a.previous,
        first(b ORDER BY b.place)
            FILTER (b.place > a.place AND abs(b.temperature - a.{recovery_col}) < 2.5) AS closer,
        max(b.place) AS last_in_reach
    FROM steps a JOIN steps b
        ON a.sensor_id = b.sensor_id AND b.place >= a.place AND b.ts_ms <= a.ts_ms + 60000
    WHERE a.temperature - a.previous > 5 GROUP BY ALL
), linked AS (
    SELECT a.*, b.place AS next_place FROM jumps a ASOF LEFT JOIN jumps b
        ON a.sensor_id = b.sensor_id AND coalesce(a.closer.place, a.last_in_reach) < b.place
), episodes AS (
    (SELECT * FROM linked QUALIFY place = min(place) OVER (PARTITION BY sensor_id))
    UNION ALL
    SELECT l.* FROM episodes e JOIN linked l ON l.sensor_id = e.sensor_id AND l.place = e.next_place
)
SELECT seq AS spike_seq, sensor_id, ts_ms AS spike_ms, temperature AS spike_temperature,
    previous AS previous_temperature, if(closer IS NULL, 'persistent', 'recovered') AS outcome,
    coalesce(closer.ts_ms, ts_ms + 60000) AS end_ms, closer.temperature AS end_temperature
FROM episodes"""


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature spikes and whether each stabilized within a minute or persisted."""
    return detectors.detect_spike_episodes(SENSOR_READINGS.load(spark, data_dir))


SPIKE_EPISODES_SQL = episodes_sql("temperature")


def spike_episodes_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes and whether each recovered to its pre-spike temperature within a minute."""
    return detectors.detect_spike_episodes(
        SENSOR_READINGS.load(spark, data_dir), recover_to="baseline"
    )


SPIKE_EPISODES_TO_BASELINE_SQL = episodes_sql("previous")


def timer_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rise, silence and spike alerts at the end of the sensor stream."""
    output = run_stream(
        event_time.raise_timer_alerts, spark, SENSOR_READINGS.path_in(data_dir)
    )
    output_names = get_output_names(event_time.DETECTORS)
    return read_results(spark, output, *output_names, end_of_input=True)


TIMER_ALERTS_JOB_SQL = f"""
WITH spikes AS ({SPIKE_EPISODES_SQL})
SELECT 'rise' AS kind, start_seq AS cause_seq, sensor_id, alert_ms FROM ({SUSTAINED_RISE_SQL})
UNION ALL SELECT 'silence', last_seq, sensor_id, alert_ms FROM ({SILENCE_ALERTS_SQL})
UNION ALL SELECT 'spike', spike_seq, sensor_id, spike_ms FROM spikes
UNION ALL SELECT outcome, spike_seq, sensor_id, end_ms FROM spikes"""


def sensor_fault_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect probable failures: a very high reading, a very low one soon after, then no data."""
    return detectors.detect_probable_failures(SENSOR_READINGS.load(spark, data_dir))


SENSOR_FAULT_SILENCE_SQL = f"""
WITH steps AS {READING_STEPS_SQL}
SELECT low.seq AS low_seq, low.sensor_id, low.ts_ms AS low_ms, low.temperature AS low_temperature,
    high.seq AS high_seq, high.temperature AS high_temperature, low.ts_ms + 10000 AS alert_ms,
    low.next_ms AS resumed_ms
FROM (SELECT * FROM steps WHERE temperature < 15) low
ASOF JOIN (SELECT * FROM steps WHERE temperature > 30) high
    ON low.sensor_id = high.sensor_id AND low.place > high.place
WHERE low.ts_ms - high.ts_ms < 30000 AND (low.next_ms IS NULL OR low.next_ms - low.ts_ms > 10000)"""
