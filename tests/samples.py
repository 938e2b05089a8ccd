"""Test data. All rows are synthetic, including the malformed payloads and CSV lines."""

from __future__ import annotations

import json
import math
import os
import random
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberline.sources import feeds
from emberline.sources.feeds import Feed

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("ms", "UTC"),
}
NEW_YEAR_MS = 1_609_459_200_000

SENSORS = [f"sensor_{n}" for n in range(1, 8)] + [
    "Sensor_1",
    "sensor_1 ",
    " ",
    "温感_9",
    "probe🌡",
]
INVALID_IDS = [None, "", "x" * 51]
# Boundary values: time gaps and temperatures at or near the operators' thresholds.
GAPS_MS = [
    0,
    4_999,
    5_000,
    5_001,
    9_000,
    10_000,
    10_001,
    15_000,
    29_000,
    30_000,
    59_000,
    60_000,
]
PAUSES_MS = [599_999, 600_000, 3_599_999, 3_600_000]
TEMPERATURE_LEVELS = [
    float(level)
    for level in (-60, -50, -3, 0, 14, 15, 18, 20, 21, 25, 27, 30, 35, 100, 150)
]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def to_arrow_table(feed: Feed, rows: Sequence[tuple]) -> pa.Table:
    fields = [field.split() for field in feed.schema.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, feed: Feed, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(feed, rows))


def make_readings(
    spark: SparkSession, points: Sequence[tuple[float, float | None]]
) -> DataFrame:
    """Build readings for sensor 's' from (seconds, temperature) pairs, with seq starting at 1."""
    rows = [
        (seq, "s", int(seconds * 1000), value)
        for seq, (seconds, value) in enumerate(points, 1)
    ]
    return frame(spark, feeds.SENSOR_READINGS, rows)


def write_feed(
    feed: Feed, rows: Sequence[tuple], path: str | Path, files: int = 1
) -> str:
    """Append rows to a directory as Parquet files whose modification times follow row order."""
    directory = Path(path)
    directory.mkdir(parents=True, exist_ok=True)
    for part in range(files):
        file_index = len(list(directory.glob("*.parquet")))
        temp_path = directory / f"_{file_index}"
        chunk = rows[part * len(rows) // files : (part + 1) * len(rows) // files]
        pq.write_table(to_arrow_table(feed, chunk), temp_path)
        os.utime(temp_path, (time.time() - 1_000 + file_index,) * 2)
        temp_path.rename(directory / f"part-{file_index}.parquet")
    return str(directory)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def edge_case_readings(seed: int = 1, pauses: bool = True) -> list[tuple]:
    """Generate readings on both sides of the Unix epoch, with over a third from `sensor_1`."""
    rng = random.Random(seed)
    events = []
    for sensor in SENSORS + INVALID_IDS:
        ts_ms = rng.randrange(-300, -200) * 1000
        value = 22.0
        drift = 0.5
        for _ in range(600 if sensor == "sensor_1" else 70):
            random_draw = rng.random()
            ts_ms += 1000 if random_draw < 0.85 else rng.choice(GAPS_MS)
            if pauses and random_draw > 0.975:
                ts_ms += rng.choice(PAUSES_MS) - 1000
            if rng.random() < 0.12:
                value = rng.choice(TEMPERATURE_LEVELS)
                drift = rng.choice([-1.0, 0.0, 0.25, 0.5, 1.0, 2.5, 5.0])
            else:
                value += drift
            events.append((ts_ms, sensor, ts_ms, value))
            if rng.random() < 0.06:
                resent_fields = (
                    rng.choice([ts_ms, ts_ms, None]),
                    rng.choice([value, 26.0]),
                )
                events.append((ts_ms, sensor, *resent_fields))
            if rng.random() < 0.03:
                events.append(
                    (ts_ms, sensor, ts_ms, rng.choice(NULL_AND_NON_FINITE_VALUES))
                )
    return _assign_arrival_order(rng, events)


def edge_case_feeds() -> dict[Feed, list[tuple]]:
    rng = random.Random(2)
    readings = edge_case_readings()
    valid_rows = [
        row[1:] for row in readings if row[1] in SENSORS[:-2] and _is_complete(row)
    ]
    return {
        feeds.SENSOR_READINGS: readings,
        feeds.SENSOR_META: [
            tuple(
                map(
                    rng.choice,
                    (SENSORS + INVALID_IDS, [*"abcdeÉ", None], ["n", "s", None]),
                )
            )
            for _ in range(28)
        ],
        feeds.SENSOR_INFO: [
            (
                sensor,
                rng.choice(["Ofen ü", None]),
                rng.choice(["hall 2", None]),
                "2020-01-31",
            )
            for sensor in [*SENSORS[::2], ""]
        ],
        feeds.TOPIC_RECORDS: _records(rng, readings),
        feeds.CSV_LINES: _generate_csv_lines(rng, readings),
        feeds.STORED_HISTORY: [
            (3 * n + 7, *row, None) for n, row in enumerate(valid_rows[::2] * 2)
        ],
        feeds.STORED_LATEST: [(s, 2**50, 1.5, 0) for s in [*SENSORS[::3], "retired"]],
        feeds.READING_CORRECTIONS: [
            (
                n,
                *rng.choice(readings[:150])[1:3],
                rng.choice(TEMPERATURE_LEVELS + NULL_AND_NON_FINITE_VALUES),
            )
            for n in range(200)
        ],
        feeds.ORDER_EVENTS: edge_case_orders(),
        feeds.LOGIN_ATTEMPTS: edge_case_logins(),
        feeds.USER_BEHAVIOR: _generate_user_actions(rng),
    }


def feeds_with_extreme_timestamps() -> dict[Feed, list[tuple]]:
    """Return `edge_case_feeds` with about 5% of timestamps set to the int64 minimum or maximum."""
    rng = random.Random(9)

    def corrupt_timestamp(feed: Feed, row: tuple) -> tuple:
        extreme_ts = rng.choice([-(2**63), 2**63 - 1])
        if feed is feeds.TOPIC_RECORDS:
            return (
                *row[:-1],
                json.dumps({"sensorId": "s", "ts": extreme_ts, "temperature": 1}),
            )
        columns = to_arrow_table(feed, []).column_names
        return tuple(
            extreme_ts if name == "ts_ms" else value
            for name, value in zip(columns, row)
        )

    return {
        feed: [
            corrupt_timestamp(feed, row) if rng.random() < 0.05 else row for row in rows
        ]
        for feed, rows in edge_case_feeds().items()
    }


def edge_case_orders() -> list[tuple]:
    rng = random.Random(3)
    events = []
    for _ in range(700):
        ts_ms = rng.randrange(-40, 40) * 300_000 + rng.choice([0, 0, 0, -1, 1_999])
        order_id = rng.choice(
            ["hot", f"order_{rng.randrange(12)}", rng.choice(["", None, "other"])]
        )
        event_type = rng.choice(
            ["create"] * 5 + ["pay"] * 2 + ["cancel", "PAY", "create ", None]
        )
        amount = rng.choice([0.0, -5.0, 19.99, 2500.0, *NULL_AND_NON_FINITE_VALUES])
        events.append(
            (
                ts_ms,
                order_id,
                rng.choice([1, 1, -2, None]),
                event_type,
                amount,
                _maybe_null(rng, ts_ms),
            )
        )
    return _assign_arrival_order(rng, events)


def edge_case_logins() -> list[tuple]:
    rng = random.Random(4)
    events = []
    for _ in range(700):
        ts_ms = rng.randrange(-120, 120) * 100_000 + rng.choice([0, 0, 1])
        user_id = rng.choice(["user_1"] * 5 + ["user_-2"] * 3 + ["USER_1", "", None])
        status = rng.choice(["fail"] * 8 + ["success"] * 2 + ["FAIL", None])
        events.append((ts_ms, user_id, status, _maybe_null(rng, ts_ms)))
    return _assign_arrival_order(rng, events)


def _generate_user_actions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([1, rng.randrange(20), rng.randrange(20), None]),
            rng.choice([0, rng.randrange(9), rng.randrange(9), None]),
            rng.choice([10, 11, None]),
            rng.choice(["pv"] * 4 + ["cart", "fav", "buy", "buy", "PV", None]),
            _maybe_null(rng, rng.randrange(-90, 90) * 900_000 + rng.choice([0, 0, 1])),
        )
        for _ in range(900)
    ]
    rows += [(1, 0, 10, "pv", 0)] * 450
    rng.shuffle(rows)
    return rows


def _records(rng: random.Random, readings: Sequence[tuple]) -> list[tuple]:
    other_topics = [
        "topic1",
        "topic3",
        "topic10",
        "Sensor-lab",
        "old-sensor-log",
        "sensor-",
    ]
    malformed_payloads = [
        None,
        "",
        "null",
        "[1]",
        "{}",
        '{"ts":"x"}',
        '{"sensorId":7}',
        '{"sensorId":"a","ts',
    ]
    log_lines = [
        "crc_errors=1",
        "ERROR",
        "warning, then error",
        "low battery warning ✓",
    ]
    rows = []
    for offset, (_, sensor, ts_ms, value) in enumerate(readings[:400] * 2):
        topic = rng.choice(
            ["sensor-topic"] * 3 + ["sensor-export", rng.choice(other_topics)]
        )
        fields = {
            "sensorId": sensor,
            "ts" if topic == "sensor-topic" else "timestamp": ts_ms,
            "temperature": value if value is None or math.isfinite(value) else "n/a",
            "board": {"temperature": "hot"},
        }
        payload = (
            json.dumps(fields)
            if rng.random() < 0.8
            else rng.choice(malformed_payloads + log_lines)
        )
        partition = rng.randrange(3)
        produced_at_ms = NEW_YEAR_MS + (
            offset - 400 + rng.randrange(-60, 60) if partition else -1
        )
        rows.append(
            (topic, partition, 2**33 + 3 * offset, produced_at_ms, sensor, payload)
        )
    return rows


def _generate_csv_lines(rng: random.Random, readings: Sequence[tuple]) -> list[tuple]:
    edge_case_templates = [
        "{},{}, {}\r",
        "{},{},{}E+0",
        '"{}",{},{}',
        "{}, {},{}",
        "{},{},{},",
    ]
    templates = ["{},{},{}"] * 6 + edge_case_templates
    lines = [rng.choice(templates).format(*row[1:]) for row in readings[:300] * 2]
    lines += [
        "",
        ",,",
        "id,time,degrees",
        "s;1;2",
        "s,+1,.5",
        "s,1,1e999",
        f"s,{2**63},1",
    ]
    return list(enumerate(lines, 1))


def _assign_arrival_order(rng: random.Random, events: Sequence[tuple]) -> list[tuple]:
    """Sort (time, *fields) by time plus a random delay and replace time with a non-contiguous seq."""
    delays_ms = (
        [0] * 85
        + [3_000, 5_000, 8_000, 12_000, 16_000, 40_000] * 2
        + [900_000, 9_000_000]
    )
    sorted_events = sorted(events, key=lambda event: event[0] + rng.choice(delays_ms))
    return [(n * 2**31 - 2**35, *event[1:]) for n, event in enumerate(sorted_events)]


def _maybe_null(rng: random.Random, value: int) -> int | None:
    return value if rng.random() < 0.97 else None


def _is_complete(reading: tuple) -> bool:
    return None not in reading and math.isfinite(reading[3])
