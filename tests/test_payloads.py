"""Tests for JSON and CSV ingestion and export. The malformed payloads and lines are synthetic."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from emberline.jobs import payloads as jobs
from emberline.operators import payloads
from emberline.plans.tasks import SORT_ROWS_SETTING
from emberline.queries.payloads import payload_roundtrip_job
from emberline.queries.topics import topic_keyed_write
from emberline.sources.feeds import CSV_LINES, SENSOR_READINGS, TOPIC_RECORDS
from emberline.sources.tables import FolderTable
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql
from tests.samples import frame, setting, write_feed

GOOD_JSON = {
    '{"sensorId":"a","timestamp":1,"temperature":2.5}': ("a", 1, 2.5),
    ' {\n"temperature" : -3 ,\t"sensorId":"\\u6e29\\ud83c\\udf21\\n" } \r\n': (
        "温🌡\n",
        None,
        -3.0,
    ),
    '{"sensorId":null,"timestamp":null,"temperature":null}': (None, None, None),
    '{"SensorID":1,"board":{"temperature":"hot","a":1,"a":2}}': (None, None, None),
    '{"timestamp":"soon","timestamp":5,"temperature":1,"temperature":null}': (
        None,
        5,
        None,
    ),
    '{"timestamp":-9223372036854775808,"temperature":1.5E+2}': (None, -(2**63), 150.0),
    '{"sensorId":"","_seal":0}': ("", None, None),
}
BAD_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[{}]",
    '{"sensorId":"a"',
    "{} trailing",
    "{}{}",
    "{},{}",
    '{},{"_seal":0}]',
    '{"sensorId":"a",}',
    "{'sensorId':'a'}",
    '{"sensorId":7}',
    '{"sensorId":{"id":"a"}}',
    '{"timestamp":"1"}',
    '{"timestamp":1.0}',
    '{"timestamp":1e3}',
    '{"timestamp":true}',
    '{"timestamp":9223372036854775808}',
    '{"temperature":"2.5"}',
    '{"temperature":NaN}',
    '{"temperature":1e999}',
    '{"temperature":1,"temperature":[1]}',
]
GOOD_LINES = {
    "s,1,2.50": ("s", 1, 2.5),
    ",-0007,+.5e1": ("", -7, 5.0),
    ' "s" ,+9223372036854775807,\t\x0b-3.\x0c \r': (' "s" ', 2**63 - 1, -3.0),
}
BAD_LINES = {
    "bad_field_count": ["", "s,1", "s,1,2.0,", '"s,t",1,2', "s;1;2"],
    "bad_timestamp": [
        "s,,2",
        "s, 1,2",
        "s,1\n,2",
        "s,1.0,2",
        "s,١,2",
        "s,9223372036854775808,x",
    ],
    "bad_temperature": [
        f"s,1,{t}" for t in ("", ".", "NaN", "1e999", "2d", "0x1p3", "\xa02")
    ],
}


def test_json_is_decoded_strictly(spark):
    records = spark.createDataFrame(
        [(text,) for text in (*GOOD_JSON, *BAD_JSON)], "payload string"
    )
    assert_rows_equal(
        payloads.decode_json(records),
        [(text, True, *values) for text, values in GOOD_JSON.items()]
        + [(text, False, None, None, None) for text in BAD_JSON],
    )


def test_payload_is_parsed_once(spark, odd_tables):
    events = payloads.parse_json_events(TOPIC_RECORDS.load(spark, odd_tables)).filter(
        "temperature > 0"
    )
    assert (
        events._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    )


def test_csv_is_decoded_strictly(spark):
    invalid_cases = [
        (line, outcome) for outcome, lines in BAD_LINES.items() for line in lines
    ]
    lines = frame(
        spark, CSV_LINES, list(enumerate([*GOOD_LINES, *dict(invalid_cases)]))
    )
    assert_rows_equal(
        payloads.decode_csv(lines).drop("line_id"),
        [(line, "loaded", *values) for line, values in GOOD_LINES.items()]
        + [(*rejected, None, None, None) for rejected in invalid_cases],
    )


def test_export_roundtrip_preserves_readings(spark, tmp_path):
    ids = ["a", "", " pad ", 'q"\\/\n\r\t\x00', "温感🌡 ", "a,b", None, "long " * 9_000]
    temperatures = [
        2.675,
        -2.675,
        -0.004,
        0.1 + 0.2,
        5e-324,
        1e7,
        1e300,
        None,
        math.nan,
        -math.inf,
    ]
    rows = [
        (
            n,
            ids[n % len(ids)],
            [2**63 - 1, -1, None][n % 3],
            temperatures[n % len(temperatures)],
        )
        for n in range(120)
    ] + [(120, None, None, None)]
    write_feed(SENSOR_READINGS, rows, SENSOR_READINGS.path_in(tmp_path))

    results = {
        row.seq: row for row in payload_roundtrip_job(spark, str(tmp_path)).collect()
    }
    assert len(results) == len(rows)
    for seq, sensor, ts_ms, value in rows:
        expected = (
            sensor,
            ts_ms,
            value if value is not None and math.isfinite(value) else None,
        )
        result = results[seq]
        record = json.loads(results[seq].json_text)
        assert (result.sensor_id, result.ts_ms, result.temperature) == expected
        assert (
            tuple(map(record.get, ["sensorId", "timestamp", "temperature"])) == expected
        )
        if None in expected:
            assert result.csv_line is None
        else:
            rounded = Decimal(repr(value)).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
            )
            assert result.csv_line == f"{sensor},{ts_ms},{rounded or '0.00'}"


def export_and_read_json(spark, base_dir, rows):
    jobs.export_readings(
        spark, write_feed(SENSOR_READINGS, rows, base_dir / "in", 3), str(base_dir)
    )
    return jobs.read_json_export(spark, f"{base_dir}/json", f"{base_dir}/index")


def test_export_index_is_compact_and_lines_are_shuffled_once(spark, tmp_path):
    rows = [(2**40 + 7 * n, f"s{n % 50}", n, 20.5) for n in range(20_000)]
    readings = export_and_read_json(spark, tmp_path, rows)
    assert sum(file.stat().st_size for file in tmp_path.glob("index/part-*")) < 5 * len(
        rows
    )
    assert (
        readings._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


def test_multi_file_export_preserves_seq_of_duplicate_and_long_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_FILE_ID_BYTES", 2_000)
    rows = [(-n, "x" * 100 if 40 < n < 90 else "s", n // 25, 1.5) for n in range(300)]
    with setting(spark, SORT_ROWS_SETTING, "20"):
        assert_rows_equal(
            export_and_read_json(spark, tmp_path, rows).drop("json_text"), rows
        )
    assert (
        max(file.read_text().count("x") for file in tmp_path.glob("json/part-*"))
        <= 2_000
    )
    assert spark.conf.get(jobs.MIN_PARTITIONS_CONF, None) is None


@pytest.mark.parametrize("kept", [slice(None, None, -1), slice(-1), slice(0)])
def test_export_with_reordered_or_missing_lines_is_rejected(spark, tmp_path, kept):
    export_and_read_json(spark, tmp_path, [(n, "s", n, 1.5) for n in range(30)])
    (tmp_path / "changed").mkdir()
    for file_index, file in enumerate(sorted(tmp_path.glob("json/part-*"))):
        lines = file.read_text().splitlines(keepends=True)
        (tmp_path / "changed" / file.name).write_text(
            "".join(lines if file_index else lines[kept])
        )
    with pytest.raises(Exception, match="does not match its index"):
        jobs.read_json_export(
            spark, f"{tmp_path}/changed", f"{tmp_path}/index"
        ).collect()


def test_csv_error_policies(spark, tmp_path):
    source = write_feed(CSV_LINES, [(1, "s,1,2"), (2, "s,x,2")], tmp_path / "lines")
    with pytest.raises(Exception, match="bad_timestamp in line 2"):
        jobs.ingest_csv(spark, source, f"{tmp_path}/fail")
    assert not FolderTable(spark, f"{tmp_path}/fail/loaded").exists()

    jobs.ingest_csv(spark, source, f"{tmp_path}/drop", on_error="drop")
    assert FolderTable(spark, f"{tmp_path}/drop/loaded").read().count() == 1
    assert not FolderTable(spark, f"{tmp_path}/drop/quarantined").exists()

    with pytest.raises(ValueError, match="on_error"):
        jobs.ingest_csv(spark, source, f"{tmp_path}/other", on_error="ignore")


def test_malformed_json_payload_fails_ingestion(spark, tmp_path):
    records = [
        ("sensor-export", 2, 8, 0, None, "{}"),
        ("sensor-export", 2, 9, 0, None, "{"),
    ]
    source = write_feed(TOPIC_RECORDS, records, tmp_path / "records")
    with pytest.raises(Exception, match="partition 2 at offset 9"):
        jobs.ingest_json(spark, source, f"{tmp_path}/out")
    assert not FolderTable(spark, f"{tmp_path}/out/loaded").exists()


def test_payload_bucketing_is_deterministic_and_balanced(spark, given_tables):
    published = topic_keyed_write(spark, given_tables)
    expected_sql = """
        SELECT partition_no, offset_no, 'partitioned-topic' AS out_topic,
            'Processed: ' || payload AS out_payload
        FROM topic_records WHERE topic = 'sensor-topic' AND payload IS NOT NULL"""
    assert_tables_equal(
        published.drop("bucket_no"), run_sql(expected_sql, given_tables)
    )
    assignments = published.select("out_payload", "bucket_no").distinct().collect()
    assert len(assignments) == len(dict(assignments))
    bucket_sizes = Counter(bucket for _, bucket in assignments)
    assert all(
        0.05 < bucket_sizes[bucket] / len(assignments) < 0.2 for bucket in range(10)
    )
