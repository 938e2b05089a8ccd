"""Tests for physical plan properties that results on small inputs would not reveal."""

from __future__ import annotations

import re

import pytest

from tests.catalogue import QUERIES
from tests.samples import setting

ROW_WISE_QUERIES = [
    "filter_threshold",
    "classify_level",
    "clean_readings",
    "severity_route",
    "union_all",
]
AGGREGATE_QUERIES = [
    "group_stats",
    "tumble_stats",
    "hop_avg",
    "dedup_latest",
    "last_arrived_values",
]
ORDERED_QUERIES = [
    "lag_trend",
    "running_stats",
    "expiring_stats",
    "session_stats",
    "count_windows",
    "silence_alerts",
    "three_above",
    "rising_triples",
    "login_failures",
    "late_rows",
]


@pytest.fixture
def plan_of(spark, odd_tables):
    def get_physical_plan(name: str) -> str:
        return (
            QUERIES[name][0](spark, odd_tables)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    return get_physical_plan


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", AGGREGATE_QUERIES)
def test_partial_aggregation_precedes_single_shuffle(plan_of, name):
    _, map_side_plan = plan_of(name).split("Exchange")
    assert "partial_" in map_side_plan


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_ordered_queries_run_in_jvm_and_sort_within_slices(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    event_sorts = re.findall(r"Sort \[.*\bseq#.*", plan)
    assert event_sorts
    assert all("_slice" in sort for sort in event_sorts)


@pytest.mark.parametrize("name", ["top_n_per_key", "window_top_n", "area_heat_ranking"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<sensor_id:string,temperature:double>" in plan_of(
        "group_stats"
    )
    assert re.search(r"PushedFilters: \[.*EqualTo\(behavior,pv\)", plan_of("pv_uv"))


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_ordered_queries_scan_source_at_most_twice(spark, plan_of, odd_tables, name):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        scans = [line for line in plan_of(name).splitlines() if "FileScan" in line]
    has_hot_rows_scan = any("hot-rows" in scan for scan in scans)
    assert 1 <= sum(odd_tables in scan for scan in scans) + has_hot_rows_scan <= 2
