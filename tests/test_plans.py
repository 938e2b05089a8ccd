"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark import SparkContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberline.plans import timeline as t
from emberline.plans.components import connected_components
from emberline.plans.joins import BROADCAST_BYTES_SETTING, fits_broadcast, join_skewed
from emberline.plans.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    create_scratch_folder,
    materialize,
    staged_briefly,
    materialize_result,
)
from emberline.plans.slicing import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    SLICES_PER_PARTITION,
    estimate_hot_key_slices,
)
from emberline.plans.tasks import SORT_ROWS_SETTING
from emberline.plans.timeline import Timeline
from emberline.sources.folders import Folder
from tests import brute_force
from tests.comparing import assert_tables_equal
from tests.samples import setting


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 rows: a third share key 'hot' and one timestamp, and a third have a null key."""
    df = spark.range(6_000, numPartitions=3).selectExpr(
        "id AS seq",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('cold_', id % 199) END AS key",
        "if(id % 3 = 0, 7, pmod(hash(id), 900) - 450) AS time",
        "if(pmod(hash(id, 1), 50) = 0, pmod(hash(id, 2), 100), NULL) AS sparse",
    )
    return materialize(df, "skewed")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", ["6", "1000000"])
def test_timeline_matches_native_window_functions(spark, skewed, keys, slice_rows):
    with setting(spark, MIN_SLICE_ROWS_SETTING, slice_rows):
        timeline = Timeline.of(skewed, keys, ["time", "seq"])
    assert timeline.slicing.has_hot_keys == (slice_rows == "6")
    sliced = (
        timeline.neighbours(
            a=t.before("seq", 2), b=t.lead("seq", 3), c=t.trailing(F.sum("seq"), 40)
        )
        .running(
            d=t.total("sparse"), e=t.nearest_non_null("sparse"), f=t.min_fold("sparse")
        )
        .running(inclusive=False, g=t.max_fold("sparse"))
        .upcoming(inclusive=False, h=t.nearest_non_null("sparse"))
    )

    window = Window.partitionBy(*keys).orderBy("time", "seq")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "a": F.lag("seq", 2).over(window),
        "b": F.lead("seq", 3).over(window),
        "c": F.sum("seq").over(window.rowsBetween(-39, 0)),
        "d": F.sum("sparse").over(window),
        "e": F.last("sparse", ignorenulls=True).over(window),
        "f": F.min("sparse").over(window),
        "g": F.max("sparse").over(preceding),
        "h": F.first("sparse", ignorenulls=True).over(following),
    }
    assert_tables_equal(sliced.rows, skewed.withColumns(expected_columns))


def test_running_aggregates_reset_per_segment(skewed):
    timeline = Timeline.of(skewed, ["key"], ["time", "seq"])
    timeline = timeline.running(segment=t.count_fold(F.col("sparse") < 10)).within(
        "segment"
    )
    counted = materialize(timeline.running(n=t.total(F.lit(1))).rows, "counted")
    segment_window = Window.partitionBy("key", "segment").orderBy("time", "seq")
    assert_tables_equal(
        counted, counted.withColumn("n", F.count("*").over(segment_window))
    )


def test_slice_size_is_bounded_and_cold_keys_are_not_split(skewed):
    timeline = Timeline.of(skewed, ["key"], ["time", "seq"]).running(n=t.total("seq"))
    slice_sizes = timeline.frame.groupBy("key", SLICE).count().collect()
    assert max(row["count"] for row in slice_sizes) < 6_000 / 12
    assert all(
        row[SLICE] == 0 for row in slice_sizes if str(row.key).startswith("cold")
    )


def test_timeline_operations_share_one_shuffle(spark, skewed):
    with setting(spark, MIN_SLICE_ROWS_SETTING, "1000000"):
        timeline = Timeline.of(skewed, ["key"], ["time", "seq"])
    df = (
        timeline.neighbours(a=t.before("seq"))
        .running(b=t.total("a"))
        .upcoming(c=t.total("b"))
        .rows
    )
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


@pytest.mark.parametrize("n_rows", [3_000, 6_000])
def test_chained_running_aggregates_keep_partition_size_bounded(spark, skewed, n_rows):
    df = skewed.filter(F.col("seq") < n_rows)
    with setting(spark, SORT_ROWS_SETTING, "200"):
        timeline = Timeline.of(df, ["key"], ["time", "seq"]).with_hot_rows_stored()
    timeline = timeline.running(a=t.total("seq")).running(b=t.total("a"))
    for aggregated in (timeline.rows, timeline.hot_rows):
        counts = aggregated.groupBy(F.spark_partition_id()).agg(F.count("b")).collect()
        assert max(size for _, size in counts) < 500

    window = Window.partitionBy("key").orderBy("time", "seq")
    expected = df.withColumn("a", F.sum("seq").over(window))
    assert_tables_equal(
        timeline.rows, expected.withColumn("b", F.sum("a").over(window))
    )


@pytest.mark.parametrize("slice_rows", ["6", "1000000"])
def test_large_timeline_is_shuffled_once(spark, skewed, slice_rows):
    with setting(spark, SORT_ROWS_SETTING, "200"):
        with setting(spark, MIN_SLICE_ROWS_SETTING, slice_rows):
            timeline = Timeline.of(skewed, ["key"], ["time", "seq"])
    df = timeline.neighbours(a=t.before("seq")).running(b=t.total("a")).rows
    plan = df._jdf.queryExecution().executedPlan().toString()
    plan_without_broadcasts = plan.partition("BroadcastExchange")[0]
    assert plan_without_broadcasts.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold_1", 3), (None, 4)], ["key", "v"]
    )
    salted = join_skewed(skewed, lookup, ["key"], how, is_small=False)
    assert_tables_equal(salted, skewed.join(lookup, "key", how))


def test_salt_count_is_proportional_to_key_frequency(spark, skewed):
    salt_counts = estimate_hot_key_slices(skewed, ["key"])
    assert len(salt_counts) == 2
    expected = (
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")) / 3
    )
    assert all(
        n_salts == pytest.approx(expected, rel=0.2) for n_salts in salt_counts.values()
    )


def test_shuffle_based_sampling_matches_direct_sampling(skewed, monkeypatch):
    expected = estimate_hot_key_slices(skewed, ["key"])
    monkeypatch.setattr("emberline.plans.slicing.MAX_ROWS_SAMPLED_DIRECTLY", 0)
    assert estimate_hot_key_slices(skewed, ["key"]) == expected


def test_broadcast_size_check_accounts_for_string_length(spark):
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        assert fits_broadcast(spark.range(10).select(F.lit("short").alias("text")))
        assert not fits_broadcast(
            spark.range(10).select(F.lit("x" * 200).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(10).select(F.struct(F.lit("x" * 200)).alias("nest"))
        )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(5)
    edges = list(pairwise(range(200)))
    edges += [(1_000, 1_001 + spoke) for spoke in range(100)]
    edges += [
        (rng.randrange(2_000, 2_150), rng.randrange(2_000, 2_150)) for _ in range(90)
    ]
    edges += [(9_000, 9_000), (1, 0)]
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == brute_force.components(
        edges
    )
    assert all(
        label in nodes and len(nodes) == len(set(nodes)) for label, nodes in components
    )


def test_temporary_staging_deletes_files_on_exit(spark):
    with staged_briefly(spark.range(3), "brief") as df:
        assert df.count() == 3
        file = Folder(spark, df.inputFiles()[0])
    assert not file.exists()


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    def compute():
        intermediate = materialize(spark.range(6), "step")
        intermediate_files.extend(intermediate.inputFiles())
        return intermediate.groupBy(F.expr("id % 2 AS parity")).count()

    assert sorted(materialize_result(spark, compute, "outcome").collect()) == [
        (0, 3),
        (1, 3),
    ]
    assert not any(Folder(spark, file).exists() for file in intermediate_files)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "anything")


@pytest.mark.parametrize(
    "change",
    ["seq + (seq = 9)::int AS seq", "nullif(seq, 9) AS seq", "seq::double AS seq"],
)
def test_assert_tables_equal_detects_differences(skewed, change):
    with pytest.raises(AssertionError):
        assert_tables_equal(skewed.select("seq"), skewed.selectExpr(change))
