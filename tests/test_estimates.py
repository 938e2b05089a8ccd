"""Test sketches and models against exact results and held-out data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.functions.times import DAY, HOUR
from emberline.models.clusters import cluster_profiles
from emberline.models.timeout_risk import backtest_last_day
from emberline.operators.behavior import estimate_unique_visitors
from emberline.queries import behavior, lateness, models, statistics
from emberline.queries.common import COMPLETE_READINGS_SQL, floor_sql
from emberline.queries.orders import CREATE_EVENTS_SQL
from tests.comparing import assert_tables_equal, run_sql

EXAMPLES_SCHEMA = "order_id string, amount double, created_ms bigint, timed_out boolean"
PROFILES_SCHEMA = "sensor_id string, mean_temp double, stddev_temp double"


@pytest.fixture(params=["given_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(value, population, probability, rank_error):
    population = np.asarray(population)
    assert value in population
    assert (population < value).mean() <= probability + rank_error
    assert (population <= value).mean() >= probability - rank_error


def log_loss(labels, probabilities):
    return -np.log(
        np.where(labels, probabilities, 1 - np.asarray(probabilities))
    ).mean()


def test_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        """SELECT category_id, epoch_ms(ts_ms)::DATE AS day, count(*), count(DISTINCT user_id)
        FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts_ms IS NOT NULL
        GROUP BY category_id, ROLLUP (day)""",
        data_dir,
    )
    rows = behavior.unique_visitors_approx(spark, data_dir).collect()
    estimates = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(exact)
    for category, day, views, visitors in (row.values() for row in exact.to_pylist()):
        assert estimates[category, day] == (views, pytest.approx(visitors, rel=0.03))


def test_visitor_estimates_handle_high_cardinality_and_null_users(spark):
    actions = spark.range(400_000).selectExpr(
        "if(id < 10, NULL, id % 150000) AS user_id",
        "bigint(id < 10) AS category_id",
        "'pv' AS behavior",
        f"id div 200000 * {DAY} AS ts_ms",
    )
    rows = estimate_unique_visitors(actions).collect()
    assert len(rows) == 5
    for row in rows:
        assert row.uv_estimate == pytest.approx(
            0 if row.category_id else 150_000, rel=0.03
        )


def test_hourly_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT {floor_sql(HOUR)}, count(DISTINCT sensor_id), list(temperature)
        FROM {COMPLETE_READINGS_SQL} GROUP BY 1""",
        data_dir,
    )
    rows = {
        row[0]: row
        for row in statistics.hourly_dashboard_approx(spark, data_dir).collect()
    }
    assert len(rows) == len(exact)
    for hour, sensors, temperatures in (row.values() for row in exact.to_pylist()):
        assert rows[hour].n == len(temperatures)
        assert rows[hour].sensors_estimate == pytest.approx(sensors, rel=0.05)
        assert_quantile(rows[hour].median_temp, temperatures, 0.5, 0.01)
        assert_quantile(rows[hour].p95_temp, temperatures, 0.95, 0.01)


def test_delay_quantiles_are_within_tolerance(spark, data_dir):
    delays = run_sql(lateness.FLAG_OUT_OF_ORDER_SQL, data_dir)["behind_ms"].to_numpy()
    rows = lateness.delay_quantiles(spark, data_dir).collect()
    assert [row.per_mille for row in rows] == (
        [500, 900, 950, 990, 999] if len(delays) else []
    )
    for per_mille, n, delay in rows:
        assert n == len(delays)
        assert_quantile(delay, delays, per_mille / 1000, 0.0005)


def test_clusters_converge_and_outperform_quartile_baseline(spark, data_dir):
    clustered = models.sensor_profile_clusters(spark, data_dir)
    profiles_sql = """
        SELECT sensor_id, avg(temperature) AS mean_temp, stddev_pop(temperature) AS stddev_temp
        FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature BETWEEN -50 AND 100
        GROUP BY 1"""
    assert_tables_equal(
        clustered.select(*clustered.columns[:3]), run_sql(profiles_sql, data_dir)
    )
    pdf = clustered.toArrow().to_pandas().sort_values("mean_temp")
    if pdf.empty:
        return

    points = pdf[["mean_temp", "stddev_temp"]].to_numpy()
    centroids = pdf.groupby("cluster_no")[["mean_temp", "stddev_temp"]].mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids["mean_temp"].is_monotonic_increasing
    assigned_centroids = centroids.loc[pdf["cluster_no"]].to_numpy()
    assert np.allclose(
        assigned_centroids,
        pdf[["centre_mean", "centre_stddev"]],
        rtol=1e-12,
        atol=1e-12,
    )
    nearest_cluster = ((points[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_cluster == pdf["cluster_no"]).mean() >= 0.995
    quartile_sse = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in np.array_split(points, 4)
    )
    assert ((points - assigned_centroids) ** 2).sum() <= quartile_sse


@pytest.mark.parametrize(
    ("points", "sizes"),
    [
        ([(5, 1)] * 3, [3]),
        ([(5, 1), (5, 2), (5, 2), (9, 0)], [1, 2, 1]),
        ([(5, 0)] * 50 + [(5, 1), (5, 3), (5, 7)], [50, 1, 1, 1]),
    ],
)
def test_clustering_handles_few_distinct_profiles(spark, points, sizes):
    rows = [(f"s{n}", float(x), float(y)) for n, (x, y) in enumerate(points)]
    counts = (
        cluster_profiles(spark.createDataFrame(rows, PROFILES_SCHEMA))
        .groupBy("cluster_no")
        .count()
    )
    assert sorted(counts.collect()) == list(enumerate(sizes, 1))


def test_clustering_is_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (f"s{n}", rng.gauss(rng.choice([0, 20, 30]), 2), rng.random())
        for n in range(150)
    ]
    profiles = spark.createDataFrame(rows, PROFILES_SCHEMA)
    assert_tables_equal(
        cluster_profiles(profiles.coalesce(1)),
        cluster_profiles(profiles.repartition(5)),
    )


def test_risk_is_scored_for_last_day_orders(spark, data_dir):
    expected_sql = f"""
        SELECT order_id, paid_ms IS NULL AS timed_out FROM (
            SELECT * FROM {CREATE_EVENTS_SQL}
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_ms, create_seq) = 1)
        WHERE amount >= 0 QUALIFY created_ms >= max({floor_sql(DAY, "created_ms")}) OVER ()"""
    scored = models.order_timeout_risk(spark, data_dir)
    assert_tables_equal(scored.drop("risk"), run_sql(expected_sql, data_dir))
    assert all(0 < row.risk < 1 for row in scored.collect())


def test_risk_approximates_true_probabilities(spark):
    rng = random.Random(8)
    rows, true_probs = [], {}
    for n in range(8_000):
        amount = math.exp(rng.uniform(1, 8))
        created_ms = rng.randrange(5 * DAY)
        log_odds = (
            0.6 * math.log1p(amount) - 4 + (1.2 if created_ms % DAY < 6 * HOUR else 0)
        )
        true_probs[str(n)] = 1 / (1 + math.exp(-log_odds))
        rows.append((str(n), amount, created_ms, rng.random() < true_probs[str(n)]))
    scored = backtest_last_day(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    order_ids, labels, risks = zip(*scored.collect())
    assert (
        log_loss(labels, risks)
        < log_loss(labels, [true_probs[order_id] for order_id in order_ids]) + 0.01
    )


@pytest.mark.parametrize(("earlier_timeouts", "risk"), [(0, 0.5), (3, 0.8)])
def test_risk_with_empty_or_single_class_training_data(spark, earlier_timeouts, risk):
    rows = [("old", 1.0, 0, True)] * earlier_timeouts + [("new", 9.0, DAY, False)]
    scored = backtest_last_day(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    assert scored.agg(F.collect_list("risk")).first()[0] == [pytest.approx(risk)]
