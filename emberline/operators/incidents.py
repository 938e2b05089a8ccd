"""Group overlapping hot runs of neighbouring sensors into incidents to avoid duplicate alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.values import named
from emberline.plans.components import connected_components
from emberline.plans.joins import join_skewed
from emberline.plans.scratch import materialize
from emberline.plans.timeline import Timeline, max_fold, nearest_non_null


def assign_heat_incidents(runs: DataFrame, placements: DataFrame) -> DataFrame:
    """Add `incident_id` and `incident_runs` to the output of `find_maximal_hot_runs`.

    Runs are linked if they overlap in time and their sensors share a workshop. An incident is a
    connected component of linked runs, identified by its lowest `first_seq`. To avoid a pairwise
    join, a sweep line merges overlapping runs into groups (`wave`) per workshop. Only runs that
    belong to multiple workshops create edges between groups.
    """
    runs = materialize(runs, "runs")
    memberships = materialize(_group_overlapping_runs(runs, placements), "waves")
    run_nodes = memberships.groupBy("first_seq").agg(F.min("wave").alias("node"))
    edges = memberships.join(run_nodes, "first_seq").select(*named(a="node", b="wave"))
    components = materialize(connected_components(edges), "components")

    # A group's ID is a member's `first_seq`, so it cannot collide with a run that has no workshop.
    runs_with_nodes = runs.join(run_nodes, "first_seq", "left")
    runs_with_nodes = runs_with_nodes.withColumn(
        "node", F.coalesce("node", "first_seq")
    )
    grouped = materialize(
        join_skewed(runs_with_nodes, components, ["node"], "left").select(
            *runs.columns, F.coalesce("component", "node").alias("_group")
        ),
        "incidents",
    )
    incidents = grouped.groupBy("_group").agg(
        *named(incident_id=F.min("first_seq"), incident_runs=F.count("*"))
    )
    return join_skewed(grouped, incidents, ["_group"]).drop("_group")


def _group_overlapping_runs(runs: DataFrame, placements: DataFrame) -> DataFrame:
    """Assign each run an overlap group ID (`wave`) for every workshop its sensor belongs to."""
    workshops = placements.select("sensor_id", "workshop").dropna().distinct()
    intervals = join_skewed(runs.drop("peak_temperature"), workshops, ["sensor_id"])
    overlaps_earlier = F.col("start_ms") <= F.col("_reached_ms")
    timeline = (
        Timeline.of(intervals, ["workshop"], ["start_ms", "first_seq"])
        .running(inclusive=False, _reached_ms=max_fold("end_ms"))
        .running(
            wave=nearest_non_null(
                F.when(overlaps_earlier, None).otherwise(F.col("first_seq"))
            )
        )
    )
    return timeline.rows.select("first_seq", "wave")
