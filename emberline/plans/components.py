"""Connected components of a graph stored as a DataFrame of edges.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). In each iteration, every node chooses as its representative the node with
the smallest hash among itself and its neighbours, and nodes with the same representative merge.
The graph shrinks by a constant factor per iteration, even for long chains. Representatives are
computed with partial aggregation, so high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (`a`, `b`) to its `component`, identified by a member node.

    Nodes that have only self-loops are excluded.
    """
    contractions: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions)), "picks"
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = edges.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_normalize_edges(edges), "edges")

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        parent_labels = labels.toDF("component", "merged_into")
        labels = representatives.join(parent_labels, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a != b").distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )
