"""Compute connected components of the graph of duplicates.

Each pass hash-partitions the edges into shards of bounded size, and each shard contracts its local
components into stars rooted at their smallest node. A node that belongs to several stars produces
edges between their roots, and only those edges are carried over to the next pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import salted_join
from emberline.plans.scratch import materialize

EDGES_PER_SHARD = 1_000_000


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with their component's smallest node, given edges (`a`, `b`)."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def components(links: DataFrame, edges_per_shard: int = EDGES_PER_SHARD) -> DataFrame:
    """Label each `node` in `links` (long `a`, `b`) with `component`, its smallest connected node.

    Self-loops and edges with a null endpoint are ignored.
    """
    passes: list[DataFrame] = []
    links = materialize(links.select("a", "b").filter("a != b"), "links")
    while n_shards := math.ceil(links.count() / edges_per_shard):
        shard = F.pmod(F.xxhash64(F.lit(len(passes)), "a", "b"), n_shards).alias(
            "shard"
        )
        shards = links.select("a", "b", shard).groupBy("shard")
        stars = materialize(
            shards.applyInArrow(_contract_to_stars, "node long, component long"),
            "stars",
        )
        if n_shards == 1:
            passes.append(stars)
            break
        min_roots = materialize(
            stars.groupBy("node").agg(F.min("component").alias("component")), "picks"
        )
        passes.append(min_roots)
        root_edges = salted_join(
            stars.toDF("node", "a"), min_roots.toDF("node", "b"), ["node"]
        )
        links = materialize(
            root_edges.select("a", "b").filter("a != b").distinct(), "links"
        )

    labels = passes.pop() if passes else links.toDF("node", "component")
    for min_roots in reversed(passes):
        component_mapping = labels.toDF("component", "merged_into")
        merged = salted_join(
            min_roots, component_mapping, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
        labels = materialize(merged, "labels")
    return labels


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(nodes), *node_indices.reshape(endpoints.shape))
    return pa.table({"node": nodes, "component": nodes[roots]})
