"""Find near-duplicate embeddings using a nearest-neighbour graph built by NN-descent.

Each vector keeps a short list of its nearest neighbours so far. Each iteration compares vectors
that list one another or appear in the same list, because a neighbour's neighbour is likely to be a
neighbour (Dong, Charikar and Li, WWW 2011). Random-projection LSH buckets initialise the lists, and
new buckets in each iteration help the search escape local optima. The search stops when it finds
almost no new links and an audit against brute force meets the target recall.

A list is saturated when all its entries meet the threshold, and its length is then doubled. Vectors
that saturate even the maximum length are handled separately: links among those in one component are
counted exactly, tile by tile, without being listed. Identical vectors are deduplicated into one
node, keyed by a 64-bit hash.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm import arrays, vectors
from emberline.llm.frames import sample_at_most, salted_join, map_groups
from emberline.llm.graphs import components
from emberline.plans.scratch import materialize

COSINE_SENTINEL = -2.0
EDGE_SCHEMA = "node long, neighbour long, cosine double"


@dataclass(frozen=True)
class NeighbourGraph:
    """Result of the neighbour search.

    `vectors` has each input row's `vec_id`, its `n_links` to other rows, the minimum id in its
    connected component as `component_id`, and `kept`. `links` has the neighbour-list pairs `a`, `b`
    with their `cosine`; identical vectors are represented by their minimum id. `recall` is the
    recall measured by the last audit.
    """

    vectors: DataFrame
    links: DataFrame
    recall: float


@dataclass(frozen=True)
class NeighbourDescent:
    """Links rows (`vec_id`, `embedding`) whose float64 cosine similarity is at least `threshold`.

    A vector that is null, empty, zero, or has a null or non-finite element gets no links, and
    vectors of different dimensions are never linked. Rows with duplicate ids are treated as
    separate vectors. A row with a null id is never kept. Empty input produces no rows.
    """

    threshold: float = 0.9
    list_length: int = 8
    max_list_length: int = 32
    bucket_size: int = 512
    projections_per_iteration: int = 6
    audited_vectors: int = 2_000
    target_recall: float = 0.99
    max_iterations: int = 12

    def search(self, embeddings: DataFrame) -> NeighbourGraph:
        """Build the neighbour graph. Warn if recall is below target after `max_iterations`."""
        df = _with_node_ids(embeddings)
        nodes = df.filter("node IS NOT NULL").groupBy("node")
        nodes = nodes.agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        nodes = materialize(nodes, "nodes")
        links, component_edges, recall = self._descend(nodes)

        labels = components(component_edges.toDF("a", "b").distinct())
        nodes = nodes.join(labels, "node", "left")
        nodes = nodes.withColumn("component", F.coalesce("component", "node"))
        n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
        results = nodes.join(self._count_links(nodes, links), "node", "left")
        results = materialize(
            results.select("node", "component", "first_id", n_links), "nodes"
        )
        ids = results.select("node", "first_id")
        return NeighbourGraph(
            _join_node_results(df, results), _aggregate_edges_by_id(links, ids), recall
        )

    def _descend(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame, float]:
        """Run NN-descent. Return entries meeting the threshold, connected node pairs and recall."""
        n_nodes, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
        neighbours = nodes.sparkSession.createDataFrame(
            [], f"{EDGE_SCHEMA}, since int"
        ).limit(0)
        if not n_nodes:
            return neighbours, neighbours.select("node", "neighbour"), 1.0
        probes = sample_at_most(nodes, self.audited_vectors, "node").toArrow()
        centre = vectors.to_unit_vectors(
            probes["embedding"].combine_chunks(), max_dim
        ).sum(axis=0)
        true_degrees = materialize(self._true_degrees(nodes, probes, max_dim), "audit")
        n_bits = max(0, math.ceil(math.log2(n_nodes / self.bucket_size)))

        component_edges = []
        for iteration in range(self.max_iterations):
            hyperplanes = vectors.generate_hyperplanes(
                centre, self.projections_per_iteration, n_bits, iteration
            )
            members = self._buckets(nodes, hyperplanes)
            members = members.unionByName(self._neighbourhoods(neighbours, iteration))
            candidates = materialize(
                self._local_joins(members, nodes, neighbours), "proposals"
            )
            component_edges.append(
                candidates.filter("cosine IS NULL").select("node", "neighbour")
            )
            updates = candidates.filter("cosine IS NOT NULL").withColumn(
                "since", F.lit(iteration)
            )
            neighbours = materialize(
                self._best_entries(neighbours.unionByName(updates)), "lists"
            )

            links = neighbours.filter(F.col("cosine") >= self.threshold)
            stable_fraction, recall = _compute_convergence_metrics(
                links, true_degrees, iteration
            )
            if iteration > 0 and min(stable_fraction, recall) >= self.target_recall:
                break
        if recall < self.target_recall:
            warnings.warn(
                f"the neighbour search ended at a recall of {recall:.3f}", stacklevel=3
            )
        return links, reduce(DataFrame.unionByName, component_edges), recall

    def _true_degrees(
        self, nodes: DataFrame, probes: pa.Table, max_dim: int
    ) -> DataFrame:
        """Compute each linked probe's degree by brute force, capped at `max_list_length`."""
        count_fn = partial(
            vectors.count_links_of_probes, probes, max_dim, self.threshold
        )
        counts = nodes.select("node", "embedding").mapInArrow(
            count_fn, "node long, degree long"
        )
        degree = F.least(F.sum("degree"), F.lit(self.max_list_length))
        return counts.groupBy("node").agg(degree.alias("degree"))

    def _buckets(self, nodes: DataFrame, hyperplanes: np.ndarray) -> DataFrame:
        """Group nodes into LSH buckets, splitting oversized buckets at random."""

        @F.arrow_udf("array<long>")
        def project(embeddings: pa.Array) -> pa.Array:
            codes = vectors.compute_lsh_buckets(embeddings, hyperplanes)
            return arrays.to_lists(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )

        hashed = nodes.select(
            "node",
            F.size("embedding").alias("width"),
            F.posexplode(project("embedding")),
        )
        bucket = F.xxhash64("width", "pos", "col").alias("bucket")
        hashed = materialize(hashed.select("node", bucket), "buckets")
        n_parts = F.ceil(F.count("*") / (2 * self.bucket_size)).alias("n_parts")
        oversized = materialize(
            hashed.groupBy("bucket").agg(n_parts).filter("n_parts > 1"), "buckets"
        )
        salt = F.pmod(F.xxhash64("node", "bucket"), "n_parts")
        return salted_join(hashed, oversized, ["bucket"], "left").select(
            F.xxhash64("bucket", salt).alias("group"),
            "node",
            F.lit(True).alias("fresh"),
        )

    def _neighbourhoods(self, neighbours: DataFrame, iteration: int) -> DataFrame:
        """Group each node's neighbours with up to `list_length` resampled reverse neighbours."""
        is_new = F.col("since") == iteration - 1
        columns = ("group", "node", "fresh")
        forward = neighbours.select("node", "neighbour", is_new).toDF(*columns)
        sample_window = Window.partitionBy("group").orderBy(
            F.xxhash64(F.lit(iteration), "node", "group")
        )
        reverse = (
            neighbours.select("neighbour", "node", is_new)
            .toDF(*columns)
            .withColumn("rank", F.row_number().over(sample_window))
            .filter(F.col("rank") <= self.list_length)
            .drop("rank")
        )
        self_rows = reverse.select(
            "group", F.col("group").alias("node"), F.lit(False).alias("fresh")
        )
        members = forward.unionByName(reverse).unionByName(self_rows)
        return members.groupBy("group", "node").agg(F.bool_or("fresh").alias("fresh"))

    def _local_joins(
        self, members: DataFrame, nodes: DataFrame, neighbours: DataFrame
    ) -> DataFrame:
        """Compare vectors within each group. `floor` is the cosine cutoff for a node's list."""
        min_cosine = F.min("cosine")
        n_neighbours = F.count("*")
        cutoff = F.when(n_neighbours >= self.max_list_length, min_cosine).when(
            n_neighbours >= self.list_length, F.least(min_cosine, F.lit(self.threshold))
        )
        cutoffs = neighbours.groupBy("node").agg(cutoff.alias("floor"))
        node_state = nodes.select("node", "embedding").join(cutoffs, "node", "left")
        node_state = node_state.fillna(COSINE_SENTINEL, "floor")
        find_candidates = partial(
            vectors.local_joins,
            threshold=self.threshold,
            n_best=self.list_length,
            n_linked=self.max_list_length,
        )
        groups = salted_join(materialize(members, "members"), node_state, ["node"])
        return map_groups(groups, ["group"], find_candidates, EDGE_SCHEMA)

    def _best_entries(self, entries: DataFrame) -> DataFrame:
        """Keep each node's top neighbours, doubling the list length while it is saturated."""
        rank_window = Window.partitionBy("node").orderBy(
            F.desc("cosine"), "since", "neighbour"
        )
        n_links = F.count_if(F.col("cosine") >= self.threshold).over(
            Window.partitionBy("node")
        )
        doublings = F.ceil(
            F.log2(F.greatest((n_links + 1) / self.list_length, F.lit(1)))
        )
        return (
            entries.groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"), F.min("since").alias("since"))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= self.max_list_length)
            .withColumn("length", self.list_length * F.pow(2, doublings))
            .filter("rank <= length")
            .drop("rank", "length")
        )

    def _count_links(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Count the input rows linked to each node, omitting nodes without links."""
        saturated = (
            links.groupBy("node").count().filter(F.col("count") >= self.max_list_length)
        )
        saturated_nodes = materialize(
            nodes.join(saturated, "node", "left_semi"), "crowded"
        )
        # A link with an unsaturated endpoint appears in that endpoint's neighbour list.
        directed = links.join(saturated, "node", "left_anti").select(
            "node", "neighbour"
        )
        symmetric = materialize(
            directed.union(directed.select("neighbour", "node")).distinct(), "links"
        )
        copies = nodes.select(
            F.col("node").alias("neighbour"), F.col("copies").alias("n_links")
        )
        counts = salted_join(symmetric, copies, ["neighbour"]).select("node", "n_links")
        counts = counts.unionByName(self._count_among_crowded(saturated_nodes))
        return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def _count_among_crowded(self, saturated_nodes: DataFrame) -> DataFrame:
        n_blocks = F.ceil(F.count("*") / self.bucket_size).alias("n_blocks")
        block_counts = saturated_nodes.groupBy("component").agg(n_blocks)
        replicated = salted_join(saturated_nodes, block_counts, ["component"]).select(
            "component",
            "node",
            "copies",
            "embedding",
            F.pmod("node", "n_blocks").alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("partner"),
        )
        tiles = replicated.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        count_fn = partial(vectors.count_in_tiles, threshold=self.threshold)
        return map_groups(
            tiles, ["component", "low", "high"], count_fn, "node long, n_links long"
        )


def _with_node_ids(embeddings: DataFrame) -> DataFrame:
    """Add a `node` id by hashing each vector. It is null for vectors that cannot be compared."""
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    node = F.when(is_valid, F.xxhash64(vector))
    df = embeddings.select(F.col("vec_id").cast("long"), vector, node)
    return df.toDF("vec_id", "embedding", "node")


def _compute_convergence_metrics(
    links: DataFrame, true_degrees: DataFrame, iteration: int
) -> tuple[float, float]:
    """Return the fraction of linked nodes with a link from an earlier iteration, and the recall."""
    degrees = links.groupBy("node").agg(
        F.count("*").alias("found"), F.min("since").alias("since")
    )
    stable_fraction = F.avg((F.col("since") < iteration).cast("double"))
    recall = F.avg(F.zeroifnull("found") / F.col("degree"))
    return tuple(
        degrees.join(true_degrees, "node", "full")
        .agg(stable_fraction, recall)
        .fillna(1.0)
        .first()
    )


def _join_node_results(df: DataFrame, nodes: DataFrame) -> DataFrame:
    min_ids = nodes.groupBy("component").agg(F.min("first_id").alias("least_id"))
    nodes = salted_join(nodes.filter("n_links > 0"), min_ids, ["component"])
    component_id = F.coalesce("least_id", "vec_id")
    return salted_join(
        materialize(df.drop("embedding"), "rows"), nodes, ["node"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _aggregate_edges_by_id(links: DataFrame, ids: DataFrame) -> DataFrame:
    endpoints = links.join(ids.toDF("node", "x"), "node").join(
        ids.toDF("neighbour", "y"), "neighbour"
    )
    pairs = endpoints.groupBy(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    )
    return pairs.agg(F.max("cosine").alias("cosine"))
