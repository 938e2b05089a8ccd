"""Exact Jaccard similarity join on word shingles, used to group near-duplicate documents.

1. Deduplicate identical shingle sets: link each duplicate to the lowest document id with that set
   and pass only that representative to the next step.
2. Count unshared shingles across the corpus and prune each set whose prefix (in ascending frequency
   order) contains only unshared shingles. This removes most of a corpus.
3. Compute exact shingle frequencies for the remaining sets. Each shingle maps to a cell, a bucket
   keyed by the lowest document id containing it, and each set is assigned to the cells of its
   prefix. Similar sets are therefore guaranteed to share a cell.
4. Within each cell, `prefix_filters` intersects the prefix filters of several orderings and
   verifies the remaining candidate pairs.

Large cells are split into blocks, and each task processes a tile (a pair of blocks). Adjacent
blocks are compared first, which connects a large group of near duplicates in linear time. The
other tiles follow, skipping block pairs that are already in one component or cannot match. Only
verified pairs are materialized.

Links can also be counted without materializing them. This processes every tile and counts each
pair only in the cell of its rarest common shingle.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import shingles
from emberline.llm.frames import salted_join, map_groups
from emberline.llm.graphs import components
from emberline.llm.prefix_filters import (
    count_in_tiles,
    join_tiles,
    shared_prefix_length,
)
from emberline.plans.scratch import materialize, materialize_result

MAX_THRESHOLD_DENOMINATOR = 10_000
# A set's weight is its shared shingle count plus this overhead, which also bounds sets per block.
SET_WEIGHT = 1_000
DIGEST_COLUMNS = ("set_key", "set_check", "n_shingles")
TILE_KEY_COLUMNS = ("cell", "low", "high")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    ASCII letters are lowercased. A text with fewer than `width` words is a single shingle. Null
    texts and texts without words have an empty set and no links, as do rows with a null id. Rows
    with the same id are compared individually and share their links. Empty input returns no rows.

    With `every_pair`, `links` returns all similar pairs of distinct sets, so its output is
    quadratic in group size. This option does not affect the groups.
    """

    width: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    block_weight: int = 1_000_000
    every_pair: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.n_orders) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and width and n_orders at least 1"
            )

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

        `count_links` adds `n_links`, the exact number of other rows similar to each row, including
        exact duplicates. Counting takes quadratic time in the number of distinct sets per group.
        """

        def compute_groups() -> DataFrame:
            sets, distinct_sets, assignments = self._prepared(docs)
            labels = components(self._links(sets, distinct_sets, assignments)).toDF(
                "doc_id", "component"
            )
            columns = [
                "doc_id",
                "n_shingles",
                F.nvl("component", "doc_id").alias("component_id"),
            ]
            if count_links:
                link_counts = self._count_links(distinct_sets, assignments)
                sets = materialize(
                    salted_join(sets, link_counts, DIGEST_COLUMNS, "left"), "sets"
                )
                n_links = F.zeroifnull(F.when(F.isnotnull("doc_id"), F.col("n_links")))
                columns.append(n_links.alias("n_links"))
            return salted_join(sets, labels, ["doc_id"], "left").select(*columns)

        return materialize_result(docs.sparkSession, compute_groups, "groups")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return ids `a`, `b` and `similarity`. Exact duplicates link only to their representative."""
        return materialize_result(
            docs.sparkSession,
            lambda: self._links(*self._prepared(docs)).distinct(),
            "links",
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return each group's lowest-id rows unchanged, deduplicated on `doc_id` and `text`."""
        duplicate_ids = (
            self.groups(docs).filter("doc_id != component_id").select("doc_id")
        )
        deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
            ["doc_id", "text"]
        )
        return deduplicated.to(docs.schema)

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(MAX_THRESHOLD_DENOMINATOR)

    def _prefix_length(self, n_shared: Column) -> Column:
        numerator = shared_prefix_length(
            F.col("n_shingles"), n_shared.cast("long"), self._fraction
        )
        return F.floor(numerator / self._fraction.denominator).cast("int")

    def _prepared(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return row digests, distinct sets with their `first` id and `copies`, and cell assignments."""
        sets = materialize(
            shingles.with_set_digests(_select_texts(docs), self.width).drop("text"),
            "sets",
        )
        aggregations = F.min("doc_id").alias("first"), F.count("*").alias("copies")
        distinct_sets = materialize(
            _filter_joinable_sets(sets).groupBy(*DIGEST_COLUMNS).agg(*aggregations),
            "distinct",
        )

        total_shingles = (
            _filter_joinable_sets(sets)
            .agg(F.zeroifnull(F.sum("n_shingles")))
            .first()[0]
        )
        unshared_counts = shingles.count_unshared_shingles(
            docs, self.width, total_shingles
        )
        n_shared = F.col("n_shingles") - F.zeroifnull("n_private")
        is_candidate = self._prefix_length(n_shared) > 0
        candidates = distinct_sets.join(unshared_counts, "set_key", "left").filter(
            is_candidate
        )
        candidates = materialize(
            candidates.select(F.col("first").alias("doc_id")), "suspects"
        )

        return (
            sets,
            distinct_sets,
            self._visits(_select_texts(docs).join(candidates, "doc_id", "left_semi")),
        )

    def _links(
        self, sets: DataFrame, distinct_sets: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        duplicates = salted_join(
            _filter_joinable_sets(sets), distinct_sets, DIGEST_COLUMNS
        ).filter("doc_id != first")
        duplicates = duplicates.selectExpr(
            "first AS a", "doc_id AS b", "1D AS similarity"
        )
        return duplicates.unionByName(
            self._links_in_cells(assignments.drop("set_key", "cells"))
        )

    def _count_links(
        self, distinct_sets: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        """Return the per-row link count `n_links`, keyed by set digest."""
        distinct_sets = distinct_sets.withColumnRenamed("first", "doc_id")
        join_keys = ["doc_id", "set_key"]
        assignments = self._with_n_blocks(assignments)[0].join(
            distinct_sets.select(*join_keys, "copies"), join_keys
        )

        def is_in_current_cell(_: Column, index: Column) -> Column:
            return F.get("cells", index).eqNullSafe(F.col("cell"))

        assignments = assignments.withColumn(
            "is_own", F.transform("shingles", is_in_current_cell)
        )
        extra_columns = ("set_key", "copies", "is_own")
        tiles = _replicate_to_tiles(
            assignments, _assign_block("n_blocks"), _all_block_ids(), *extra_columns
        )
        count_fn = partial(count_in_tiles, self._fraction, self.n_orders)
        tile_counts = map_groups(
            tiles, TILE_KEY_COLUMNS, count_fn, "doc_id long, set_key long, n long"
        )
        totals = tile_counts.groupBy(join_keys).agg(F.sum("n").alias("n"))
        n_links = (F.col("copies") - 1 + F.zeroifnull("n")).alias("n_links")
        return (
            distinct_sets.join(totals, join_keys, "left")
            .select(*DIGEST_COLUMNS, n_links)
            .filter("n_links > 0")
        )

    def _visits(self, docs: DataFrame) -> DataFrame:
        """Assign sets to cells, returning one row per set and `cell`.

        Each row has the set's shared `shingles`, rarest first, and the `cells` of its prefix.
        """
        doc_shingles = shingles.with_shingles(docs, self.width).select(
            "doc_id",
            "set_key",
            F.size("shingles").cast("long").alias("n_shingles"),
            "shingles",
        )
        doc_shingles = materialize(doc_shingles, "shingles").withColumn(
            "shingle", F.explode("shingles")
        )
        doc_shingles = doc_shingles.drop("shingles")
        shingle_stats = doc_shingles.groupBy("shingle").agg(
            F.count("*").alias("frequency"), F.min("doc_id").alias("cell")
        )
        shared = salted_join(
            doc_shingles,
            materialize(shingle_stats.filter("frequency > 1"), "census"),
            ["shingle"],
        )
        sorted_shingles = F.sort_array(
            F.collect_set(F.struct("frequency", "shingle", "cell"))
        )
        sets = shared.groupBy("doc_id", "set_key", "n_shingles").agg(
            sorted_shingles.alias("shared")
        )
        prefix_length = F.greatest(self._prefix_length(F.size("shared")), F.lit(0))
        assignments = sets.select(
            "doc_id",
            "set_key",
            "n_shingles",
            F.col("shared.shingle").alias("shingles"),
            F.col("shared.frequency").alias("frequencies"),
            (F.size("shared") + SET_WEIGHT).alias("weight"),
            F.slice("shared.cell", 1, prefix_length).alias("cells"),
        )
        assignments = materialize(assignments.filter("size(cells) > 0"), "visits")
        return assignments.withColumn("cell", F.explode(F.array_distinct("cells")))

    def _with_n_blocks(self, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the assignments with `n_blocks` and `group` added, and the multi-block cells."""
        cells = assignments.groupBy("cell").agg(
            self._blocks_for(F.sum("weight")).alias("n_blocks")
        )
        large_cells = materialize(cells.filter("n_blocks > 1"), "cells")
        assignments = salted_join(assignments, large_cells, ["cell"], "left").fillna(
            1, "n_blocks"
        )
        return assignments.withColumn("group", F.col("doc_id")), large_cells

    def _links_in_cells(self, assignments: DataFrame) -> DataFrame:
        assignments, large_cells = self._with_n_blocks(assignments)
        block = _assign_block("n_blocks")
        if self.every_pair:
            return self._join_tiles(assignments, block, _all_block_ids())
        last_block = F.least(block + 1, F.col("n_blocks") - 1)
        adjacent_blocks = F.sequence(F.greatest(block - 1, F.lit(0)), last_block)
        links = self._join_tiles(assignments, block, adjacent_blocks)
        if large_cells.filter("n_blocks > 2").isEmpty():
            return links
        return links.unionByName(
            self._remaining_links(assignments.filter("n_blocks > 2"), links)
        )

    def _remaining_links(
        self, assignments: DataFrame, existing_links: DataFrame
    ) -> DataFrame:
        """Compare the remaining candidate pairs in large cells.

        Each cell's sets are partitioned into blocks by category. 'main' sets form the component
        with the highest weight and are already connected. 'frayed' sets have too many unshared
        shingles to match each other. Only the remaining 'loose' sets need to be compared within
        their own category.
        """
        assignments = assignments.join(
            components(existing_links).toDF("doc_id", "component"), "doc_id", "left"
        )
        assignments = materialize(
            assignments.withColumn("group", F.coalesce("component", "group")), "visits"
        )
        groups = assignments.groupBy("cell", "group").agg(
            F.sum("weight").alias("weight")
        )
        main_group = F.max_by("group", F.struct("weight", "group")).alias("heaviest")
        assignments = salted_join(
            assignments,
            materialize(groups.groupBy("cell").agg(main_group), "cells"),
            ["cell"],
        )

        # At threshold t, the smaller of two similar sets shares at least 2t / (1 + t) of its shingles.
        numerator, denominator = self._fraction.as_integer_ratio()
        n_shared = F.size("shingles").cast("long")
        is_low_overlap = (numerator + denominator) * n_shared < 2 * numerator * F.col(
            "n_shingles"
        )
        is_main = F.col("group") == F.col("heaviest")
        categories = {
            "loose": ~is_main & ~is_low_overlap,
            "main": is_main,
            "frayed": ~is_main & is_low_overlap,
        }
        block_counts = [
            self._blocks_for(F.sum(F.col("weight") * condition.cast("int"))).alias(
                category
            )
            for category, condition in categories.items()
        ]
        cells = materialize(assignments.groupBy("cell").agg(*block_counts), "cells")
        assignments = salted_join(assignments, cells, ["cell"])

        n_high_overlap, n_main, n_low_overlap = map(F.col, categories)
        first_block = (
            F.when(is_main, n_high_overlap)
            .when(is_low_overlap, n_high_overlap + n_main)
            .otherwise(0)
        )
        n_category_blocks = (
            F.when(is_main, n_main)
            .when(is_low_overlap, n_low_overlap)
            .otherwise(n_high_overlap)
        )
        all_blocks = F.sequence(F.lit(0), n_high_overlap + n_main + n_low_overlap - 1)
        other_blocks = F.array_except(
            all_blocks, F.sequence(first_block, first_block + n_category_blocks - 1)
        )
        paired_blocks = F.when(categories["loose"], all_blocks).otherwise(other_blocks)
        return self._join_tiles(
            assignments, first_block + _assign_block(n_category_blocks), paired_blocks
        )

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_weight)

    def _join_tiles(
        self, assignments: DataFrame, block: Column, paired_blocks: Column
    ) -> DataFrame:
        join_fn = partial(join_tiles, self._fraction, self.n_orders, self.every_pair)
        schema = "a long, b long, similarity double"
        return materialize(
            map_groups(
                _replicate_to_tiles(assignments, block, paired_blocks),
                TILE_KEY_COLUMNS,
                join_fn,
                schema,
            ),
            "links",
        )


def _replicate_to_tiles(
    assignments: DataFrame, block: Column, paired_blocks: Column, *extra_columns: str
) -> DataFrame:
    """Replicate each set to the tiles formed by its `block` and each of `paired_blocks`."""
    replicated = assignments.withColumn("block", block).withColumn(
        "partner", F.explode(paired_blocks)
    )
    return replicated.select(
        "cell",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        *(
            "block",
            "doc_id",
            "group",
            "n_shingles",
            "shingles",
            "frequencies",
            *extra_columns,
        ),
    )


def _filter_joinable_sets(sets: DataFrame) -> DataFrame:
    return sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _all_block_ids() -> Column:
    return F.sequence(F.lit(0), F.col("n_blocks") - 1)


def _assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "cell"), n_blocks)
