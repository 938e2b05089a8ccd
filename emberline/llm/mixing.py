"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

A source's target divided by its size is the expected number of copies of each of its documents.
These expectations form a running sum per source, starting at a random offset, and a document is
emitted once for each integer the sum crosses at its row. Each document thus gets its expectation
rounded up or down. Documents are sorted by size, so the sampled word count is also near the target.

A source need not fit in one task. It is split into cells, each with a bounded number of documents
of similar size. The running sum is computed per cell, starting from the total of preceding cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberline.llm.frames import get_unused_column_name
from emberline.llm.texts import WORD_PATTERN
from emberline.plans.scratch import materialize

# Each cell holds about a thousandth of the corpus, clamped to these row limits.
CELLS_PER_CORPUS = 1_024
MIN_ROWS_PER_CELL = 100
ROWS_PER_CELL = 100_000
SIZE_CLASSES_PER_DOUBLING = 16
# Sum expected copies as decimals so that rounding does not depend on summation order.
COPIES_TYPE = "decimal(27, 12)"


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `size` in words and `text_hash` for reuse."""
    size = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    )
    doc_sizes = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        size.cast("long").alias("size"),
        _text_hash().alias("text_hash"),
    )
    return materialize(doc_sizes, "sizes")


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to distinct sources, sorted by code point with nulls last."""
    sort_key = F.col("source").asc_nulls_last()
    names = (
        sources.select(F.col("source").cast("string"))
        .distinct()
        .repartitionByRange(sort_key)
    )
    names = materialize(names.withColumn("part", F.spark_partition_id()), "sources")
    partitions = names.groupBy("part").count()
    partitions = partitions.select(
        "part", _exclusive_running_sum("count", Window.orderBy("part")).alias("before")
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_key))
        - 1
    )
    weight = F.get(
        F.lit([float(value) for value in weights]), (rank % len(weights)).cast("int")
    )
    return names.join(F.broadcast(partitions), "part").select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return each `source` with its `source_size` and `target`, both in words.

    A budget of `share` times the total word count is allocated in proportion to `weights`
    (`source`, `weight`). Each target is capped at `max_copies` times its source's size, and the
    excess is redistributed by weight until no target exceeds its cap. A source without a positive
    weight gets a target of 0. Multiple weights for the same source are summed.
    """
    weights = weights.groupBy(F.col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        weights, F.col("source").eqNullSafe(F.col("named")), "left"
    ).select(
        "source",
        "source_size",
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("w"),
    )
    sources = materialize(sources, "sources")

    cap = max_copies * F.col("source_size")
    weight = F.col("w")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        budget = share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        new_rate = sources.agg(
            F.try_divide(budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_rate is None or new_rate <= words_per_weight:
            break
        words_per_weight = new_rate
    target = F.least(cap.cast("double"), words_per_weight * weight)
    return sources.select("source", "source_size", target.alias("target"))


def sample_systematically(
    doc_sizes: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Add `source_size`, `target`, `copies` and the sampled word count `taken` to `doc_sizes`."""
    size_class = F.floor(SIZE_CLASSES_PER_DOUBLING * F.log2(F.col("size") + 1))
    # Wrap the source in an array to get a null-safe join key.
    source_key = F.array("source").alias("key")
    rows = doc_sizes.select("*", source_key, size_class.alias("size_class"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))

    expected = F.zeroifnull(F.try_divide("target", "source_size")).cast(COPIES_TYPE)
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), 10**12) / 10**12).cast(
        COPIES_TYPE
    )
    sources = targets.select(
        source_key,
        "source_size",
        "target",
        expected.alias("expected"),
        offset.alias("offset"),
    )
    target_cell_rows = max(doc_sizes.count() // CELLS_PER_CORPUS, MIN_ROWS_PER_CELL)
    n_cells = F.ceil(F.count("*") / min(target_cell_rows, rows_per_cell)).alias(
        "n_cells"
    )
    large_classes = rows.groupBy("key", "size_class").agg(n_cells).filter("n_cells > 1")
    rows = rows.join(
        materialize(large_classes, "classes"), ["key", "size_class"], "left"
    )
    rows = rows.withColumn("cell", F.zeroifnull(F.pmod("draw", "n_cells")))

    cell_keys = ["key", "size_class", "cell"]
    source_window = Window.partitionBy("key").orderBy("size_class", "cell")
    cells = rows.groupBy(cell_keys).count().join(sources, "key")
    cell_total = F.col("count").cast("decimal(10, 0)") * F.col("expected")
    start = F.col("offset") + _exclusive_running_sum(cell_total, source_window).cast(
        COPIES_TYPE
    )
    cells = materialize(cells.withColumn("start", start), "cells")

    cell_window = Window.partitionBy(cell_keys).orderBy("size", "draw", "doc_id")
    running_sum = F.col("start") + _exclusive_running_sum("expected", cell_window).cast(
        COPIES_TYPE
    )
    copies = F.floor(running_sum + F.col("expected")) - F.floor(running_sum)
    return (
        rows.join(cells, cell_keys)
        .select(
            *doc_sizes.columns,
            "source_size",
            "target",
            copies.cast("long").alias("copies"),
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each row to sample; see `compute_source_targets` for parameters.

    A null source is treated as a separate source, and a null text has size 0. A source with no
    words gets no copies. Rows with null or duplicate ids are sampled individually. The result
    depends only on the rows and the seed, not on row order or partitioning.
    """
    doc_sizes = measure_documents(docs)
    targets = compute_source_targets(doc_sizes, weights, share, max_copies)
    return sample_systematically(doc_sizes, targets, seed)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated the number of times computed by `plan_mix`.

    Rows with the same id, source and text are deduplicated, and one row supplies all their copies.
    """
    plan = plan_mix(docs, weights, share, max_copies, seed).filter("copies > 0")
    join_key = F.struct("doc_id", "source", "text_hash").alias("identity")
    copies = plan.groupBy(join_key).agg(F.sum("copies").alias("copies"))

    row_col = get_unused_column_name(docs, "_row")
    rows = docs.select(
        F.struct("*").alias(row_col),
        "doc_id",
        F.col("source").cast("string"),
        _text_hash().alias("text_hash"),
    )
    rank = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    rows = rows.select(row_col, join_key).withColumn("rank", rank).filter("rank = 1")
    repeated = rows.join(copies, "identity").select(
        row_col, F.explode(F.sequence(F.lit(1), "copies"))
    )
    return repeated.select(f"{row_col}.*")


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
