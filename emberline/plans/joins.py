"""Skew-aware joins of events to a lookup table, for data dominated by a few hot keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from emberline.functions.values import first_match
from emberline.plans.slicing import has_hash_in, estimate_hot_key_slices
from emberline.plans.tasks import dealt

BROADCAST_BYTES_SETTING = "spark.emberline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    row_bytes = F.lit(BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= int(max_bytes)


def join_skewed(
    events: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that spreads hot keys across tasks.

    A small lookup table is broadcast; pass `is_small` to skip the size check. Otherwise each hot
    key is salted in proportion to its event count, and only the lookup rows for those keys are
    replicated. The salt is a hash of the event's values, so it is deterministic across task
    retries. Exact duplicates share a salt, so aggregate or deduplicate them first. `n_tasks` sets
    the parallelism of the shuffle join; by default Spark chooses it.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup) if is_small is None else is_small:
        return events.join(F.broadcast(lookup), join_keys, how)
    hot_key_slices = estimate_hot_key_slices(events, join_keys)
    if not hot_key_slices:
        return dealt(events, n_tasks, join_keys).join(
            dealt(lookup, n_tasks, join_keys), join_keys, how
        )

    n_salts = _number_of_salts(join_keys, hot_key_slices)
    salted = events.withColumn("_salt", F.pmod(F.hash(*events.columns), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    on = [*join_keys, "_salt"]
    return (
        dealt(salted, n_tasks, on)
        .join(dealt(replicated, n_tasks, on), on, how)
        .drop("_salt")
    )


def _number_of_salts(
    join_keys: Sequence[str], hot_key_slices: Mapping[int, int]
) -> Column:
    """Return each key's salt count: its slice count rounded up to a power of two.

    Rounding lets a few set lookups cover any number of hot keys.
    """
    hashes = defaultdict(list)
    for key_hash, n_slices in hot_key_slices.items():
        hashes[1 << (n_slices - 1).bit_length()].append(key_hash)
    rules = [
        (has_hash_in(join_keys, hashes[n_salts]), n_salts)
        for n_salts in sorted(hashes, reverse=True)
    ]
    return first_match(rules, 1)
