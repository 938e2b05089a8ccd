"""Look up the stored rows relevant to a batch without scanning the stream's full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import period_index
from emberline.plans.slicing import fits_one_task
from emberline.sources.tables import Commit, FolderTable, semi_join

PERIOD_BUCKETS = 1_024
KEY_BUCKETS = 16
MAX_UNBUCKETED_COMMITS = 16
BUCKETED_UNTIL_PREFIX = "until-"


class BucketedCopy:
    """A copy of an append-only `table`, partitioned by the bucket expressions in `labels`.

    Each expression must have bounded cardinality. The copy is refreshed lazily, so a single-batch
    stream never writes one. The last few commits stay unbucketed while they fit in one task, and
    are then bucketed together to avoid writing many small files.
    """

    def __init__(self, table: FolderTable, path: str, **labels: Column) -> None:
        self.table = table
        self.labels = labels
        self.copy = FolderTable(table.spark, path, list(labels))

    def stock(self, until: int) -> list[int]:
        """Bucket the pending commits before `until` if they are too many or too large.

        Return the exclusive end offset in the source table of each commit in the copy.
        """
        end_offsets = [_next_source_commit(commit) for commit in self.copy.commits()]
        since = max(end_offsets, default=0)
        if since < until:
            pending_df = self.table.read(since, until)
            if until - since > MAX_UNBUCKETED_COMMITS or not fits_one_task(pending_df):
                bucketed_df = pending_df.withColumns(self.labels).hint(
                    "rebalance", *self.labels
                )
                self.copy.append(bucketed_df, f"{BUCKETED_UNTIL_PREFIX}{until}")
                end_offsets.append(until)
        return end_offsets

    def beside(self, df: DataFrame, until: int) -> DataFrame:
        """Return the rows committed before `until` that share a partition with `df`."""
        if not until:
            return self.table.read(until=0)
        end_offsets = [end for end in self.stock(until) if end <= until]
        stored_df = self.table.read(max(end_offsets, default=0), until).withColumns(
            self.labels
        )
        if end_offsets:
            stored_df = stored_df.unionByName(self.copy.read(until=len(end_offsets)))
        partition_values = df.agg(*map(F.collect_set, self.labels.values())).first()
        for name, values in zip(self.labels, partition_values, strict=True):
            stored_df = stored_df.filter(F.col(name).isin(values))
        return stored_df.drop(*self.labels)

    def groups_touched_by(self, commit: int, key_cols: Sequence[str]) -> DataFrame:
        """Return all rows of the groups that `commit` appended to, as of that commit.

        `key_cols` must determine the partition values.
        """
        new_df = self.table.written_in(commit)
        if not commit:
            return new_df
        keys_df = new_df.select(*key_cols).distinct()
        return new_df.unionByName(
            semi_join(self.beside(new_df, commit), keys_df, key_cols)
        )


def bucket_by_period(time_col: str, length_ms: int) -> Column:
    """Return the period index modulo `PERIOD_BUCKETS`, with a separate bucket for nulls."""
    bucket = F.pmod(period_index(time_col, length_ms), F.lit(PERIOD_BUCKETS))
    return F.coalesce(bucket, F.lit(PERIOD_BUCKETS))


def bucket_by_key(key_col: str, n_buckets: int = KEY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(n_buckets))


def _next_source_commit(copy_commit: Commit) -> int:
    """Return the first source commit after those covered by `copy_commit`.

    A commit with no end offset in its token covers exactly one source commit.
    """
    if copy_commit.token.startswith(BUCKETED_UNTIL_PREFIX):
        return int(copy_commit.token.removeprefix(BUCKETED_UNTIL_PREFIX))
    return copy_commit.number + 1
