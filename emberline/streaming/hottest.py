"""Running maximum temperature and count per sensor, in arrival order, maintained across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import named
from emberline.operators.readings import ARRIVAL_ORDER, READING_COLUMNS, merge
from emberline.operators.running import running_stats
from emberline.sources.tables import FolderTable

MIN_SEQ = -(2**63)


class RunningMaxTemperature:
    """Maintains a state table of each sensor's hottest reading, weighted by its reading count.

    The state row is unioned with the next batch and sorts first for its sensor. This avoids a join
    with the state, and lets a skewed sensor be split across tasks as in a batch job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.state = FolderTable(spark, path, expires=True)

    def continued(self, readings: DataFrame) -> DataFrame:
        """Return the complete readings with `n_so_far`, `max_so_far` and its time, `max_ts_ms`."""
        df = readings.withColumn("weight", F.lit(None).cast("bigint"))
        if self.state.exists():
            df = merge(df, self.state.read().withColumn("seq", F.lit(MIN_SEQ)))
        batch_stats = running_stats(df, ARRIVAL_ORDER).filter(F.isnull("weight"))
        return batch_stats.select(
            *READING_COLUMNS,
            *named(n_so_far="running_n", max_so_far="running_max"),
            "max_ts_ms",
        )

    def write(self, batch_stats: DataFrame, output: FolderTable, token: str) -> None:
        """Append a batch to `output`, then upsert each sensor's latest values into the state."""
        written = output.written_in(output.append(batch_stats, token))
        state_aggs = named(
            ts_ms=F.max_by("max_ts_ms", "n_so_far"),
            temperature=F.max("max_so_far"),
            weight=F.max("n_so_far"),
        )
        self.state.upsert(
            written.groupBy("sensor_id").agg(*state_aggs), ["sensor_id"], token
        )
