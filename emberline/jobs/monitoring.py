"""Jobs that monitor each sensor's readings in arrival order."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from emberline.operators.readings import complete
from emberline.plans.tasks import run_concurrently
from emberline.sources.feeds import SENSOR_READINGS
from emberline.sources.tables import FolderTable, open_folder_tables
from emberline.streaming.arrivals import run_in_arrival_order
from emberline.streaming.hottest import RunningMaxTemperature
from emberline.streaming.runner import DEFAULT_OPTIONS, MicroBatch, RunOptions


def monitor_sensors(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    warm_above: float = 22.0,
) -> None:
    """Write complete readings, those above `warm_above`, and each sensor's running maximum.

    The output tables are `readings`, `warm` and `hottest`. `hottest` pairs each reading with its
    sensor's hottest reading so far; ties resolve to the earliest arrival.
    """
    tables = open_folder_tables(spark, output, ["readings", "warm", "hottest"])
    running_max = RunningMaxTemperature(spark, f"{checkpoint}/hottest")

    def process_batch(batch: MicroBatch) -> None:
        is_warm = F.col("temperature") > warm_above
        readings = complete(batch.rows)
        hottest = running_max.continued(readings).withColumn("is_warm", is_warm)
        writes = [
            lambda: tables["readings"].append(readings, batch.token),
            lambda: tables["warm"].append(readings.filter(is_warm), batch.token),
            lambda: running_max.write(hottest, tables["hottest"], batch.token),
        ]
        run_concurrently(spark, writes)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_in_arrival_order(stream, process_batch, checkpoint, options)


def track_running_maxima(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Write each complete reading exactly once, with its sensor's `max_so_far` and `n_so_far`.

    The checkpoint stores both the source offsets and the state, so the job can stop or fail at
    any point without losing or double-counting readings.
    """
    output_table = FolderTable(spark, output)
    running_max = RunningMaxTemperature(spark, f"{checkpoint}/hottest")

    def process_batch(batch: MicroBatch) -> None:
        readings = complete(batch.rows)
        running_max.write(running_max.continued(readings), output_table, batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_in_arrival_order(stream, process_batch, checkpoint, options)
