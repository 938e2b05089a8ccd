"""Queries that enrich readings with sensor data from lookup tables and external services."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import enrichment as jobs
from emberline.operators import enrichment
from emberline.operators.remote import with_lookup
from emberline.plans.tasks import pickle_module_by_value
from emberline.queries.common import READINGS_SQL, run_stream
from emberline.sources.feeds import SENSOR_INFO, SENSOR_META, SENSOR_READINGS
from emberline.sources.tables import read_table

pickle_module_by_value(__name__)

BASE_COLUMNS = ("seq", "sensor_id", "temperature")
CALIBRATION_FACTOR_SQL = """(CASE WHEN temperature < 20 THEN 1.02 WHEN temperature > 25 THEN 0.98
    WHEN temperature IS NOT NULL THEN 1.0 END)::DOUBLE"""


class ZoneFromIdClient:
    """Stub lookup client that returns the last character of a sensor ID as its zone code."""

    async def lookup(self, key: str | None) -> str:
        if not key:
            raise LookupError("a sensor without an id has no zone")
        return key[-1]

    def close(self) -> None:
        """Do nothing, as there is no connection to release."""


def join_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the reading stream with the sensor metadata stream to add workshop and area."""
    sources = SENSOR_READINGS.path_in(data_dir), SENSOR_META.path_in(data_dir)
    return read_table(spark, run_stream(jobs.join_placements, spark, *sources))


JOIN_METADATA_SQL = f"""
SELECT seq, sensor_id, workshop, area, temperature
FROM {READINGS_SQL} JOIN sensor_meta USING (sensor_id)"""


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the reading stream with each sensor's name, location and install date."""
    lookup_cols = ("sensor_name", "sensor_location", "install_date")
    return _run_stream_join(jobs.join_sensor_info, spark, data_dir).select(
        *BASE_COLUMNS, *lookup_cols
    )


LOOKUP_JOIN_SQL = f"""
SELECT seq, sensor_id, temperature, sensor_name, sensor_location, install_date
FROM {READINGS_SQL} LEFT JOIN sensor_info USING (sensor_id)"""


def enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the reading stream with location, display name and calibration."""
    enrichment_cols = (
        "is_known",
        "sensor_location",
        "display_name",
        "factor",
        "calibrated",
    )
    return _run_stream_join(jobs.enrich_readings, spark, data_dir).select(
        *BASE_COLUMNS, *enrichment_cols
    )


ENRICHMENT_JOB_SQL = f"""
SELECT seq, r.sensor_id, temperature, i.sensor_id IS NOT NULL AS is_known, sensor_location,
    coalesce(sensor_name, 'unknown') AS display_name, {CALIBRATION_FACTOR_SQL} AS factor,
    temperature * factor AS calibrated
FROM {READINGS_SQL} r LEFT JOIN sensor_info i ON r.sensor_id = i.sensor_id"""


def calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calibration factor and calibrated temperature to each stored reading."""
    return enrichment.calibrate(SENSOR_READINGS.load(spark, data_dir))


CALIBRATE_SQL = f"SELECT *, {CALIBRATION_FACTOR_SQL} AS factor, temperature * factor AS calibrated FROM {READINGS_SQL}"


def lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sensor display name for each stored reading, defaulting to 'unknown'."""
    sensor_names_df = SENSOR_INFO.load(spark, data_dir).select(
        "sensor_id", "sensor_name"
    )
    enriched_df = enrichment.with_sensor_info(
        SENSOR_READINGS.load(spark, data_dir), sensor_names_df
    )
    return enriched_df.select("seq", "sensor_id", "display_name")


LOOKUP_DEFAULT_SQL = """
SELECT seq, sensor_id, coalesce(sensor_name, 'unknown') AS display_name
FROM sensor_readings LEFT JOIN sensor_info USING (sensor_id)"""


def external_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's sensor zone from a lookup client, with a fallback on failure."""
    return _with_zones(spark, data_dir)


EXTERNAL_LOOKUP_SQL = """
SELECT seq, sensor_id, if(sensor_id <> '', 'ok', 'error') AS lookup_status,
    if(sensor_id <> '', right(sensor_id, 1), 'unknown') AS zone_code
FROM sensor_readings"""


def external_lookup_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `external_lookup`, in arrival order."""
    return _with_zones(spark, data_dir, "seq")


EXTERNAL_LOOKUP_ORDERED_SQL = f"{EXTERNAL_LOOKUP_SQL} ORDER BY seq"


def _run_stream_join(
    job: Callable[..., None], spark: SparkSession, data_dir: str
) -> DataFrame:
    sources = SENSOR_READINGS.path_in(data_dir), SENSOR_INFO.path_in(data_dir)
    return read_table(spark, run_stream(job, spark, *sources))


def _with_zones(spark: SparkSession, data_dir: str, *order_by: str) -> DataFrame:
    readings_df = SENSOR_READINGS.load(spark, data_dir).select("seq", "sensor_id")
    return with_lookup(
        readings_df, "sensor_id", ZoneFromIdClient, "zone_code", order_by=order_by
    )
