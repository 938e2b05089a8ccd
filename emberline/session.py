"""SparkSession setup for the library's jobs. Any other classic (non-Connect) session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Plans are rebuilt for every micro-batch, so skip call-site capture and cache generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, throughput matters more than short GC pauses, and inputs are often single files.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn2g"
    ),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.shuffle.partitions": "8",
}

# These defaults apply unless the cluster or the caller overrides them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming aggregations keep state per sensor. Use RocksDB so it need not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Merge session windows before the shuffle to reduce skew from high-volume sensors.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(
    app_name: str = "emberline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by `settings`.

    Omit `master` when using spark-submit, which sets the master URL itself.
    """
    local_settings = LOCAL_SETTINGS if master and is_local(master) else {}
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(
        map={**STARTUP_SETTINGS, **local_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    current_settings = spark.conf.getAll
    for key in SQL_DEFAULTS.keys() - current_settings.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"
