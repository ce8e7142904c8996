"""SparkSession configuration tuned for these jobs. None of the settings are required for correctness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    # A load uses several hundred small generated classes, and every streaming micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, every stream would recompile these classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended, so the Spark UI is disabled by default.
    "spark.ui.enabled": "false",
}

# Applied unless overridden by the cluster configuration or the caller.
_DEFAULT_SETTINGS = {
    # Narrow, well-compressed tables hold many rows per megabyte, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Lookup tables have one row per key, so a shuffled hash join is cheaper than a sort-merge join.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The catalog views are plain SQL and rely on AQE to handle skewed joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Additional defaults, applied only on a cluster.
_CLUSTER_SETTINGS = {
    # Streaming state holds one row per player or transfer, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "cleansheet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` take precedence over all other configuration."""
    settings = settings or {}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **settings})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    is_local = spark.sparkContext.master.startswith("local")
    for key, value in (
        _DEFAULT_SETTINGS if is_local else _DEFAULT_SETTINGS | _CLUSTER_SETTINGS
    ).items():
        if not spark_conf.contains(key) and key not in settings:
            spark.conf.set(key, value)
    return spark
