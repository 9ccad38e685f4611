"""Spark configuration. The library runs on any session; ``build_session`` creates a tuned one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# I/O and data transfer settings. They do not affect results, so jobs may apply them to any session.
TRANSFER_DEFAULTS = {
    # Unlike legacy INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Any lower limit makes Spark recompute the Arrow batch size per row. The row limit still applies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Python UDF calls take seconds, so a worker idle for this long has hung and its task must fail.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "180s",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}

SESSION_DEFAULTS = TRANSFER_DEFAULTS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
    if master and master.startswith("local"):
        # Saturated loopback TCP connections to Python workers can stall on some kernels.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    builder = builder.config(map=dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Hot-key splitting scales with this value."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"
