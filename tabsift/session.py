"""Spark session defaults and the library's broadcast limit setting."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_LIMIT_KEY = "spark.tabsift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs rerun the same plans many times, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wide tables run faster with split code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cleaning text costs far more than reading it, so even small inputs benefit from more partitions.
    "spark.sql.files.openCostInBytes": "131072",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library, with the web UI disabled. Any other session also works."""
    builder = SparkSession.builder.appName("tabsift").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_conf_defaults(spark, _SQL_DEFAULTS)
    return spark


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the ``defaults`` not already set by the cluster or the caller, and return the applied keys."""
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    return applied_keys


@contextmanager
def temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Call `apply_conf_defaults` on entry and unset the applied keys on exit."""
    applied_keys = apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast dictionary, model or candidate batch."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also enough salt buckets to spread a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
