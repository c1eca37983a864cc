"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2000 shuffle partitions, Spark tracks only average block sizes, which hides skew from hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
}
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Rows with a hot key compress well, so a skewed partition's size in bytes understates its processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, credentials and connector JARs normally come from ``spark-submit``.

    Values set there or in ``settings`` take precedence over the defaults.
    """
    builder = SparkSession.builder.appName("wardhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(
        spark,
        {
            **DEFAULTS,
            "spark.sql.shuffle.partitions": str(
                partitions_for_cores(spark, per_core=4)
            ),
        },
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_cores(spark: SparkSession, per_core: int) -> int:
    """Return a partition count scaled to the available cores.

    On a cluster, the minimum is Spark's default of 200, since executors may not have started yet.
    """
    num_partitions = per_core * spark.sparkContext.defaultParallelism
    return num_partitions if is_local(spark) else max(num_partitions, 200)


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Call ``apply_defaults`` on entry and unset the applied keys on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
