"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardhouse.session import is_local, temporary_defaults
from wardhouse.sources import files

# Shuffle files are no longer needed once a result is written, so clean them up to free executor disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A location under ``spark.checkpoint.dir`` that nothing else uses."""
    return files.join(_get_checkpoint_root(spark), f"{prefix}-{uuid4().hex}")


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, prefix)
    fs, path = files.resolve(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-"))
    return sc.getCheckpointDir()


class Snapshot:
    """A materialized intermediate result, retained until it is released or the application exits.

    Like a checkpoint, it truncates lineage and survives executor loss. Storing it as Parquet also enables column
    pruning and gives Spark accurate size statistics for choosing broadcast joins.

    Attributes:
        rows: The materialized DataFrame.
        metrics: Values of the aggregates passed as keyword arguments, observed during the write without an extra scan.
    """

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        spark = rows.sparkSession
        self._folder = create_temp_folder(spark, "snapshot")
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        with temporary_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(self._folder, mode="append")
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        self.metrics = observation.get if metrics else {}

    def with_rows_of(self, others: Iterable[Snapshot]) -> DataFrame:
        """Union this snapshot with others that have the same schema, using a single scan."""
        paths = [snapshot._folder for snapshot in [self, *others]]
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(*paths)

    def release(self) -> None:
        """Delete the snapshot's files. Call only when nothing will read ``rows`` again."""
        files.remove(self.rows.sparkSession, self._folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation."""
    return Snapshot(rows).rows
