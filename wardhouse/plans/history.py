"""Bronze tables that retain every daily batch instead of only the latest."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.config import Environment
from wardhouse.datasets import DATASETS
from wardhouse.layers import bronze
from wardhouse.layers.bronze import Batch
from wardhouse.operators.frames import union_all
from wardhouse.plans.backfill import restore_deliveries
from wardhouse.sources import files
from wardhouse.sources.lake import BRONZE, Lake


def load_day(lake: Lake, environment: Environment, batch: Batch) -> None:
    """Write a delivery to its ``ingestion_date`` partition in each Bronze table, without running quality gates.

    Writing directly to the partition directory leaves other partitions untouched and lets days load concurrently.
    Unlike a dynamic partition overwrite, it also clears the partition when the new delivery is empty.
    """
    ingested = bronze.ingest(lake.spark, environment, batch)
    lake.write_all(
        BRONZE,
        {
            f"{name}/ingestion_date={batch.day}": df.drop("ingestion_date")
            for name, df in ingested.items()
        },
    )


def summarize_stored_batches(lake: Lake) -> DataFrame:
    """Count the rows and source files in Bronze per batch and dataset."""
    lineage = union_all(
        df.select(
            "batch_id", F.lit(name).alias("dataset"), "ingestion_date", "source_file"
        )
        for name, df in bronze.read_tables(lake).items()
    )
    return lineage.groupBy("batch_id", "dataset", "ingestion_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("source_files"),
    )


@job
def bronze_batch_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    file_format: str = "parquet",
    mode: str = "overwrite",
) -> DataFrame:
    """Load all deliveries into Bronze history tables, reload the latest to simulate a rerun, and summarize the batches.

    ``mode`` controls what the initial load does if its partition already exists. The reload always overwrites it.
    """
    lake = Lake.at(spark, output, file_format=file_format, mode=mode)
    environments = restore_deliveries(spark, data_dir, lake.root, lake_per_day=False)
    for dataset in DATASETS:
        files.make_folder(spark, lake.path(BRONZE, dataset.name))
    map_concurrently(
        spark,
        lambda day: load_day(lake, environments[day], Batch.of_day(day)),
        environments,
    )
    if latest_day := max(environments, default=None):
        load_day(
            replace(lake, mode="overwrite"),
            environments[latest_day],
            Batch.of_day(latest_day),
        )
    return summarize_stored_batches(lake)
