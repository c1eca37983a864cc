"""Streaming ingestion of CSV files into Bronze, as an alternative to the daily batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.catalog import job
from wardhouse.datasets import (
    DATASETS,
    ENCOUNTERS,
    PATIENTS,
    TREATMENTS,
    Dataset,
    Tables,
)
from wardhouse.layers import bronze
from wardhouse.operators.frames import union_all
from wardhouse.sources import files
from wardhouse.sources.csv_files import read_csv_stream
from wardhouse.sources.deliveries import LandingZone, list_delivery_dates, read_archive
from wardhouse.sources.lake import BRONZE, Lake
from wardhouse.streaming import runtime

# The event date or timestamp column of each dataset.
EVENT_DATE_COLUMNS = {
    PATIENTS: "registration_date",
    ENCOUNTERS: "encounter_timestamp",
    TREATMENTS: "procedure_date",
}


def start_ingest(
    lake: Lake, landing_zone: LandingZone, dataset: Dataset, every: str | None = None
) -> StreamingQuery:
    """Stream a dataset's new files into Bronze. The source and sink metadata logs ensure exactly-once ingestion."""
    table_path = lake.path(BRONZE, dataset.name)
    files.make_folder(lake.spark, table_path)
    bronze_df = bronze.from_landing(
        read_csv_stream(lake.spark, dataset, landing_zone.folder(dataset)), dataset
    )
    writer = (
        bronze_df.writeStream.format("parquet")
        .partitionBy("ingestion_date")
        .option("path", table_path)
    )
    return runtime.start(lake, f"ingest_{dataset.name}", writer, every)


def ingest_new_files(lake: Lake, landing_zone: LandingZone) -> None:
    """Ingest the unprocessed files of all three datasets, then stop."""
    for query in [start_ingest(lake, landing_zone, dataset) for dataset in DATASETS]:
        query.awaitTermination()


def count_records_per_file(bronze_tables: Tables) -> DataFrame:
    """Count records, null keys and null event dates per source file in Bronze."""
    records = union_all(
        bronze_tables[dataset.name].select(
            F.col("ingestion_date").alias("delivery_date"),
            F.lit(dataset.name).alias("dataset"),
            F.col("source_file").alias("file_name"),
            F.isnull(dataset.key).alias("no_key"),
            F.isnull(date_column).alias("no_date"),
        )
        for dataset, date_column in EVENT_DATE_COLUMNS.items()
    )
    return records.groupBy("delivery_date", "dataset", "file_name").agg(
        F.count("*").alias("records"),
        F.count_if("no_key").alias("null_keys"),
        F.count_if("no_date").alias("undated"),
    )


@job
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None, waves: int = 2
) -> DataFrame:
    """Replay deliveries into Bronze in waves, restarting the streams for each wave, and return counts per file."""
    lake = Lake.at(spark, output)
    archive_lines = read_archive(spark, data_dir)
    landing_zone = LandingZone(spark, lake.path(runtime.LANDING, "deliveries"))
    pending_dates = [
        day for day in list_delivery_dates(archive_lines) if not landing_zone.has(day)
    ]
    for wave in range(waves):
        wave_dates = pending_dates[
            len(pending_dates)
            * wave
            // waves : len(pending_dates)
            * (wave + 1)
            // waves
        ]
        landing_zone.restore(
            archive_lines.filter(F.col("delivery_date").isin(wave_dates))
        )
        ingest_new_files(lake, landing_zone)
    return count_records_per_file(bronze.read_tables(lake))
