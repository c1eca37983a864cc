"""Raw extracts and update feeds, stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from wardhouse.datasets import DATASETS, Dataset, Tables
from wardhouse.sources import files

# Each message contains these envelope fields followed by the full updated record.
ENVELOPE_FIELDS = (
    StructField("update_id", LongType()),
    StructField("changed_at", TimestampType()),
    StructField("received_at", TimestampType()),
)
# Sort key for versions of the same record; higher values are newer.
VERSION_COLUMNS = ("changed_at", "update_id")


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return read_table(spark, data_dir, dataset.name, dataset.raw_schema)


def read_extracts(spark: SparkSession, data_dir: str) -> Tables:
    return {
        dataset.name: read_extract(spark, data_dir, dataset) for dataset in DATASETS
    }


def feed_name(dataset: Dataset) -> str:
    return f"{dataset.entity}_updates"


def feed_schema(dataset: Dataset) -> StructType:
    return StructType([*ENVELOPE_FIELDS, *dataset.raw_schema])


def read_feed(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return read_table(spark, data_dir, feed_name(dataset), feed_schema(dataset))


def split_by_arrival_time(messages_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into ``num_batches`` batches covering equal ``received_at`` intervals, in chronological order."""
    if num_batches < 1:
        raise ValueError("a feed needs at least one batch")
    received_at = F.col("received_at")
    min_micros, max_micros = messages_df.agg(
        F.unix_micros(F.min(received_at)), F.unix_micros(F.max(received_at))
    ).first()
    if min_micros is None:
        return [messages_df] * num_batches
    boundaries = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * i // num_batches)
        )
        for i in range(num_batches + 1)
    ]
    return [
        messages_df.filter((received_at >= start) & (received_at < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
