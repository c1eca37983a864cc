"""Start streaming queries and replay stored feeds through them.

A query is defined by a function that takes a lake and streaming DataFrames and returns a ``DataStreamWriter``. This
keeps the definition independent of the source, and lets it run continuously or on demand when new files arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import Dataset
from wardhouse.session import partitions_for_cores, temporary_defaults
from wardhouse.sources import files
from wardhouse.sources.extracts import (
    split_by_arrival_time,
    feed_name,
    feed_schema,
    read_feed,
)
from wardhouse.sources.lake import Lake

LANDING, PROGRESS = "landing", "progress"

_start_lock = Lock()


def start(
    lake: Lake, name: str, writer: DataStreamWriter, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the lake checkpoint under ``name`` if there is one.

    The query stops after processing all available data, unless ``trigger_interval`` is set (e.g. ``"1 minute"``).
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _start_lock, temporary_defaults(lake.spark, _state_store_settings(lake.spark)):
        return (
            writer.option("checkpointLocation", lake.path(PROGRESS, name))
            .trigger(**trigger)
            .start()
        )


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults that a query captures at startup. Explicit session settings take precedence.

    Without a watermark, state is never evicted, so it must be kept on disk rather than on the executor heap. Every
    micro-batch commits every state partition, so only one partition per core is used.
    """
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions_for_cores(spark, per_core=1)),
    }


def append_to_feed(lake: Lake, dataset: Dataset, messages: DataFrame) -> None:
    """Append messages to a feed's landing directory."""
    messages.write.parquet(lake.path(LANDING, feed_name(dataset)), mode="append")


def read_feed_stream(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a feed's landing directory as a streaming DataFrame."""
    path = lake.path(LANDING, feed_name(dataset))
    files.make_folder(lake.spark, path)
    return (
        lake.spark.readStream.schema(feed_schema(dataset))
        .options(**files.UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(path)
    )


def process_available(
    lake: Lake,
    build_writer: Callable[..., DataStreamWriter],
    datasets: Sequence[Dataset],
) -> None:
    """Run a streaming query over the data that has arrived since its last run, then stop."""
    writer = build_writer(
        lake, *[read_feed_stream(lake, dataset) for dataset in datasets]
    )
    start(lake, build_writer.__name__, writer).awaitTermination()


def replay(
    lake: Lake,
    data_dir: str,
    build_writer: Callable[..., DataStreamWriter],
    datasets: Sequence[Dataset],
    waves: int,
) -> None:
    """Replay stored feeds in ``waves`` chunks split by arrival time, starting and stopping the query for each chunk."""
    spark = lake.spark
    split_feeds = map_concurrently(
        spark,
        lambda dataset: split_by_arrival_time(
            read_feed(spark, data_dir, dataset), waves
        ),
        datasets,
    )
    for wave in zip(*split_feeds):
        map_concurrently(
            spark,
            lambda dataset_and_df: append_to_feed(lake, *dataset_and_df),
            zip(datasets, wave),
        )
        process_available(lake, build_writer, datasets)
