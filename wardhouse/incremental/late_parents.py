"""Recover orphan records whose parent arrives late in an update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import CHILD_DATASETS, Dataset
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.extracts import read_extracts, read_feed
from wardhouse.sources.lake import QUARANTINE, Lake
from wardhouse.sources.scratch import Snapshot, materialize


def with_release_time(
    children: DataFrame, parents: DataFrame, parent_feed: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return raw rows referencing a key missing from ``parents``, with its first feed arrival as ``released_at``."""
    parent_key = dataset.parent.key
    key_dfs = [
        children.select(parent_key, F.lit(True).alias("is_named")),
        parents.select(parent_key, F.lit(True).alias("is_known")),
        parent_feed.select(parent_key, "received_at"),
    ]
    is_missing = (F.count("is_named") > 0) & (F.count("is_known") == 0)
    # Find missing parents using only the keys. If there are few, the join avoids shuffling the wide child rows.
    missing_parents = materialize(
        union_all(key_dfs)
        .groupBy(parent_key)
        .agg(is_missing.alias("is_missing"), F.min("received_at").alias("released_at"))
        .filter("is_missing")
        .drop("is_missing")
    )
    hot_keys = HotKeys.of(children, parent_key, dataset.key)
    return lookup_join(
        children.dropna(subset=dataset.key), missing_parents, parent_key, hot=hot_keys
    )


def write_by_release_status(lake: Lake, df: DataFrame, dataset: Dataset) -> DataFrame:
    """Write released and held rows to separate quarantine tables and return the union of both."""
    orphans = Snapshot(df)
    is_held = F.col("released_at").isNull()
    tables = {
        f"released_{dataset.name}": orphans.rows.filter(~is_held),
        f"held_{dataset.name}": orphans.rows.filter(is_held),
    }
    written_tables = lake.write_all(QUARANTINE, tables)
    orphans.release()
    return union_all(written_tables.values())


@job
def late_parent_recovery(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine encounters and treatments whose parent is missing from the extracts, and report their release times.

    ``released_at`` is when the parent's first feed message was received, or null if none has arrived.
    """
    lake = Lake.at(spark, output)
    extracts = read_extracts(spark, data_dir)

    def recover_orphans(dataset: Dataset) -> DataFrame:
        parent = dataset.parent
        orphans = with_release_time(
            extracts[dataset.name],
            extracts[parent.name],
            read_feed(spark, data_dir, parent),
            dataset,
        )
        return write_by_release_status(lake, orphans, dataset).select(
            F.lit(dataset.name).alias("table_name"),
            F.col(dataset.key).alias("record_id"),
            F.col(parent.key).cast("string").alias("parent_id"),
            "released_at",
        )

    return union_all(
        map_concurrently(spark, recover_orphans, CHILD_DATASETS)
    ).distinct()
