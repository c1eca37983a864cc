"""Upserts into plain Parquet tables.

Both table types keep only the latest version of each key, so upserts are idempotent and independent of batch order.
Concurrent writers are not supported. Files are only replaced through ``Lake.rewrite``, so an interrupted write loses
no data, and replaying the batch completes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardhouse.operators.dedup import latest_per_key
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import filter_by_batch_keys
from wardhouse.sources import files
from wardhouse.sources.extracts import ENVELOPE_FIELDS, VERSION_COLUMNS
from wardhouse.sources.lake import Lake, pending_changes_table
from wardhouse.sources.scratch import Snapshot

# Compact a merge-on-read table once pending changes exceed this fraction of its base size. Does not affect results.
COMPACTION_THRESHOLD = 0.25


def with_version_fields(schema: StructType) -> StructType:
    """Append the version fields, which identify a row's last update and are null for rows loaded from an extract."""
    return StructType(
        [
            *schema,
            *[field for field in ENVELOPE_FIELDS if field.name in VERSION_COLUMNS],
        ]
    )


@dataclass(frozen=True, eq=False)
class _KeyedTable:
    lake: Lake
    layer: str
    name: str
    schema: StructType
    key: str

    def _as_unchanged(self, df: DataFrame) -> DataFrame:
        null_versions = {
            name: F.lit(None).cast(self.schema[name].dataType)
            for name in VERSION_COLUMNS
        }
        return df.withColumns(null_versions).select(self.schema.names)


@dataclass(frozen=True, eq=False)
class PartitionedTable(_KeyedTable):
    """A copy-on-write table that rewrites only affected partitions. Best for updates clustered in a few partitions.

    Attributes:
        partition: Name of the partition column.
        partition_value: Non-null string expression that computes a row's partition value.
    """

    partition: str
    partition_value: Column

    def create(self, df: DataFrame) -> None:
        """Overwrite the table with unversioned rows, which must be unique by key."""
        partitioned_df = self._as_unchanged(df).withColumn(
            self.partition, self.partition_value
        )
        self.lake.write(
            self.layer,
            self.name,
            partitioned_df.hint("rebalance", self.partition),
            [self.partition],
        )

    def read(self) -> DataFrame:
        self.lake.require_whole(self.layer, self.name)
        return self._stored().drop(self.partition)

    def upsert(self, updates: DataFrame) -> None:
        """Detect changed rows using only the stored keys and versions, then rewrite their old and new partitions."""
        self.lake.recover(self.layer, self.name)
        latest_df = latest_per_key(
            updates.select(self.schema.names), self.key, VERSION_COLUMNS
        )
        stored_versions = self._stored().select(
            self.key,
            F.struct(*VERSION_COLUMNS).alias("_had"),
            F.col(self.partition).alias("_was_in"),
        )
        changes = Snapshot(
            latest_df.join(
                filter_by_batch_keys(stored_versions, latest_df, self.key),
                self.key,
                "left",
            )
            .filter(
                F.col("_was_in").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("_had"))
            )
            .withColumn(self.partition, self.partition_value),
            into=F.collect_set(self.partition),
            out_of=F.collect_set("_was_in"),
        )
        if affected_partitions := {
            *changes.metrics["into"],
            *changes.metrics["out_of"],
        }:
            unchanged_df = (
                self._stored()
                .filter(F.col(self.partition).isin(affected_partitions))
                .join(changes.rows, self.key, "anti")
            )
            merged_df = unchanged_df.unionByName(
                changes.rows.select(unchanged_df.columns)
            ).hint("rebalance", self.partition)
            self.lake.rewrite(
                self.layer, self.name, merged_df, self.partition, affected_partitions
            )
        changes.release()

    def _stored(self) -> DataFrame:
        schema = StructType([*self.schema, StructField(self.partition, StringType())])
        return self.lake.read(self.layer, self.name, schema)


@dataclass(frozen=True, eq=False)
class MergeOnReadTable(_KeyedTable):
    """A base table with a small pending-changes table in its directory, merged by key at read time.

    Best for updates scattered across keys, where any batch would touch every partition. A batch rewrites only the
    pending changes. ``read`` always applies them; tools reading the files directly see the table as of the last
    ``compact``. Overwriting the base table also discards its pending changes.
    """

    compact_at: float = COMPACTION_THRESHOLD

    def create(self, df: DataFrame) -> None:
        """Overwrite the table with unversioned rows, which must be unique by key."""
        self.lake.write(self.layer, self.name, self._as_unchanged(df))

    def read(self) -> DataFrame:
        return self._overlaid(lambda df: df)

    def read_for(self, batch_df: DataFrame, join_key: str) -> DataFrame:
        """Read rows matching the batch on ``join_key``, filtering both tables before merging. For the writer only."""
        self.recover()
        return self._overlaid(
            lambda df: filter_by_batch_keys(
                df,
                batch_df,
                join_key,
                spread_by=() if join_key == self.key else self.key,
            )
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the latest row per key unless a newer version is stored. Incoming rows win version ties."""
        self.recover()
        candidate_dfs = [
            updates.select(self.schema.names).withColumn("_is_new", F.lit(True))
        ]
        if self._has_changes():
            candidate_dfs.append(self._stored(self._changes))
        # In the base table, only previously compacted updates can be newer than an incoming row.
        compacted_df = self._stored(self.name).filter(F.col("update_id").isNotNull())
        if not compacted_df.isEmpty():
            candidate_dfs.append(filter_by_batch_keys(compacted_df, updates, self.key))
        latest_df = latest_per_key(
            union_all(candidate_dfs), self.key, [*VERSION_COLUMNS, "_is_new"]
        )
        self.lake.rewrite(self.layer, self._changes, latest_df.drop("_is_new"))
        if self._size(self._changes) > self.compact_at * (
            self._size(self.name) - self._size(self._changes)
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the pending changes into the base table."""
        self.recover()
        if self._has_changes():
            self.lake.rewrite(self.layer, self.name, self.read())

    def recover(self) -> None:
        """Complete any interrupted rewrite of the base or pending-changes table."""
        for table in (self.name, self._changes):
            self.lake.recover(self.layer, table)

    @property
    def _changes(self) -> str:
        return pending_changes_table(self.name)

    def _has_changes(self) -> bool:
        return self.lake.has(self.layer, self._changes)

    def _overlaid(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        for table in (self.name, self._changes):
            self.lake.require_whole(self.layer, table)
        base_df = filter_fn(self._stored(self.name))
        if not self._has_changes():
            return base_df
        changes = self._stored(self._changes)
        return base_df.join(changes, self.key, "anti").unionByName(filter_fn(changes))

    def _stored(self, table: str) -> DataFrame:
        return self.lake.read(self.layer, table, self.schema).select(self.schema.names)

    def _size(self, table: str) -> int:
        return files.size(self.lake.spark, self.lake.path(self.layer, table))
