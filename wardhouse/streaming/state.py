"""Streaming state persisted between micro-batches in regular lake tables.

The batch ID alone determines which directories a batch reads and which it overwrites, and the two never overlap. A
retried batch therefore always finds its input state intact. Every batch must write, even if it is empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.operators.joins import Columns, filter_by_batch_keys
from wardhouse.sources.lake import CURRENT, Lake

_BUCKETS = 4096


@dataclass(frozen=True)
class RollingTable:
    """A state table that each batch derives from the previous version, double-buffered across two directories."""

    lake: Lake
    name: str

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        if batch_id == 0:
            return create_literal_df(self.lake.spark, [], schema)
        return self.lake.read(CURRENT, f"{self.name}_{(batch_id - 1) % 2}", schema)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self.lake.write(CURRENT, f"{self.name}_{batch_id % 2}", df)


@dataclass(frozen=True)
class KeyedHistoryStore:
    """An LSM-style store of rows from all previous batches that supports key lookups without a full scan.

    Compaction works like the carry in a binary counter: level ``n`` holds ``2**n`` batches, so read and write
    amplification grow only logarithmically with the batch count. Each level is sorted by the key's hash bucket, so
    Parquet min/max statistics can be used to skip row groups that contain no requested bucket.

    Attributes:
        spread_by: Columns that distinguish rows with the same key, for use when keys may be skewed.
    """

    lake: Lake
    name: str
    key: str
    spread_by: Columns = ()

    def about(self, keys_df: DataFrame, batch_id: int, schema: StructType) -> DataFrame:
        """Return the rows stored for the given keys by batches before ``batch_id``."""
        levels = [
            self._level(level, schema)
            for level in range(batch_id.bit_length())
            if batch_id >> level & 1
        ]
        buckets = (
            [
                str(row.bucket)
                for row in keys_df.select(self._bucket()).distinct().collect()
            ]
            if levels
            else []
        )
        if not buckets:
            return create_literal_df(self.lake.spark, [], schema)
        candidates = (
            union_all(levels).filter(f"bucket IN ({', '.join(buckets)})").drop("bucket")
        )
        return filter_by_batch_keys(
            candidates, keys_df, self.key, spread_by=self.spread_by
        )

    def add(
        self, df: DataFrame, batch_id: int, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a batch to the first free level, merging in all lower levels and applying ``compact`` to the result."""
        target_level = (~batch_id & (batch_id + 1)).bit_length() - 1
        merged = compact(
            union_all(
                [
                    df,
                    *[
                        self._level(level, df.schema).drop("bucket")
                        for level in range(target_level)
                    ],
                ]
            )
        )
        # Break ties with a hash of the full row so that a hot key is spread across multiple files.
        sorted_df = merged.select("*", self._bucket()).orderBy(
            "bucket", F.xxhash64(*df.columns)
        )
        self.lake.write(CURRENT, f"{self.name}/level_{target_level}", sorted_df)

    def _level(self, level: int, schema: StructType) -> DataFrame:
        storage_schema = StructType([*schema, StructField("bucket", LongType())])
        return self.lake.read(CURRENT, f"{self.name}/level_{level}", storage_schema)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), _BUCKETS).alias("bucket")
