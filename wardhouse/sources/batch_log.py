"""Append-only tables with idempotent batch writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.operators.frames import create_literal_df
from wardhouse.sources import files
from wardhouse.sources.lake import Lake


@dataclass(frozen=True)
class BatchLog:
    """A table with one ``batch=<id>`` partition per batch. A retried batch overwrites its own partition."""

    lake: Lake
    layer: str
    name: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame that reads it back."""
        return self.lake.write(
            self.layer, files.join(self.name, f"batch={batch_id}"), df
        )

    def read(self) -> DataFrame:
        """Read all batches. At least one batch must exist."""
        return self.lake.read(self.layer, self.name).drop("batch")

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns of earlier batches, ignoring output from failed attempts at this batch."""
        stored_batches = files.list_partition_values(
            self.lake.spark, self.lake.path(self.layer, self.name), "batch"
        )
        if earlier_batches := [
            batch for batch in stored_batches if int(batch) < batch_id
        ]:
            return self.lake.read(
                self.layer,
                files.join(self.name, f"batch={{{','.join(earlier_batches)}}}"),
                schema,
            )
        return create_literal_df(self.lake.spark, [], schema)

    def unseen(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate messages and drop those whose ``update_id`` was written by an earlier batch.

        A batch usually covers a narrow ID range, so Parquet statistics let the scan skip files outside that range.
        """
        min_id, max_id = messages_df.agg(F.min("update_id"), F.max("update_id")).first()
        seen_df = self.before(batch_id, messages_df.select("update_id").schema)
        return messages_df.distinct().join(
            seen_df.filter(F.col("update_id").between(min_id, max_id)),
            "update_id",
            "anti",
        )
