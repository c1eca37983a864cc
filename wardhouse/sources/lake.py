"""Data lake tables, laid out as ``<root>/<layer>/<table>``."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import Tables
from wardhouse.functions import utc
from wardhouse.operators.frames import create_literal_df
from wardhouse.sources import csv_files, files
from wardhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Stored alongside the medallion layers: rejected rows, the current state from update feeds, and trained models.
QUARANTINE = "quarantine"
CURRENT = "current"
MODELS = "models"
# Staging area for data that will overwrite the table it was derived from.
STAGING_DIR = "_staging"
# Per-layer commit marker. It is empty while a run is overwriting the layer's tables.
COMMIT_MARKER_FILE = "_receipt.json"

MONTH_COLUMN = "month"
# Tables that support monthly partitioning, mapped to the date expression that determines each row's partition.
_PARTITION_DATE_EXPRS = {
    (SILVER, "encounters"): lambda: utc.date_of("encounter_timestamp"),
    (SILVER, "treatments"): lambda: F.col("procedure_date"),
    (GOLD, "fact_encounters"): lambda: utc.date_of("encounter_timestamp"),
    (GOLD, "fact_treatments"): lambda: F.col("procedure_date"),
}

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}
# CSV needs an explicit null marker: a null in a single-column table would otherwise be a blank line, which readers skip.
_FORMAT_OPTIONS = {
    "csv": {**csv_files.LOSSLESS_OPTIONS, **_TIMESTAMP_OPTIONS, "nullValue": r"\N"},
    "json": _TIMESTAMP_OPTIONS,
}
# Used unless the session configures a codec. Snappy does not compress hashes and barely compresses IDs.
_PARQUET_CODEC = "zstd"


def pending_changes_table(table: str) -> str:
    """Return the relative path of a table's unmerged changes.

    The path is hidden inside the table's directory, so it is deleted along with the table.
    """
    return files.join(table, "_changes", "rows")


class IncompleteWriteError(RuntimeError):
    """Raised when a table overwrite was interrupted. The job must be rerun before the table can be read."""


@dataclass(frozen=True)
class Lake:
    """A data lake root, with the file format and save mode used for all of its tables.

    With ``by_month``, the Silver and Gold encounter and treatment tables are partitioned as ``month=<first day>`` to
    enable partition pruning.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    mode: str = "overwrite"
    by_month: bool = False

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, **settings: str | bool) -> Lake:
        """Return the lake at ``root``, defaulting to a new path in the shared checkpoint directory."""
        return cls(spark, root or new_scratch_path(spark, "lake"), **settings)

    def path(self, layer: str, table: str) -> str:
        return files.join(self.root, layer, table)

    def has(self, layer: str, table: str) -> bool:
        return files.exists(self.spark, self.path(layer, table))

    def feeds(self, layer: str, table: str, df: DataFrame) -> bool:
        """Return whether the DataFrame reads from the given table."""
        return self.has(layer, table) and files.is_input(df, self.path(layer, table))

    def require_whole(self, layer: str, table: str) -> None:
        """Raise ``IncompleteWriteError`` if an overwrite of the layer or a rewrite of the table was interrupted."""
        is_marker_empty = self.has(layer, COMMIT_MARKER_FILE) and not files.read_text(
            self.spark, self.path(layer, COMMIT_MARKER_FILE)
        )
        if is_marker_empty or self._unfinished(layer, table):
            raise IncompleteWriteError(
                f"{self.path(layer, table)} is half written; run the job that stopped again"
            )

    def read(
        self, layer: str, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. Formats that do not preserve types, such as CSV, require ``schema``."""
        return self.spark.read.load(
            self.path(layer, table), self.file_format, schema, **self._options
        )

    def write(
        self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads it back, so downstream steps avoid recomputation.

        An overwrite deletes the existing files first, so it rejects a DataFrame that reads from the target table.
        Use ``rewrite`` in that case.
        """
        if self.mode == "overwrite" and self.feeds(layer, table, df):
            raise ValueError(
                f"overwriting {self.path(layer, table)} would delete the rows that are to be written"
            )
        output_df = df
        if self.by_month and (layer, table) in _PARTITION_DATE_EXPRS:
            output_df = df.withColumn(
                MONTH_COLUMN, F.trunc(_PARTITION_DATE_EXPRS[layer, table](), "month")
            ).hint("rebalance", MONTH_COLUMN)
            partition_by = [MONTH_COLUMN]
        writer = output_df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(
            self.path(layer, table), self.file_format, self.mode, **self._options
        )
        for overwritten_table in (
            (table, pending_changes_table(table)) if self.mode == "overwrite" else ()
        ):
            if self._unfinished(layer, overwritten_table):
                self._note(layer, overwritten_table, None)
        log.info("stored %s", self.path(layer, table))
        return self.read(layer, table, df.schema).select(df.columns)

    def write_all(
        self, layer: str, tables: Tables, partition_by: Sequence[str] = ()
    ) -> Tables:
        """Write tables concurrently and return DataFrames that read them back, keyed by table name."""
        written_dfs = map_concurrently(
            self.spark,
            lambda table: self.write(layer, table, tables[table], partition_by),
            tables,
        )
        return dict(zip(tables, written_dfs))

    def rewrite(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition: str | None = None,
        values: Collection[str] = (),
    ) -> None:
        """Overwrite a table, or the given ``values`` of ``partition``, with a DataFrame that may read from it.

        The data is fully staged and a manifest is written before anything is overwritten. A failure before the
        manifest is written leaves the table unchanged. After that, ``recover`` completes the rewrite, so no data is lost.
        """
        staging_id = uuid4().hex
        partition_columns = [partition] if partition else []
        self.write(STAGING_DIR, staging_id, df, partition_columns)
        manifest = {
            "staged": staging_id,
            "schema": df.schema.jsonValue(),
            "partition": partition,
            "values": sorted(values),
        }
        self._note(layer, table, manifest)
        self._install(layer, table, **manifest)
        files.remove(self.spark, self.path(STAGING_DIR, staging_id))

    def recover(self, layer: str, table: str) -> None:
        """Complete an interrupted ``rewrite`` of the table, if there is one."""
        if manifest := self._unfinished(layer, table):
            self._install(layer, table, **manifest)
            empty_df = create_literal_df(
                self.spark, [], StructType.fromJson(manifest["schema"])
            )
            replace(self, mode="overwrite").write(
                STAGING_DIR, manifest["staged"], empty_df
            )

    def _install(
        self,
        layer: str,
        table: str,
        staged: str,
        schema: dict,
        partition: str | None,
        values: Sequence[str],
    ) -> None:
        lake = replace(self, mode="overwrite")
        staged_schema = StructType.fromJson(schema)
        staged_df = self.read(STAGING_DIR, staged, staged_schema)
        if partition is None:
            lake.write(layer, table, staged_df)
        else:
            writer = staged_df.write.partitionBy(partition).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.save(
                self.path(layer, table), self.file_format, "overwrite", **self._options
            )
            # Dynamic partition overwrite skips partitions that receive no rows, so clear emptied partitions explicitly.
            for partition_dir in [f"{partition}={value}" for value in values]:
                if not self.has(STAGING_DIR, files.join(staged, partition_dir)):
                    lake.write(
                        layer,
                        files.join(table, partition_dir),
                        create_literal_df(self.spark, [], staged_schema).drop(
                            partition
                        ),
                    )
        self._note(layer, table, None)

    def _note(self, layer: str, table: str, manifest: dict | None) -> None:
        files.write_text(
            self.spark,
            self.path(STAGING_DIR, f"{layer}/{table}.json"),
            json.dumps(manifest),
        )

    def _unfinished(self, layer: str, table: str) -> dict | None:
        """Return the manifest of a pending rewrite, if any.

        A partially written manifest is ignored, since it means the overwrite has either not started or already finished.
        """
        if not self.has(STAGING_DIR, f"{layer}/{table}.json"):
            return None
        try:
            return json.loads(
                files.read_text(
                    self.spark, self.path(STAGING_DIR, f"{layer}/{table}.json")
                )
            )
        except json.JSONDecodeError:
            return None

    @property
    def _options(self) -> dict[str, str]:
        if self.file_format == "parquet":
            return {
                "compression": self.spark.conf.get(
                    "spark.sql.parquet.compression.codec", _PARQUET_CODEC
                )
            }
        return _FORMAT_OPTIONS.get(self.file_format, {})
