"""Export raw tables as CSV for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import ENCOUNTERS, Tables
from wardhouse.sources import files
from wardhouse.sources.csv_files import read_export, write_export
from wardhouse.sources.extracts import read_extracts
from wardhouse.sources.scratch import new_scratch_path


def export_tables(
    spark: SparkSession, tables: Tables, output: str, mode: str = "error"
) -> dict[str, str]:
    """Write each table to ``<output>/<name>`` and return the paths. By default, fail if a path already exists."""
    paths = {name: files.join(output, name) for name in tables}
    map_concurrently(
        spark, lambda name: write_export(tables[name], paths[name], mode), tables
    )
    return paths


@job
def export_raw_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Export the three extracts as CSV files with headers, and return the encounters read back from the export."""
    paths = export_tables(
        spark,
        read_extracts(spark, data_dir),
        output or new_scratch_path(spark, "export"),
        mode,
    )
    return read_export(spark, ENCOUNTERS, paths[ENCOUNTERS.name])
