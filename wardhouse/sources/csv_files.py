"""Readers and writers for CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardhouse.datasets import Dataset
from wardhouse.functions.parsing import cast_to_schema
from wardhouse.sources import files

SOURCE_PATH = "source_path"

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
# Options that preserve whitespace, quotes and line breaks in a write/read round trip.
LOSSLESS_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so keep exported files small.
EXPORT_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession, dataset: Dataset, path: str, **options: str
) -> DataFrame:
    """Read a CSV file, or a directory recursively, into the dataset's raw columns plus ``source_path``.

    Records are never rejected here; validation happens downstream. The header is skipped, fields are mapped by
    position, extra fields are ignored, and empty, missing or unparsable fields become null. ``options`` are passed to
    Spark's reader. For example, ``enforceSchema="false"`` fails on files whose header does not match the schema.
    """
    return _scan(spark.read.options(**options), dataset, path)


def read_csv_stream(
    spark: SparkSession, dataset: Dataset, path: str, **options: str
) -> DataFrame:
    """Stream CSV files as they arrive under a directory, parsing them as ``read_csv`` does."""
    return _scan(
        spark.readStream.options(**files.UNLIMITED_FILE_AGE_OPTIONS, **options),
        dataset,
        path,
    )


def _scan(
    reader: DataFrameReader | DataStreamReader, dataset: Dataset, path: str
) -> DataFrame:
    text_df = (
        reader.schema(dataset.text_schema)
        .options(header=True, recursiveFileLookup=True, **QUOTE_OPTIONS)
        .csv(path)
    )
    return cast_to_schema(
        text_df.withColumn(SOURCE_PATH, F.col("_metadata.file_path")),
        dataset.raw_schema,
    )


def write_export(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a DataFrame to a directory as CSV files with headers. Nulls and empty strings both become empty fields."""
    df.write.options(
        maxRecordsPerFile=EXPORT_ROWS_PER_FILE, emptyValue="", **LOSSLESS_OPTIONS
    ).csv(path, mode)


def read_export(spark: SparkSession, dataset: Dataset, path: str) -> DataFrame:
    """Read a raw table written by ``write_export``."""
    return read_csv(spark, dataset, path, **LOSSLESS_OPTIONS).drop(SOURCE_PATH)
