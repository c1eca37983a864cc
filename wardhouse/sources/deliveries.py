"""Landing zone and line-level archive for daily CSV deliveries.

Files land under ``<landing>/dataset=<name>/delivery_date=<yyyy-MM-dd>/``. The archive is the ``csv_lines`` table;
restoring it to a landing zone lets past deliveries be replayed through the same code path as new ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.datasets import DATASETS, Dataset
from wardhouse.functions.text import is_blank
from wardhouse.sources import files
from wardhouse.sources.extracts import read_table
from wardhouse.sources.scratch import create_temp_folder

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = "delivery_date date, dataset string, file_name string, line_no bigint, line_text string"
LINES_PER_CHUNK = 500_000
# Directory names are limited to 255 bytes, so long hex-encoded file names are split across nested directories.
_DIGITS_PER_FOLDER = 200


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines", ARCHIVE_SCHEMA)


def list_delivery_dates(lines_df: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(
        row.delivery_date
        for row in lines_df.select("delivery_date").distinct().collect()
    )


def filter_known_datasets(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(
        F.col("dataset").isin([dataset.name for dataset in DATASETS])
    )


def is_header() -> Column:
    return F.col("line_no") == 1


def is_record() -> Column:
    return ~is_header() & ~is_blank("line_text")


def per_dataset(value_fn: Callable[[Dataset], object]) -> Column:
    """Map each line's ``dataset`` to the literal that ``value_fn`` returns for it."""
    entries = [
        F.lit(entry)
        for dataset in DATASETS
        for entry in (dataset.name, value_fn(dataset))
    ]
    return F.create_map(*entries)[F.col("dataset")]


def expected_header() -> Column:
    return per_dataset(lambda dataset: ",".join(dataset.columns))


def parse_delivery_date(path: Column) -> Column:
    """Extract the delivery date from a landing zone file path."""
    return _parse_partition_value(path, "delivery_date").try_cast("date")


def parse_delivered_file_name(path: Column) -> Column:
    """Extract the original base name from the path of a delivered file or a restored chunk."""
    base_name = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    encoded_name = F.substring_index(
        F.substring_index(path, "/name_0=x", -1), "/piece=", 1
    )
    restored_name = F.unhex(F.regexp_replace(encoded_name, "/[^x]*x", "")).cast(
        "string"
    )
    return F.when(path.contains("/name_0=x"), restored_name).otherwise(base_name)


def _parse_partition_value(path: Column, column: str) -> Column:
    return F.substring_index(F.substring_index(path, f"/{column}=", -1), "/", 1)


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming CSV files, partitioned by dataset and delivery date."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> LandingZone:
        return cls(spark, create_temp_folder(spark, "landing"))

    def folder(self, dataset: Dataset, delivery_date: date | None = None) -> str:
        """Return a dataset's directory, optionally for a single delivery date.

        The directory is created if missing, so reading an absent delivery returns an empty DataFrame.
        """
        files.make_folder(self.spark, self._location(dataset, delivery_date))
        return self._location(dataset, delivery_date)

    def has(self, delivery_date: date) -> bool:
        return any(
            files.exists(self.spark, self._location(dataset, delivery_date))
            for dataset in DATASETS
        )

    def _location(self, dataset: Dataset, delivery_date: date | None) -> str:
        return files.join(
            self.root,
            f"dataset={dataset.name}",
            *([f"delivery_date={delivery_date}"] if delivery_date else []),
        )

    def restore(
        self, lines_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> LandingZone:
        """Append archived lines to the landing zone as CSV files and log the record count per dataset.

        Each file becomes a directory of chunks, each with its own header, so no single task writes an entire large
        file. The original file name is hex-encoded in the directory path to make it valid on every file system.
        """
        max_hex_length = (
            lines_df.agg(F.max(2 * F.octet_length("file_name"))).first()[0] or 1
        )
        name_columns = {
            f"name_{start}": F.concat(
                F.lit("x"),
                F.substring(F.hex("file_name"), start + 1, _DIGITS_PER_FOLDER),
            )
            for start in range(0, max_hex_length, _DIGITS_PER_FOLDER)
        }
        partition_columns = ["dataset", "delivery_date", *name_columns, "piece"]
        observation = Observation()
        count_exprs = [
            F.count_if(~is_header() & (F.col("dataset") == dataset.name)).alias(
                dataset.name
            )
            for dataset in DATASETS
        ]
        chunk_window = Window.partitionBy(*partition_columns).orderBy(
            ~is_header(), "line_no"
        )
        needs_header = (F.row_number().over(chunk_window) == 1) & ~is_header()
        # Spark skips tab-only records as blank. Appending an empty field preserves them without changing any value.
        line = F.col("line_text")
        line = F.when(
            (F.ascii(line) <= 32) & line.rlike(r"\A[\x00- ]+\z"),
            F.concat(line, F.lit(",")),
        ).otherwise(line)
        (
            filter_known_datasets(lines_df)
            .filter(~is_blank("line_text"))
            .withColumns(
                {**name_columns, "piece": F.floor(F.col("line_no") / lines_per_piece)}
            )
            .withColumn(
                "text", F.concat_ws("\n", F.when(needs_header, expected_header()), line)
            )
            .select(*partition_columns, "line_no", "text")
            .observe(observation, *count_exprs)
            .drop("line_no")
            .write.partitionBy(*partition_columns)
            .mode("append")
            .text(self.root)
        )
        log.info(
            "read %s",
            ", ".join(
                f"{count} {dataset}" for dataset, count in observation.get.items()
            ),
        )
        return self
