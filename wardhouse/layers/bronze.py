"""Bronze layer: all delivered records, with typed columns and lineage metadata."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardhouse.catalog import job
from wardhouse.config import Environment
from wardhouse.datasets import (
    DATASETS,
    ENCOUNTERS,
    PATIENTS,
    TREATMENTS,
    Dataset,
    Tables,
)
from wardhouse.functions import utc
from wardhouse.functions.parsing import cast_to_schema
from wardhouse.sources.csv_files import SOURCE_PATH, read_csv
from wardhouse.sources.deliveries import (
    LandingZone,
    parse_delivered_file_name,
    parse_delivery_date,
    read_archive,
)
from wardhouse.sources.lake import BRONZE, Lake

# Default source system name expected by Bronze consumers. Can be overridden per run.
SOURCE_SYSTEM = "faker_healthcare"
LINEAGE_FIELDS = (
    StructField("ingestion_date", DateType()),
    StructField("ingestion_ts", TimestampType()),
    StructField("source_file", StringType()),
    StructField("source_system", StringType()),
    StructField("batch_id", StringType()),
)


@dataclass(frozen=True)
class Batch:
    """Lineage metadata for one run, fixed at the start so it is consistent across tables and task retries.

    Attributes:
        run_ts: Logical timestamp of the run.
        source_system: System that sent the files.
        label: Batch ID suffix used instead of the date, to distinguish multiple runs on the same day.
    """

    run_ts: datetime = field(default_factory=lambda: datetime.now(UTC))
    source_system: str = SOURCE_SYSTEM
    label: str | None = None

    @classmethod
    def of_day(cls, run_date: date) -> Batch:
        return cls(datetime.combine(run_date, time.min, UTC))

    @property
    def day(self) -> date:
        return self.run_ts.astimezone(UTC).date()

    @property
    def name(self) -> str:
        return self.label or self.day.isoformat()


def schema(dataset: Dataset) -> StructType:
    """Return the Bronze schema: the dataset's typed columns followed by the lineage columns."""
    return StructType([*dataset.schema, *LINEAGE_FIELDS])


def conform_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast the dataset columns present in ``df`` to their types. Invalid values become null; no rows are dropped."""
    return cast_to_schema(df, dataset.schema)


def with_lineage(
    source_df: DataFrame,
    dataset: Dataset,
    run_ts: Column,
    source_system: str = SOURCE_SYSTEM,
    label: str | None = None,
) -> DataFrame:
    """Replace the ``source_path`` column with the five lineage columns."""
    run_date = utc.date_of(run_ts)
    lineage = {
        "ingestion_date": run_date,
        "ingestion_ts": run_ts,
        "source_file": parse_delivered_file_name(F.col(SOURCE_PATH)),
        "source_system": F.lit(source_system),
        "batch_id": F.concat(
            F.lit(f"{dataset.entity}_"),
            F.lit(label) if label else run_date.cast("string"),
        ),
    }
    return source_df.withColumns(lineage).drop(SOURCE_PATH)


def ingest(spark: SparkSession, environment: Environment, batch: Batch) -> Tables:
    """Build lazily evaluated Bronze DataFrames for the three datasets from the environment's input paths."""

    def ingest_dataset(dataset: Dataset) -> DataFrame:
        typed_df = conform_to_schema(
            read_csv(spark, dataset, environment.inputs[dataset.name]), dataset
        )
        return with_lineage(
            typed_df, dataset, F.lit(batch.run_ts), batch.source_system, batch.label
        )

    return {dataset.name: ingest_dataset(dataset) for dataset in DATASETS}


def from_landing(source_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert a batch or stream of deliveries to Bronze, using the start of each delivery date as ingestion time."""
    return with_lineage(
        conform_to_schema(source_df, dataset),
        dataset,
        utc.start_of_day(parse_delivery_date(F.col(SOURCE_PATH))),
    )


def read_tables(lake: Lake, layer: str = BRONZE) -> Tables:
    """Read the three tables from Bronze, or from another layer with the same schema."""
    return {
        dataset.name: lake.read(layer, dataset.name, schema(dataset))
        for dataset in DATASETS
    }


def scan_archive(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Restore all of a dataset's archived files to a temporary landing zone and read them."""
    archive_df = read_archive(spark, data_dir).filter(F.col("dataset") == dataset.name)
    return read_csv(
        spark, dataset, LandingZone.temporary(spark).restore(archive_df).folder(dataset)
    )


def _ingest_archive(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return from_landing(scan_archive(spark, data_dir, dataset), dataset)


@job
def ingest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the patient files from all deliveries as Bronze rows."""
    return _ingest_archive(spark, data_dir, PATIENTS)


@job
def ingest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the encounter files from all deliveries as Bronze rows."""
    return _ingest_archive(spark, data_dir, ENCOUNTERS)


@job
def ingest_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the treatment files from all deliveries as Bronze rows."""
    return _ingest_archive(spark, data_dir, TREATMENTS)
