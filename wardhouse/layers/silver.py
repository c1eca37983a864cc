"""Silver layer: deduplicated records with defaults filled, valid foreign keys, and a billable flag on treatments."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import (
    CHILD_DATASETS,
    DATASETS,
    ENCOUNTERS,
    PATIENTS,
    TREATMENTS,
    Dataset,
    Tables,
)
from wardhouse.functions.clinical import is_billable
from wardhouse.layers import bronze
from wardhouse.layers.gates import ORPHAN, QualityGate, QualityGateError
from wardhouse.layers.records import CleanedRecords, with_defaults
from wardhouse.operators.frames import create_literal_df
from wardhouse.sources.lake import SILVER, Lake

log = logging.getLogger(__name__)

ORPHAN_SAMPLE_SIZE = 20


def shape(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply the Silver schema: fill defaults, move the foreign key first, and append ``is_billable`` to treatments."""
    df = with_defaults(df, dataset)
    if dataset.parent:
        df = df.select(*dict.fromkeys([dataset.parent.key, *df.columns]))
    return df.withColumn("is_billable", is_billable()) if dataset is TREATMENTS else df


def require_parents(records: CleanedRecords, dataset: Dataset) -> None:
    """Raise ``QualityGateError`` on any orphan. The message shows only ids, to keep clinical details out of logs."""
    sample = (
        records.orphans(dataset)
        .select(dataset.key, dataset.parent.key)
        .take(ORPHAN_SAMPLE_SIZE)
    )
    if sample:
        pairs = ", ".join(
            f"{child_id} -> {parent_id}" for child_id, parent_id in sample
        )
        raise QualityGateError(
            QualityGate(dataset, ORPHAN),
            f"no such {dataset.parent.entity}, as in {pairs}",
            sample,
        )


def from_bronze(tables: Tables) -> Tables:
    """Build Silver tables from Bronze tables that passed the gates. Raise ``QualityGateError`` on any orphan.

    The gates guarantee unique keys and the check here guarantees referential integrity, so the tables themselves
    need no deduplication or joins.
    """
    records = CleanedRecords.of(tables, is_clean=True)
    map_concurrently(
        tables[PATIENTS.name].sparkSession,
        partial(require_parents, records),
        CHILD_DATASETS,
    )
    return {dataset.name: shape(tables[dataset.name], dataset) for dataset in DATASETS}


def from_records(records: CleanedRecords) -> Tables:
    """Build Silver tables from unvalidated records, dropping duplicates and orphans."""
    cleaned = {
        PATIENTS: records.patients(),
        ENCOUNTERS: records.encounters(),
        TREATMENTS: records.treatments(),
    }
    return {dataset.name: shape(df, dataset) for dataset, df in cleaned.items()}


def read_stored(lake: Lake) -> Tables:
    """Read the Silver tables built from Bronze, in the lake's storage format."""

    def read_table(dataset: Dataset) -> DataFrame:
        schema = shape(
            create_literal_df(lake.spark, [], bronze.schema(dataset)), dataset
        ).schema
        return lake.read(SILVER, dataset.name, schema)

    return {dataset.name: read_table(dataset) for dataset in DATASETS}


def store(lake: Lake, table: str, df: DataFrame) -> DataFrame:
    """Write a Silver table and return its contents. Skip the write and return ``df`` if it reads from that table."""
    return df if lake.feeds(SILVER, table, df) else lake.write(SILVER, table, df)


def write_child_table(
    lake: Lake, records: CleanedRecords, dataset: Dataset, *, enforce: bool = False
) -> DataFrame:
    """Overwrite a Silver table with the records that have a valid parent, and log the number of orphans dropped.

    With ``enforce``, any orphan raises ``QualityGateError`` before anything is written.
    """
    if enforce:
        require_parents(records, dataset)
    if records.is_clean:
        return store(lake, dataset.name, shape(records.unique(dataset), dataset))
    observation = Observation()
    flagged_df = records.flag_parents(dataset, "has_parent")
    valid_df = flagged_df.observe(
        observation, F.count_if(~F.col("has_parent")).alias("orphans")
    ).filter("has_parent")
    written_df = lake.write(
        SILVER, dataset.name, shape(valid_df.drop("has_parent"), dataset)
    )
    if orphan_count := observation.get["orphans"]:
        log.warning(
            "left out %d %s without a known %s",
            orphan_count,
            dataset.name,
            dataset.parent.entity,
        )
    return written_df


@job
def silver_patients(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per patient, with dates parsed and a missing gender or insurance defaulted to UNKNOWN."""
    return store(
        Lake.at(spark, output),
        PATIENTS.name,
        CleanedRecords.open(spark, data_dir).patients(),
    )


@job
def silver_encounters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Write one row per encounter of a known patient, with its timestamp parsed."""
    return write_child_table(
        Lake.at(spark, output),
        CleanedRecords.open(spark, data_dir),
        ENCOUNTERS,
        enforce=enforce,
    )


@job
def silver_treatments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Write one row per treatment of a valid encounter, with a billable flag."""
    return write_child_table(
        Lake.at(spark, output),
        CleanedRecords.open(spark, data_dir),
        TREATMENTS,
        enforce=enforce,
    )


@job
def orphan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters excluded from Silver because their patient is missing."""
    return CleanedRecords.open(spark, data_dir).orphans(ENCOUNTERS)


@job
def orphan_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatments excluded from Silver because their encounter is missing or is itself an orphan."""
    return CleanedRecords.open(spark, data_dir).orphans(TREATMENTS)
