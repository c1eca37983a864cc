"""Individual batch steps exposed as standalone jobs, for inspecting each step's effect on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from wardhouse.functions.clinical import is_billable
from wardhouse.layers import bronze, gates, gold, silver
from wardhouse.layers.records import CleanedRecords, with_defaults
from wardhouse.operators.dedup import min_row_per_key
from wardhouse.operators.frames import count_table_rows, union_all
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.plans.receipts import CommitMarker, read_commit_marker, replacing
from wardhouse.sources.csv_files import SOURCE_PATH, read_csv
from wardhouse.sources.deliveries import (
    LandingZone,
    parse_delivered_file_name,
    read_archive,
)
from wardhouse.sources.extracts import read_extract
from wardhouse.sources.lake import BRONZE, GOLD, SILVER, Lake


def _restore_inputs(spark: SparkSession, data_dir: str) -> dict[str, str]:
    landing_zone = LandingZone.temporary(spark).restore(read_archive(spark, data_dir))
    return {dataset.name: landing_zone.folder(dataset) for dataset in DATASETS}


def _read_delivered_tables(spark: SparkSession, data_dir: str) -> Tables:
    input_paths = _restore_inputs(spark, data_dir)
    return {
        dataset.name: bronze.from_landing(
            read_csv(spark, dataset, input_paths[dataset.name]), dataset
        )
        for dataset in DATASETS
    }


def _read_typed_extract(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return bronze.conform_to_schema(read_extract(spark, data_dir, dataset), dataset)


def _find_rule_violations(
    spark: SparkSession, data_dir: str, dataset: Dataset, rule: str
) -> DataFrame:
    return gates.get_violating_rows(
        read_extract(spark, data_dir, dataset), gates.QualityGate(dataset, rule)
    )


def _drop_orphans(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    df = _read_typed_extract(spark, data_dir, dataset)
    parent_key = dataset.parent.key
    parent_ids = (
        read_extract(spark, data_dir, dataset.parent).select(parent_key).distinct()
    )
    return lookup_join(
        df, parent_ids, parent_key, "semi", hot=HotKeys.of(df, parent_key, dataset.key)
    )


def _write_silver(lake: Lake, records: CleanedRecords) -> Tables:
    tables = silver.from_records(records)
    if lake.feeds(SILVER, PATIENTS.name, tables[PATIENTS.name]):
        return tables
    with replacing(lake, SILVER, CommitMarker.for_new_load(bronze.Batch())):
        return lake.write_all(SILVER, tables)


@job
def scan_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw patient records from the delivered CSV files, leaving dates as strings."""
    return bronze.scan_archive(spark, data_dir, PATIENTS).drop(SOURCE_PATH)


@job
def scan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw encounter records from the delivered CSV files, leaving the timestamp as a string."""
    return bronze.scan_archive(spark, data_dir, ENCOUNTERS).drop(SOURCE_PATH)


@job
def scan_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw treatment records from the delivered CSV files."""
    return bronze.scan_archive(spark, data_dir, TREATMENTS).drop(SOURCE_PATH)


@job
def scan_location(
    spark: SparkSession, data_dir: str, *, config: str | None = None, env: str = "local"
) -> DataFrame:
    """Count records per file name in the input paths of ``env`` if ``config`` is given, otherwise in the archive."""
    input_paths = (
        Environment.load(spark, config, env).inputs
        if config
        else _restore_inputs(spark, data_dir)
    )
    file_name = parse_delivered_file_name(F.col(SOURCE_PATH)).alias("file_name")
    records = union_all(
        read_csv(spark, dataset, input_paths[dataset.name]).select(
            F.lit(dataset.name).alias("dataset"), file_name
        )
        for dataset in DATASETS
    )
    return records.groupBy("dataset", "file_name").agg(F.count("*").alias("records"))


@job
def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of every delivered record, for tracing an id back to its source files and batches."""
    delivered_tables = _read_delivered_tables(spark, data_dir)
    return union_all(
        delivered_tables[dataset.name].select(
            F.lit(dataset.name).alias("dataset"),
            F.col(dataset.key).cast("string").alias("record_id"),
            *[field.name for field in bronze.LINEAGE_FIELDS],
        )
        for dataset in DATASETS
    )


@job
def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered records per dataset."""
    return count_table_rows(_read_delivered_tables(spark, data_dir), "dataset")


@job
def conform_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the patient extract with birth and registration dates parsed."""
    return _read_typed_extract(spark, data_dir, PATIENTS)


@job
def conform_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the encounter extract with the timestamp parsed."""
    return _read_typed_extract(spark, data_dir, ENCOUNTERS)


@job
def conform_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the treatment extract cast to the Bronze column types."""
    return _read_typed_extract(spark, data_dir, TREATMENTS)


@job
def check_patient_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient rows with a null id."""
    return _find_rule_violations(spark, data_dir, PATIENTS, gates.NULL_KEY)


@job
def check_encounter_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter rows with a null id."""
    return _find_rule_violations(spark, data_dir, ENCOUNTERS, gates.NULL_KEY)


@job
def check_treatment_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment rows with a null id."""
    return _find_rule_violations(spark, data_dir, TREATMENTS, gates.NULL_KEY)


@job
def check_patient_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient rows with a duplicate id."""
    return _find_rule_violations(spark, data_dir, PATIENTS, gates.DUPLICATE_KEY)


@job
def check_encounter_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter rows with a duplicate id."""
    return _find_rule_violations(spark, data_dir, ENCOUNTERS, gates.DUPLICATE_KEY)


@job
def check_treatment_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment rows with a duplicate id."""
    return _find_rule_violations(spark, data_dir, TREATMENTS, gates.DUPLICATE_KEY)


@job
def check_encounter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter rows with an invalid status."""
    return _find_rule_violations(spark, data_dir, ENCOUNTERS, gates.INVALID_STATUS)


@job
def check_treatment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment rows with an invalid status."""
    return _find_rule_violations(spark, data_dir, TREATMENTS, gates.INVALID_STATUS)


@job
def check_cost_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment rows whose cost is zero or negative."""
    return _find_rule_violations(spark, data_dir, TREATMENTS, gates.NONPOSITIVE_COST)


@job
def dedup_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate patients by id, without filling in defaults."""
    return min_row_per_key(_read_typed_extract(spark, data_dir, PATIENTS), PATIENTS.key)


@job
def dedup_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate encounters by id, without checking the patient foreign key."""
    return min_row_per_key(
        _read_typed_extract(spark, data_dir, ENCOUNTERS), ENCOUNTERS.key
    )


@job
def dedup_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate treatments by id, without checking the encounter foreign key."""
    return min_row_per_key(
        _read_typed_extract(spark, data_dir, TREATMENTS), TREATMENTS.key
    )


@job
def fill_patient_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patient rows, defaulting a missing gender or insurance type to UNKNOWN."""
    return with_defaults(_read_typed_extract(spark, data_dir, PATIENTS), PATIENTS)


@job
def flag_billable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all treatment rows with an ``is_billable`` flag."""
    return _read_typed_extract(spark, data_dir, TREATMENTS).withColumn(
        "is_billable", is_billable()
    )


@job
def encounters_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter rows whose patient exists in the extract, including duplicates."""
    return _drop_orphans(spark, data_dir, ENCOUNTERS)


@job
def treatments_with_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment rows whose encounter exists in the extract, including duplicates."""
    return _drop_orphans(spark, data_dir, TREATMENTS)


@job
def write_bronze(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **settings: str
) -> DataFrame:
    """Write all deliveries to Bronze in one pass, partitioned by ingestion date, and return the row counts.

    No quality gates run. Here and for the other layers, ``settings`` are the lake's ``file_format`` and ``mode``.
    """
    lake = Lake.at(spark, output, **settings)
    return count_table_rows(
        lake.write_all(
            BRONZE,
            _read_delivered_tables(spark, data_dir),
            partition_by=["ingestion_date"],
        )
    )


@job
def write_silver(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **settings: str
) -> DataFrame:
    """Write the three Silver tables from the extracts and return their row counts."""
    return count_table_rows(
        _write_silver(
            Lake.at(spark, output, **settings), CleanedRecords.open(spark, data_dir)
        )
    )


@job
def write_gold(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **settings: str
) -> DataFrame:
    """Write all ten Gold tables from Silver and return their row counts. For raw extracts, Silver is written first."""
    lake = Lake.at(spark, output, **settings)
    records = CleanedRecords.open(spark, data_dir)
    silver_tables = (
        silver.from_records(records)
        if records.is_clean
        else _write_silver(lake, records)
    )
    commit_marker = read_commit_marker(
        Lake(spark, data_dir) if records.is_clean else lake, SILVER
    )
    with replacing(
        lake, GOLD, commit_marker or CommitMarker.for_new_load(bronze.Batch())
    ):
        return count_table_rows(gold.publish(lake, silver_tables))
