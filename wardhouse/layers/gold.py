"""Gold layer: a star schema of four dimensions and two fact tables, plus the KPIs derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import Tables
from wardhouse.functions import utc
from wardhouse.functions.clinical import is_billable
from wardhouse.layers import kpis
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.frames import create_literal_df
from wardhouse.sources.lake import GOLD, Lake

# Columns of the published tables, in order. The patient dimension excludes contact details.
DIM_PATIENT_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "gender",
    "date_of_birth",
    "insurance_type",
    "registration_date",
)
FACT_ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "doctor_id",
    "hospital_unit",
    "encounter_type",
    "diagnosis",
    "encounter_timestamp",
    "status",
)
ENCOUNTER_LOOKUP_COLUMNS = ("patient_id", "hospital_unit", "diagnosis")
FACT_TREATMENT_COLUMNS = (
    "treatment_id",
    "encounter_id",
    *ENCOUNTER_LOOKUP_COLUMNS,
    "procedure_name",
    "procedure_date",
    "cost",
    "status",
)


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Deduplicate a single-column DataFrame of dates or timestamps and add the UTC year, month and day."""
    distinct_dates = dates.toDF("date").distinct()
    day = (
        F.col("date")
        if distinct_dates.dtypes == [("date", "date")]
        else utc.date_of("date")
    )
    return distinct_dates.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    )


def build_treatment_fact(treatments: DataFrame) -> DataFrame:
    """Build the treatment fact table from treatments already joined to their encounters."""
    return treatments.select(
        *FACT_TREATMENT_COLUMNS, is_billable().alias("is_billable")
    )


STAR_SCHEMA = {
    "dim_patient": lambda records: records.patients(*DIM_PATIENT_COLUMNS),
    "dim_doctor": lambda records: records.encounters("doctor_id").distinct(),
    "dim_hospital_unit": lambda records: records.encounters("hospital_unit").distinct(),
    "dim_date": lambda records: build_date_dimension(
        records.encounters("encounter_timestamp")
    ),
    "fact_encounters": lambda records: records.encounters(*FACT_ENCOUNTER_COLUMNS),
    "fact_treatments": lambda records: build_treatment_fact(
        records.treatments(encounter=ENCOUNTER_LOOKUP_COLUMNS)
    ),
}
# Maps each dataset to the Gold table at the same grain (one row per record).
TABLE_BY_DATASET = {
    "patients": "dim_patient",
    "encounters": "fact_encounters",
    "treatments": "fact_treatments",
}


def publish(lake: Lake, silver_tables: Tables) -> Tables:
    """Write the star schema from Silver, then the KPIs from the written fact tables. Return all ten tables."""
    records = CleanedRecords.of(silver_tables, is_clean=True)
    tables = lake.write_all(
        GOLD, {table: build(records) for table, build in STAR_SCHEMA.items()}
    )
    return {
        **tables,
        **lake.write_all(
            GOLD, kpis.from_facts(tables["fact_encounters"], tables["fact_treatments"])
        ),
    }


def refresh_derived_tables(
    lake: Lake, encounters: DataFrame, treatments: DataFrame
) -> None:
    """Rebuild and overwrite the derived dimensions and KPIs after the fact tables have changed."""
    records = CleanedRecords.of({"encounters": encounters}, is_clean=True)
    dimensions = {
        table: STAR_SCHEMA[table](records)
        for table in ("dim_doctor", "dim_hospital_unit", "dim_date")
    }
    lake.write_all(GOLD, {**dimensions, **kpis.from_facts(encounters, treatments)})


def read_table(lake: Lake, table: str) -> DataFrame:
    """Read a dimension or fact table in the lake's storage format."""
    empty_records = CleanedRecords(
        lambda dataset: create_literal_df(lake.spark, [], dataset.schema), is_clean=True
    )
    return lake.read(GOLD, table, STAR_SCHEMA[table](empty_records).schema)


def get_tables_by_dataset(gold_tables: Tables) -> Tables:
    """Return the Gold tables that have one row per source record, keyed by dataset name."""
    return {dataset: gold_tables[table] for dataset, table in TABLE_BY_DATASET.items()}


def _write_table(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    return Lake.at(spark, output).write(
        GOLD, table, STAR_SCHEMA[table](CleanedRecords.open(spark, data_dir))
    )


@job
def dim_patient(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the patient dimension: all patients, with or without encounters, excluding email and phone."""
    return _write_table(spark, data_dir, output, "dim_patient")


@job
def dim_doctor(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the distinct doctors referenced by encounters. Null is included so that every fact row has a member."""
    return _write_table(spark, data_dir, output, "dim_doctor")


@job
def dim_hospital_unit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the distinct hospital units referenced by encounters, including null."""
    return _write_table(spark, data_dir, output, "dim_hospital_unit")


@job
def dim_date(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a date dimension with one row per encounter timestamp, for equi-joins to the encounter fact table."""
    return _write_table(spark, data_dir, output, "dim_date")


@job
def dim_date_by_day(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a date dimension shared by both fact tables, with one row per day that has an encounter or procedure."""
    records = CleanedRecords.open(spark, data_dir)
    encounters = records.encounters("encounter_timestamp").select(
        utc.date_of("encounter_timestamp")
    )
    procedures = records.treatments("procedure_date")
    return Lake.at(spark, output).write(
        GOLD, "dim_date_by_day", build_date_dimension(encounters.union(procedures))
    )


@job
def fact_encounters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the encounter fact table: one row per encounter whose patient is in the patient dimension."""
    return _write_table(spark, data_dir, output, "fact_encounters")


@job
def fact_treatments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the treatment fact table: one row per treatment, with its encounter's patient, unit and diagnosis."""
    return _write_table(spark, data_dir, output, "fact_treatments")
