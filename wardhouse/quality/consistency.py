"""Consistency checks for conflicting duplicates and out-of-order dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import DATASETS, Dataset
from wardhouse.functions import utc
from wardhouse.layers.gates import DUPLICATE_KEY, QualityGate, get_violating_rows
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.frames import union_all
from wardhouse.sources.extracts import read_extract


def find_key_conflicts(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each duplicate id with its row count, distinct row count and conflicting columns."""
    variant_counts = (
        get_violating_rows(df, QualityGate(dataset, DUPLICATE_KEY))
        .groupBy(dataset.columns)
        .count()
    )

    def has_conflict(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    differing_columns = F.concat_ws(
        ",", *[F.when(has_conflict(column), column) for column in dataset.columns[1:]]
    )
    group_keys = [
        F.lit(dataset.name).alias("table_name"),
        F.col(dataset.key).cast("string").alias("record_id"),
    ]
    return variant_counts.groupBy(group_keys).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        differing_columns.alias("differing_columns"),
    )


def _find_date_order_violations(
    df: DataFrame, key: str, **rules: tuple[Column | str, Column | str]
) -> DataFrame:
    """Return one row per record and violated rule. Each rule is an (actual date, earliest allowed date) pair."""
    days_early = [
        F.datediff(earliest, actual).alias(rule)
        for rule, (actual, earliest) in rules.items()
    ]
    return (
        df.select(F.col(key).cast("string").alias("record_id"), *days_early)
        .unpivot("record_id", list(rules), "rule", "days_early")
        .filter(F.col("days_early") > 0)
        .select("rule", "record_id", "days_early")
    )


@job
def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the extracts and their conflicting columns, to explain uniqueness gate failures."""
    return union_all(
        find_key_conflicts(read_extract(spark, data_dir, dataset), dataset)
        for dataset in DATASETS
    )


@job
def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records dated before the birth, registration or encounter that must precede them.

    No quality gate checks this. Returns one row per violation, with the number of days the record is too early.
    """
    records = CleanedRecords.open(spark, data_dir)
    birth_date = "date_of_birth"
    registration_date = "registration_date"
    encounter_date = utc.date_of("encounter_timestamp")
    patient_violations = _find_date_order_violations(
        records.patients(),
        "patient_id",
        registration_before_birth=(registration_date, birth_date),
    )
    encounter_violations = _find_date_order_violations(
        records.encounters(
            "encounter_id",
            "encounter_timestamp",
            patient=[birth_date, registration_date],
        ),
        "encounter_id",
        encounter_before_birth=(encounter_date, birth_date),
        encounter_before_registration=(encounter_date, registration_date),
    )
    treatment_violations = _find_date_order_violations(
        records.treatments(
            "treatment_id", "procedure_date", encounter=["encounter_timestamp"]
        ),
        "treatment_id",
        procedure_before_encounter=("procedure_date", encounter_date),
    )
    return union_all([patient_violations, encounter_violations, treatment_violations])
