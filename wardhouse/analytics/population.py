"""Patient population analytics: demographics, registrations and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import COMPLETED, ENCOUNTERS
from wardhouse.functions import utc
from wardhouse.functions.clinical import age_on, sum_finite_costs, decade, has_status
from wardhouse.layers.records import CleanedRecords


@job
def patient_demographics(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Count patients by gender, insurance type and age decade (null for missing or future birth dates)."""
    patients = CleanedRecords.open(spark, data_dir).patients(
        "gender", "insurance_type", "date_of_birth"
    )
    age_decade = decade(age_on(F.lit(as_of), F.col("date_of_birth"))).alias(
        "age_decade"
    )
    return patients.groupBy("gender", "insurance_type", age_decade).agg(
        F.count("*").alias("patients")
    )


@job
def registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new patients per calendar month, with one row for null registration dates."""
    return (
        CleanedRecords.open(spark, data_dir)
        .patients("registration_date")
        .groupBy(
            F.year("registration_date").alias("year"),
            F.month("registration_date").alias("month"),
        )
        .agg(F.count("*").alias("registrations"))
    )


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort with a completed encounter in that and each later month."""
    records = CleanedRecords.open(spark, data_dir)
    cohorts = records.patients("patient_id", "registration_date").select(
        "patient_id", F.trunc("registration_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    # Deduplicate to one row per patient and month first, so hot keys do not skew the join.
    active_months = (
        records.unique(ENCOUNTERS)
        .filter(has_status(COMPLETED))
        .select("patient_id", utc.month_of("encounter_timestamp").alias("month"))
        .distinct()
    )
    return (
        active_months.join(cohorts, "patient_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_patients"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_patients")
        .withColumn("retention", F.col("active_patients") / F.col("cohort_size"))
    )


@job
def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each patient's encounters, doctors, treatments, first and last visit, main diagnosis and billing."""
    records = CleanedRecords.open(spark, data_dir)
    encounters = records.with_treatment_totals(
        "patient_id",
        "encounter_timestamp",
        "diagnosis",
        "doctor_id",
        treatments=F.count("*"),
        billed=sum_finite_costs(COMPLETED),
    )
    profiles = records.patients("patient_id").join(
        _build_patient_profiles(encounters), "patient_id", "left"
    )
    return profiles.fillna(0, ["encounters", "doctors", "treatments", "billed"])


def _build_patient_profiles(encounters: DataFrame) -> DataFrame:
    """Aggregate by (patient, doctor) and (patient, diagnosis) in one pass, then roll up to one row per patient.

    Both steps use partial aggregation before the shuffle, so no single task processes all of a patient's encounters,
    doctors or diagnoses.
    """
    counts = encounters.groupingSets(
        [["patient_id", "doctor_id"], ["patient_id", "diagnosis"]],
        "patient_id",
        "doctor_id",
        "diagnosis",
    ).agg(
        (F.grouping("diagnosis") == 1).alias("is_per_doctor"),
        F.count("*").alias("encounters"),
        F.sum("treatments").alias("treatments"),
        F.sum("billed").alias("billed"),
        F.min("encounter_timestamp").alias("first_encounter"),
        F.max("encounter_timestamp").alias("last_encounter"),
    )
    # Every encounter appears in both grouping sets, so sum only one of them to avoid double counting.
    totals = {
        name: F.sum(F.when(F.col("is_per_doctor"), F.col(name))).alias(name)
        for name in ("encounters", "treatments", "billed")
    }
    most_frequent = F.min(
        F.when(
            F.col("diagnosis").isNotNull(), F.struct(-F.col("encounters"), "diagnosis")
        )
    )
    return counts.groupBy("patient_id").agg(
        totals["encounters"],
        F.count("doctor_id").alias("doctors"),
        totals["treatments"],
        F.min("first_encounter").alias("first_encounter"),
        F.max("last_encounter").alias("last_encounter"),
        most_frequent["diagnosis"].alias("main_diagnosis"),
        totals["billed"],
    )


@job
def suppressed_case_counts(
    spark: SparkSession, data_dir: str, *, min_patients: int = 5
) -> DataFrame:
    """Count completed cases by year, diagnosis, gender and birth decade, with small-cell suppression for privacy."""
    encounters = CleanedRecords.open(spark, data_dir).encounters(
        patient=["gender", "date_of_birth"]
    )
    return (
        encounters.filter(has_status(COMPLETED))
        .dropna(subset=["encounter_timestamp", "diagnosis"])
        .groupBy(
            F.year(utc.date_of("encounter_timestamp")).alias("encounter_year"),
            "diagnosis",
            "gender",
            decade(F.year("date_of_birth")).alias("birth_decade"),
        )
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            F.count("*").alias("encounters"),
        )
        .filter(F.col("patients") >= min_patients)
    )
