"""Workload metrics for hospital units and doctors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import COMPLETED
from wardhouse.functions import utc
from wardhouse.functions.clinical import (
    cancellation_metrics,
    sum_finite_costs,
    is_visit,
)
from wardhouse.functions.sketches import distinct_sketch
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.dedup import top_k_per_key
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.ranks import rank_by_count
from wardhouse.sources.lake import GOLD, Lake
from wardhouse.sources.scratch import Snapshot, materialize


@job
def encounters_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters of any status per hospital unit."""
    encounters = CleanedRecords.open(spark, data_dir).encounters("hospital_unit")
    return encounters.groupBy("hospital_unit").agg(
        F.count("*").alias("total_encounters")
    )


@job
def encounter_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per type, with each type's share of the total."""
    encounters = CleanedRecords.open(spark, data_dir).encounters("encounter_type")
    counts = encounters.groupBy("encounter_type").agg(
        F.count("*").alias("total_encounters")
    )
    snapshot = Snapshot(counts, total=F.sum("total_encounters"))
    return snapshot.rows.withColumn(
        "share", F.col("total_encounters") / F.lit(snapshot.metrics["total"])
    )


@job
def encounter_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encounter cancellation rate per hospital unit."""
    encounters = CleanedRecords.open(spark, data_dir).encounters(
        "hospital_unit", "status"
    )
    return encounters.groupBy("hospital_unit").agg(
        *cancellation_metrics("total_encounters")
    )


@job
def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute encounter count, distinct patients and doctors, and encounters per doctor for each unit."""
    return (
        CleanedRecords.open(spark, data_dir)
        .encounters("hospital_unit", "patient_id", "doctor_id")
        .groupBy("hospital_unit")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_distinct("doctor_id").alias("doctors"),
        )
        .withColumn(
            "encounters_per_doctor", F.try_divide("total_encounters", "doctors")
        )
    )


@job
def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors by encounter count within each unit, with their patient count, cancellation rate and revenue."""
    records = CleanedRecords.open(spark, data_dir)
    encounters = records.with_treatment_totals(
        "encounter_id",
        "patient_id",
        "hospital_unit",
        "doctor_id",
        "status",
        revenue=sum_finite_costs(COMPLETED),
    )
    scorecards = (
        records.of_known_patients(encounters.dropna(subset="doctor_id"))
        .groupBy("hospital_unit", "doctor_id")
        .agg(
            *cancellation_metrics("encounters"),
            F.count_distinct("patient_id").alias("patients"),
            F.zeroifnull(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "hospital_unit",
            "doctor_id",
            "encounters",
            "patients",
            "cancellation_rate",
            "revenue",
        )
    )
    return rank_by_count(
        materialize(scorecards), ["hospital_unit"], "encounters", "volume_rank"
    )


@job
def top_diagnoses_per_unit(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the most frequent diagnoses per unit and month, with their share of that group's diagnosed encounters."""
    group_keys = ["hospital_unit", "month_start"]
    counts = (
        CleanedRecords.open(spark, data_dir)
        .encounters("hospital_unit", "encounter_timestamp", "diagnosis")
        .dropna(subset=["encounter_timestamp", "diagnosis"])
        .groupBy(
            "hospital_unit",
            utc.month_of("encounter_timestamp").alias("month_start"),
            "diagnosis",
        )
        .agg(F.count("*").alias("encounters"))
    )
    top_diagnoses = top_k_per_key(
        counts, group_keys, [F.desc("encounters"), "diagnosis"], top, "diagnosis_rank"
    )
    totals = counts.groupBy(group_keys).agg(F.sum("encounters").alias("total"))
    return lookup_join(top_diagnoses, totals, group_keys, nulls_match=True).select(
        *group_keys,
        "diagnosis_rank",
        "diagnosis",
        "encounters",
        (F.col("encounters") / F.col("total")).alias("share"),
    )


@job
def daily_unit_load(spark: SparkSession, data_dir: str, *, days: int = 7) -> DataFrame:
    """Count visits per unit and day, with rolling counts of visits and exact distinct patients.

    A patient is active from the day of a visit until ``days`` have passed or their next visit, whichever comes first.
    Emitting +1 at the start and -1 at the end turns the sliding distinct count into a running sum, which avoids
    exploding rows into every window that contains them. Each window partition has at most one row per calendar day.
    """
    day = F.col("day")
    patient_days = (
        CleanedRecords.open(spark, data_dir)
        .encounters()
        .filter(is_visit())
        .groupBy(
            "hospital_unit",
            "patient_id",
            utc.date_of("encounter_timestamp").alias("day"),
        )
        .count()
    )
    next_visit = F.lead(day).over(
        Window.partitionBy("hospital_unit", "patient_id").orderBy(day)
    )

    def build_delta(event_date: Column, visits: Column, patients: int) -> Column:
        return F.struct(
            event_date.alias("encounter_date"),
            visits.alias("visits"),
            F.lit(patients).alias("patients"),
        )

    deltas = patient_days.withColumn(
        "until", F.least(next_visit, F.date_add(day, days))
    ).select(
        "hospital_unit",
        F.inline(
            F.array(
                build_delta(day, F.col("count"), 1),
                build_delta(F.col("until"), F.lit(0), -1),
            )
        ),
    )
    daily = deltas.groupBy("hospital_unit", "encounter_date").agg(
        F.sum("visits").alias("encounters"), F.sum("patients").alias("patients")
    )
    unit_window = Window.partitionBy("hospital_unit").orderBy(
        F.unix_date("encounter_date")
    )
    return daily.select(
        "hospital_unit",
        "encounter_date",
        "encounters",
        F.sum("encounters")
        .over(unit_window.rangeBetween(1 - days, 0))
        .alias(f"encounters_{days}d"),
        F.sum("patients").over(unit_window).alias(f"patients_{days}d"),
    ).filter(F.col("encounters") > 0)


def daily_patient_sketches(encounters: DataFrame) -> DataFrame:
    """Return the encounter count and a mergeable HyperLogLog (HLL) sketch of patient IDs per unit and day."""
    return (
        encounters.dropna(subset="encounter_timestamp")
        .groupBy(
            "hospital_unit", utc.date_of("encounter_timestamp").alias("encounter_date")
        )
        .agg(
            F.count("*").alias("encounters"),
            distinct_sketch(F.col("patient_id")).alias("patients"),
        )
    )


def estimate_rolling_active_patients(sketches: DataFrame, days: int) -> DataFrame:
    """Count encounters and estimate distinct patients over the trailing ``days``, for each day that has a sketch."""
    exploded = sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return (
        exploded.groupBy(
            "hospital_unit",
            F.date_add("encounter_date", "days_later").alias("encounter_date"),
        )
        .agg(
            F.sum("encounters").alias(f"encounters_{days}d"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                f"active_patients_{days}d"
            ),
            F.min("days_later").alias("days_since_last"),
        )
        .filter(F.col("days_since_last") == 0)
        .drop("days_since_last")
    )


@job
def approx_active_patients(
    spark: SparkSession, data_dir: str, *, output: str | None = None, days: int = 30
) -> DataFrame:
    """Estimate rolling distinct patients per unit from daily HLL sketches, which are stored for reuse."""
    encounters = CleanedRecords.open(spark, data_dir).encounters(
        "hospital_unit", "patient_id", "encounter_timestamp"
    )
    sketches = Lake.at(spark, output).write(
        GOLD, "daily_patient_sketches", daily_patient_sketches(encounters)
    )
    return estimate_rolling_active_patients(sketches, days)
