"""Patient pathway analytics: wait times, readmissions, care episodes and complications.

Encounters can be heavily skewed toward one patient ID, such as a shared record for unidentified walk-ins. These jobs
never sort or self-join a patient's raw rows; they pre-aggregate by time so that the date range bounds the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import (
    COMPLETED,
    EMERGENCY,
    ENCOUNTERS,
    INPATIENT,
    SURGERY,
    TREATMENTS,
)
from wardhouse.functions import utc
from wardhouse.functions.clinical import sum_finite_costs, has_status, is_visit
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.operators.windows import lag, lead, apply_split_window
from wardhouse.sources.scratch import materialize

READMISSION_DAYS = 30


@job
def treatment_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from encounter to completed procedure.

    Wait times are whole days, so the exact percentiles come from a histogram with one entry per day.
    """
    treatments = CleanedRecords.open(spark, data_dir).treatments(
        encounter=["encounter_timestamp", "encounter_type"]
    )
    return (
        treatments.withColumn(
            "days", F.datediff("procedure_date", utc.date_of("encounter_timestamp"))
        )
        .filter(has_status(COMPLETED) & (F.col("days") >= 0))
        .groupBy("procedure_name", "encounter_type")
        .agg(
            F.count("*").alias("treatments"),
            F.avg("days").alias("mean_days"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)")
            .cast("int")
            .alias("median_days"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)")
            .cast("int")
            .alias("p90_days"),
        )
    )


def is_inpatient_stay() -> Column:
    """Return a predicate matching inpatient encounters that took place."""
    return is_visit() & (F.col("encounter_type") == INPATIENT)


def with_adjacent_stays(stays: DataFrame) -> DataFrame:
    """Add the next strictly later stay, the gaps in seconds to the previous and next stays, and ``readmitted``.

    Stays are first deduplicated by patient and timestamp, so even a hot key has at most one row per second in each
    daily block.
    """
    stay_keys = ["patient_id", "encounter_timestamp"]
    timeline = apply_split_window(
        stays.groupBy(stay_keys).agg(F.min("encounter_id").alias("first_id")),
        keys=["patient_id"],
        order=["encounter_timestamp"],
        block=utc.date_of("encounter_timestamp"),
        next_encounter_id=lead("first_id"),
        next_at=lead("encounter_timestamp"),
        previous_at=lag("encounter_timestamp"),
    )
    gap_seconds = utc.seconds_between("encounter_timestamp", "next_at")
    adjacent_stays = timeline.select(
        *stay_keys,
        "next_encounter_id",
        gap_seconds.alias("gap_seconds"),
        F.coalesce(
            gap_seconds <= READMISSION_DAYS * utc.SECONDS_PER_DAY, F.lit(False)
        ).alias("readmitted"),
        utc.seconds_between("previous_at", "encounter_timestamp").alias(
            "seconds_since_previous"
        ),
    )
    return lookup_join(
        stays,
        adjacent_stays,
        stay_keys,
        hot=HotKeys.of(stays, stay_keys, "encounter_id"),
    )


@job
def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each inpatient stay to the patient's next stay and flag readmissions within 30 days.

    Gaps are measured between admission times because the records have no discharge time.
    """
    records = CleanedRecords.open(spark, data_dir)
    stays = records.of_known_patients(
        with_adjacent_stays(records.unique(ENCOUNTERS).filter(is_inpatient_stay()))
    )
    return stays.select(
        "encounter_id", "patient_id", "next_encounter_id", "gap_seconds", "readmitted"
    )


@job
def care_episodes(
    spark: SparkSession, data_dir: str, *, gap_days: int = 30
) -> DataFrame:
    """Sessionize visits into care episodes per patient and diagnosis, with the total billed for each.

    A gap longer than ``gap_days`` starts a new episode, so visits in the same ``gap_days``-wide time bucket always
    share one. Visits are pre-aggregated by bucket, and only the buckets are sorted and merged.
    """
    records = CleanedRecords.open(spark, data_dir)
    max_gap_seconds = gap_days * utc.SECONDS_PER_DAY
    group_keys = ["patient_id", "diagnosis"]
    visits = records.with_treatment_totals(
        *group_keys, "encounter_timestamp", "status", billed=sum_finite_costs(COMPLETED)
    )
    buckets = (
        visits.filter(is_visit() & F.col("diagnosis").isNotNull())
        .groupBy(
            *group_keys,
            utc.time_bucket("encounter_timestamp", max_gap_seconds).alias("slot"),
        )
        .agg(
            F.min("encounter_timestamp").alias("first_at"),
            F.max("encounter_timestamp").alias("last_at"),
            F.count("*").alias("encounters"),
            F.sum("billed").alias("billed"),
        )
    )
    window = Window.partitionBy(group_keys).orderBy("slot")
    return (
        records.of_known_patients(buckets, spread_by=["diagnosis", "slot"])
        .withColumn(
            "after_gap",
            utc.seconds_between(F.lag("last_at").over(window), "first_at")
            > max_gap_seconds,
        )
        .withColumn("episode", F.count_if("after_gap").over(window))
        .groupBy(*group_keys, "episode")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("encounters").alias("encounters"),
            F.zeroifnull(F.sum("billed")).alias("billed"),
        )
        .drop("episode")
    )


@job
def emergency_after_surgery(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Count the patient's emergency visits in the days after each completed surgery, with the days to the first.

    Each surgery is joined to one bounded array of the patient's daily visit counts, which avoids a many-to-many join
    for patients with many surgeries and many visits.
    """
    records = CleanedRecords.open(spark, data_dir)
    is_emergency = is_visit() & (F.col("encounter_type") == EMERGENCY)
    encounters = records.unique(ENCOUNTERS).select(
        "encounter_id",
        "patient_id",
        F.when(is_emergency, utc.date_of("encounter_timestamp")).alias("emergency_on"),
    )
    is_surgery = (
        (F.col("procedure_name") == SURGERY)
        & has_status(COMPLETED)
        & F.col("procedure_date").isNotNull()
    )
    surgeries = (
        records.unique(TREATMENTS)
        .filter(is_surgery)
        .select("treatment_id", "encounter_id", "procedure_date")
    )
    # Patient skew can come from many encounters or from one with many surgeries, so detect hot keys after the join.
    surgeries = materialize(
        lookup_join(
            surgeries, encounters, "encounter_id", hot=records.busy_parents(TREATMENTS)
        )
    )
    hot_keys = HotKeys.of(surgeries, "patient_id", "treatment_id")
    surgeries = lookup_join(
        surgeries, records.patients("patient_id"), "patient_id", "semi", hot=hot_keys
    )
    surgeries = lookup_join(
        surgeries.withColumn("slot", _date_bucket("procedure_date", days)),
        _build_emergency_calendars(encounters, days),
        ["patient_id", "slot"],
        "left",
        hot=hot_keys,
    )

    def align_to_surgery_date(entry: Column) -> Column:
        includes_surgery_encounter = F.col("emergency_on").eqNullSafe(entry["day"])
        days_after = F.datediff(entry["day"], "procedure_date")
        return F.struct(
            days_after.alias("after"),
            (entry["visits"] - includes_surgery_encounter.cast("int")).alias("visits"),
        )

    post_surgery_visits = F.filter(
        F.transform("calendar", align_to_surgery_date),
        lambda day: day["after"].between(1, days) & (day["visits"] > 0),
    )
    visit_count = F.aggregate(
        "following.visits", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return surgeries.withColumn("following", post_surgery_visits).select(
        "treatment_id",
        "patient_id",
        F.zeroifnull(visit_count).alias("emergency_visits"),
        F.array_min("following.after").alias("days_to_first"),
    )


def _build_emergency_calendars(encounters: DataFrame, bucket_days: int) -> DataFrame:
    """Collect a patient's daily emergency counts for each bucket and the next (at most ``2 * bucket_days`` entries)."""
    daily_counts = (
        encounters.dropna(subset="emergency_on")
        .groupBy("patient_id", F.col("emergency_on").alias("day"))
        .agg(F.count("*").alias("visits"))
    )
    buckets = F.array(
        _date_bucket("day", bucket_days), _date_bucket("day", bucket_days) - 1
    )
    return (
        daily_counts.withColumn("slot", F.explode(buckets))
        .groupBy("patient_id", "slot")
        .agg(F.collect_list(F.struct("day", "visits")).alias("calendar"))
    )


def _date_bucket(date_column: str, bucket_days: int) -> Column:
    return F.floor(F.unix_date(date_column) / bucket_days)
