"""Patient insurance history, built from the patient extract and its update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import ENCOUNTERS, PATIENTS
from wardhouse.functions import utc
from wardhouse.layers.bronze import conform_to_schema
from wardhouse.layers.records import CleanedRecords, with_defaults
from wardhouse.operators.as_of import as_of_join
from wardhouse.operators.dedup import latest_per_key
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.operators.windows import lag, lead, running_sum, apply_split_window
from wardhouse.sources.extracts import VERSION_COLUMNS, read_feed
from wardhouse.sources.lake import GOLD, Lake

_MIN_HOUR_SENTINEL = -(2**63)


def build_insurance_scd2(patients: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per patient and period of unchanged insurance."""
    changes = (
        with_defaults(updates.dropna(subset="patient_id"), PATIENTS)
        .groupBy("patient_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by("insurance_type", "update_id").alias("insurance_type"))
    )
    # Extract rows have a null valid_from, so they sort first.
    history_df = union_all([patients.select("patient_id", "insurance_type"), changes])
    window_args = {
        "keys": ["patient_id"],
        "order": ["valid_from"],
        "block": F.coalesce(
            utc.time_bucket("valid_from", utc.SECONDS_PER_HOUR),
            F.lit(_MIN_HOUR_SENTINEL),
        ),
    }
    lagged_df = apply_split_window(
        history_df, **window_args, before=lag("insurance_type")
    )
    transitions = lagged_df.filter(~F.col("before").eqNullSafe(F.col("insurance_type")))
    versions = apply_split_window(
        transitions,
        **window_args,
        version_no=running_sum(F.lit(1)),
        valid_to=lead("valid_from"),
    )
    return versions.select(
        "patient_id",
        F.col("version_no").cast("int"),
        "insurance_type",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def join_insurance_as_of_encounter(
    encounter_feed: DataFrame, patients: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each encounter's latest version with its point-in-time ``insurance_type`` and that value's ``origin``."""
    latest_df = latest_per_key(encounter_feed, ENCOUNTERS.key, VERSION_COLUMNS)
    encounters = conform_to_schema(
        latest_df.select("encounter_id", "patient_id", "encounter_timestamp"),
        ENCOUNTERS,
    )
    changes = with_defaults(
        updates.select("patient_id", "insurance_type", *VERSION_COLUMNS), PATIENTS
    )
    as_of_df = as_of_join(
        encounters,
        changes,
        "patient_id",
        "encounter_timestamp",
        VERSION_COLUMNS,
        into="update",
    )
    from_update = F.col("update.insurance_type")
    from_extract = F.col("insurance_type")
    origin = (
        F.when(from_update.isNotNull(), "update")
        .when(from_extract.isNotNull(), "extract")
        .otherwise("none")
    )
    extract_df = patients.select("patient_id", "insurance_type")
    hot_keys = HotKeys.of(encounter_feed, "patient_id", "encounter_id")
    return lookup_join(as_of_df, extract_df, "patient_id", "left", hot=hot_keys).select(
        *encounters.columns,
        F.coalesce(from_update, from_extract).alias("insurance_type"),
        origin.alias("origin"),
    )


@job
def patient_insurance_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each patient's insurance history as numbered versions with validity periods.

    The extract version has a null ``valid_from``. Changes with the same timestamp resolve to the highest ``update_id``.
    """
    patients = CleanedRecords.open(spark, data_dir).patients(
        "patient_id", "insurance_type"
    )
    versions = build_insurance_scd2(patients, read_feed(spark, data_dir, PATIENTS))
    return Lake.at(spark, output).write(GOLD, "dim_patient_insurance", versions)


@job
def insurance_at_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's insurance at the time of each encounter in the feed, so the correct payer is billed.

    ``origin`` is ``update`` if the patient has a change at or before the encounter time. Otherwise it is ``extract``
    if the patient is in the extract, or ``none`` if not.
    """
    patients = CleanedRecords.open(spark, data_dir).patients(
        "patient_id", "insurance_type"
    )
    return join_insurance_as_of_encounter(
        read_feed(spark, data_dir, ENCOUNTERS),
        patients,
        read_feed(spark, data_dir, PATIENTS),
    )
