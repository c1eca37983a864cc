"""Publish pseudonymized, date-shifted clinical tables for research."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import (
    DATASETS,
    ENCOUNTERS,
    PATIENTS,
    TREATMENTS,
    Dataset,
    Tables,
)
from wardhouse.functions import utc
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import HotKeys, flag_matches, lookup_join
from wardhouse.sources.lake import Lake
from wardhouse.sources.scratch import materialize

RELEASE = "release"
MAX_SHIFT_DAYS = 365

_KEY_COLUMNS = [f"{dataset.entity}_key" for dataset in DATASETS]


def build_release_tables(
    records: CleanedRecords, secret: str, min_patients: int
) -> Tables:
    """Build the three tables without names, contacts or source ids. Anyone with the ``secret`` can re-identify them."""

    def hash_with_secret(kind: str, column: str) -> Column:
        return F.sha2(
            F.concat(F.lit(f"{secret}:{kind}:"), F.col(column).cast("string")), 256
        )

    def pseudonymize_key(dataset: Dataset) -> Column:
        return hash_with_secret(dataset.entity, dataset.key).alias(
            f"{dataset.entity}_key"
        )

    def shift_date(date_col: Column) -> Column:
        patient_hash = F.conv(
            F.substring(hash_with_secret("shift", PATIENTS.key), 1, 8), 16, 10
        ).cast("long")
        return F.date_sub(date_col, (1 + patient_hash % MAX_SHIFT_DAYS).cast("int"))

    encounters = records.unique(ENCOUNTERS).withColumn(
        "day", utc.date_of("encounter_timestamp")
    )
    encounters = materialize(
        records.of_known_patients(encounters.drop("doctor_id", "encounter_timestamp"))
    )
    treatments = records.of_encounters(
        records.unique(TREATMENTS), encounters.select(ENCOUNTERS.key, PATIENTS.key)
    )
    patient_counts = encounters.groupBy("diagnosis").agg(
        F.count_distinct(PATIENTS.key).alias("patients")
    )
    common_diagnoses = materialize(
        patient_counts.filter(F.col("patients") >= min_patients).select("diagnosis")
    )
    encounters = flag_matches(
        encounters,
        common_diagnoses,
        "diagnosis",
        "is_common",
        hot=HotKeys.of(encounters, "diagnosis", ENCOUNTERS.key),
    )
    tables = {
        PATIENTS: records.patients(PATIENTS.key, "gender", "date_of_birth").select(
            pseudonymize_key(PATIENTS),
            "gender",
            F.year("date_of_birth").alias("birth_year"),
        ),
        ENCOUNTERS: encounters.select(
            pseudonymize_key(ENCOUNTERS),
            pseudonymize_key(PATIENTS),
            shift_date(F.col("day")).alias("encounter_date"),
            "encounter_type",
            "hospital_unit",
            F.when(F.col("is_common"), F.col("diagnosis")).alias("diagnosis"),
            F.col("status").alias("encounter_status"),
        ),
        TREATMENTS: treatments.select(
            pseudonymize_key(TREATMENTS),
            pseudonymize_key(ENCOUNTERS),
            "procedure_name",
            shift_date(F.col("procedure_date")).alias("procedure_date"),
            "cost",
            F.col("status").alias("treatment_status"),
        ),
    }
    # Sort so that the row order does not leak the order of the source ids. Adjacent rows with the same parent also
    # store the parent's pseudonym only once.
    return {
        dataset.name: df.sortWithinPartitions(
            [key for key in _KEY_COLUMNS if key in df.columns]
        )
        for dataset, df in tables.items()
    }


def denormalize(tables: Tables) -> DataFrame:
    """Join the three release tables into one row per treatment, plus one per encounter without treatments.

    Pseudonyms dominate the row size and do not compress, so they are shuffled as binary. The few skewed encounters
    with too many treatments for one task use a broadcast join.
    """
    patients, encounters, treatments = (
        _convert_keys(tables[dataset.name], F.unhex) for dataset in DATASETS
    )
    columns = dict.fromkeys(
        [*_KEY_COLUMNS, *patients.columns, *encounters.columns, *treatments.columns]
    )
    hot_keys = F.broadcast(
        HotKeys.of(treatments, "encounter_key", "treatment_key").stored().parts
    )
    joined_dfs = []
    if not hot_keys.isEmpty():
        hot_encounters = patients.join(
            F.broadcast(encounters.join(hot_keys, "encounter_key", "semi")),
            "patient_key",
        )
        joined_dfs.append(treatments.join(F.broadcast(hot_encounters), "encounter_key"))
        encounters, treatments = (
            df.join(hot_keys, "encounter_key", "anti")
            for df in (encounters, treatments)
        )
    joined_dfs.append(_join_by_patient(patients, encounters, treatments))
    return _convert_keys(
        union_all(joined_dfs).select(*columns), lambda key: F.lower(F.hex(key))
    )


def _join_by_patient(
    patients: DataFrame, encounters: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Join all three tables with a single shuffle of the encounters.

    A patient's rows are co-located in one bucket (``lane``), or salted across several for a hot key. Treatments look
    up their bucket by a hash of the encounter key and are then matched on the full key.
    """
    hot_keys = HotKeys.of(encounters, "patient_key", "encounter_key").stored()
    bucket = F.hash("patient_key", "_salt").alias("lane")
    encounter_hash = F.xxhash64("encounter_key")
    bucketed_patients = hot_keys.copied(patients).select(
        bucket, "patient_key", F.struct(patients.columns[1:]).alias("patient")
    )
    bucketed_encounters = hot_keys.salted(encounters).select(
        bucket, *encounters.columns
    )
    bucket_lookup = (
        bucketed_encounters.select(encounter_hash.alias("trace"), "lane")
        .repartition("trace")
        .distinct()
    )
    treatment_struct = F.struct(treatments.drop("encounter_key").columns).alias(
        "treatment"
    )
    bucketed_treatments = treatments.join(
        bucket_lookup, encounter_hash == F.col("trace")
    ).select("lane", "encounter_key", treatment_struct)

    patient_window = Window.partitionBy("lane", "patient_key").orderBy(
        F.col("patient").isNull()
    )
    encounter_window = Window.partitionBy("lane", "encounter_key").orderBy(
        "is_treatment"
    )
    encounter_struct = F.struct(*encounters.drop("encounter_key").columns, "patient")
    return (
        union_all([bucketed_patients, bucketed_encounters, bucketed_treatments])
        .repartition("lane")
        .withColumn(
            "patient",
            F.nth_value("patient", 1).over(
                patient_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(F.col("encounter_key").isNotNull())
        .withColumns(
            {"visit": encounter_struct, "is_treatment": F.col("treatment").isNotNull()}
        )
        .select(
            "encounter_key",
            "treatment",
            F.nth_value("visit", 1)
            .over(encounter_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("visit"),
            (
                F.col("is_treatment")
                | F.lead("is_treatment").over(encounter_window).isNull()
            ).alias("is_listed"),
        )
        .filter(F.col("is_listed") & F.col("visit.patient").isNotNull())
        .select("encounter_key", "visit.*", "visit.patient.*", "treatment.*")
    )


def _convert_keys(df: DataFrame, convert: Callable[[str], Column]) -> DataFrame:
    return df.withColumns(
        {key: convert(key) for key in _KEY_COLUMNS if key in df.columns}
    )


@job
def pseudonymized_release(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    secret: str = "demo",
    min_patients: int = 5,
) -> DataFrame:
    """Write pseudonymized patients, encounters and treatments for research, and return them joined.

    A pseudonym is the SHA-256 of ``<secret>:<kind>:<id>``, so joins still work; pass your own ``secret``. All of a
    patient's dates shift back by the same 1 to 365 days, which preserves intervals. Birth dates are truncated to the
    year, and diagnoses shared by fewer than ``min_patients`` patients are set to null.
    """
    tables = build_release_tables(
        CleanedRecords.open(spark, data_dir), secret, min_patients
    )
    return denormalize(Lake.at(spark, output).write_all(RELEASE, tables))
