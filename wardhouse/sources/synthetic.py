"""Synthetic raw tables of any size with referential integrity, for load tests and demos.

Values are derived from a hash of the seed and the row number. Tables are therefore generated on the executors without
a shuffle, and foreign keys are computed from row numbers without reading the parent table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import (
    DATASETS,
    ENCOUNTER_TYPES,
    ENCOUNTERS,
    GENDERS,
    HOSPITAL_UNITS,
    INSURANCE_TYPES,
    PATIENTS,
    PROCEDURES,
    TREATMENTS,
    Tables,
)
from wardhouse.functions import utc
from wardhouse.functions.draws import RandomDraws
from wardhouse.sources.extracts import read_extract

SEED = 42
AS_OF = date(2026, 1, 1)
DEFAULT_SIZES = {PATIENTS.name: 1000, ENCOUNTERS.name: 5000, TREATMENTS.name: 2000}
ROWS_PER_TASK = 5_000_000

# Ranges and value lists to sample from, in addition to the standard categories.
FIRST_PATIENT_ID = 1001
OLDEST_AGE = 90
REGISTRATION_YEARS = 5
ENCOUNTER_DAYS = 365
DIAGNOSES = ("Hypertension", "Diabetes", "Asthma", "COVID-19", "Fracture", "Migraine")
DOCTOR_NUMBERS = (100, 199)
COST_CENTS = (200_00, 20_000_00)

# Names are built from three syllables to avoid using real people's names.
_SYLLABLES = (
    (
        "Al",
        "Bren",
        "Cor",
        "Del",
        "Em",
        "Fal",
        "Gar",
        "Hal",
        "Is",
        "Jor",
        "Kel",
        "Lor",
        "Mar",
        "Nor",
        "Or",
        "Tam",
    ),
    ("a", "e", "i", "o", "u", "ave", "eli", "ino", "ora", "umi"),
    (
        "dan",
        "fel",
        "gund",
        "lis",
        "mund",
        "nor",
        "pell",
        "rick",
        "sen",
        "tor",
        "vik",
        "wyn",
    ),
)


def patients(
    spark: SparkSession, row_count: int, *, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate patients with sequential IDs and unique email addresses, born and registered on or before ``as_of``."""
    row_number = F.col("id")
    rng = RandomDraws(seed, F.col("id"))
    patient_id = row_number + (FIRST_PATIENT_ID - 1)
    min_birth_date = _subtract_years(as_of, OLDEST_AGE + 1) + timedelta(days=1)
    return _generate_table(
        spark,
        row_count,
        patient_id=patient_id,
        first_name=_random_name(rng, "first_name"),
        last_name=_random_name(rng, "last_name"),
        gender=rng.choice("gender", GENDERS),
        date_of_birth=rng.day("birth", min_birth_date, as_of).cast("string"),
        email=_concat_as_string("patient", patient_id, "@example.org"),
        phone_number=_concat_as_string(
            "555-",
            rng.integer("exchange", 100, 999),
            "-",
            rng.integer("line", 1000, 9999),
        ),
        insurance_type=rng.choice("insurance", INSURANCE_TYPES),
        registration_date=rng.day(
            "registration", _subtract_years(as_of, REGISTRATION_YEARS), as_of
        ).cast("string"),
    )


def encounters(
    spark: SparkSession,
    row_count: int,
    patient_count: int,
    *,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate encounters in the year before ``as_of``, referencing the first ``patient_count`` patients."""
    row_number = F.col("id")
    rng = RandomDraws(seed, F.col("id"))
    time_offset = F.make_dt_interval(
        secs=rng.integer("time", 1, ENCOUNTER_DAYS * utc.SECONDS_PER_DAY)
    )
    return _generate_table(
        spark,
        row_count,
        encounter_id=_encounter_id(row_number),
        patient_id=rng.integer(
            "patient", FIRST_PATIENT_ID, FIRST_PATIENT_ID + max(patient_count, 1) - 1
        ),
        encounter_timestamp=(F.lit(as_of).cast("timestamp_ntz") - time_offset).cast(
            "string"
        ),
        encounter_type=rng.choice("type", ENCOUNTER_TYPES),
        diagnosis=rng.choice("diagnosis", DIAGNOSES),
        doctor_id=_concat_as_string("DR", rng.integer("doctor", *DOCTOR_NUMBERS)),
        hospital_unit=rng.choice("unit", HOSPITAL_UNITS),
        status=rng.choice("encounter_status", ENCOUNTERS.statuses),
    )


def treatments(
    spark: SparkSession,
    row_count: int,
    encounter_count: int,
    *,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate treatments in the year up to ``as_of``, referencing the first ``encounter_count`` encounters."""
    row_number = F.col("id")
    rng = RandomDraws(seed, F.col("id"))
    return _generate_table(
        spark,
        row_count,
        treatment_id=_concat_as_string("TRT", _zero_pad(row_number, 4)),
        encounter_id=_encounter_id(
            rng.integer("encounter", 1, max(encounter_count, 1))
        ),
        procedure_name=rng.choice("procedure", PROCEDURES),
        procedure_date=rng.day("procedure_date", _subtract_years(as_of, 1), as_of),
        cost=rng.integer("cost", *COST_CENTS) / 100,
        status=rng.choice("treatment_status", TREATMENTS.statuses),
    )


def generate_all_tables(
    spark: SparkSession,
    row_counts: Mapping[str, int] = DEFAULT_SIZES,
    *,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> Tables:
    """Generate all three raw tables with the given row counts. The data passes every validation check."""
    patient_count, encounter_count, treatment_count = (
        row_counts[dataset.name] for dataset in DATASETS
    )
    return {
        PATIENTS.name: patients(spark, patient_count, seed=seed, as_of=as_of),
        ENCOUNTERS.name: encounters(
            spark, encounter_count, patient_count, seed=seed, as_of=as_of
        ),
        TREATMENTS.name: treatments(
            spark, treatment_count, encounter_count, seed=seed, as_of=as_of
        ),
    }


def _generate_table(
    spark: SparkSession, row_count: int, **columns: Column
) -> DataFrame:
    """Evaluate the given column expressions over an ``id`` range from 1 to ``row_count``."""
    num_partitions = row_count // ROWS_PER_TASK
    range_df = spark.range(
        1,
        row_count + 1,
        numPartitions=(
            num_partitions
            if num_partitions > spark.sparkContext.defaultParallelism
            else None
        ),
    )
    return range_df.select(*[expr.alias(name) for name, expr in columns.items()])


def _concat_as_string(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(part).cast("string") for part in parts])


def _random_name(rng: RandomDraws, label: str) -> Column:
    return F.concat(
        *[
            rng.choice(f"{label}_{position}", syllables)
            for position, syllables in enumerate(_SYLLABLES)
        ]
    )


def _encounter_id(number: Column) -> Column:
    return _concat_as_string("ENC", _zero_pad(number, 5))


def _zero_pad(number: Column, width: int) -> Column:
    """Zero-pad a number to at least ``width`` digits. ``lpad`` alone would truncate longer numbers."""
    digits = number.cast("string")
    return F.when(number < 10**width, F.lpad(digits, width, "0")).otherwise(digits)


def _subtract_years(base_date: date, years: int) -> date:
    """Subtract years from a date, mapping 29 February to 28 February in non-leap years."""
    try:
        return base_date.replace(year=base_date.year - years)
    except ValueError:
        return base_date.replace(year=base_date.year - years, day=28)


@job
def generate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic patients, matching the extract's row count."""
    return patients(spark, read_extract(spark, data_dir, PATIENTS).count())


@job
def generate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic encounters that reference synthetic patients, matching the extract's row count."""
    return encounters(
        spark,
        *[
            read_extract(spark, data_dir, dataset).count()
            for dataset in (ENCOUNTERS, PATIENTS)
        ],
    )


@job
def generate_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic treatments that reference synthetic encounters, matching the extract's row count."""
    return treatments(
        spark,
        *[
            read_extract(spark, data_dir, dataset).count()
            for dataset in (TREATMENTS, ENCOUNTERS)
        ],
    )
