"""Standardize the spelling of categorical values."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import (
    CANCELLED,
    ENCOUNTER_TYPES,
    ENCOUNTERS,
    GENDERS,
    HOSPITAL_UNITS,
    INSURANCE_TYPES,
    PATIENTS,
    PROCEDURES,
    TREATMENTS,
    UNKNOWN,
    Dataset,
)
from wardhouse.functions.text import extract_letters
from wardhouse.operators.frames import union_all
from wardhouse.sources.extracts import read_extracts
from wardhouse.sources.lake import Lake

STANDARDIZED = "standardized"
STANDARD_VALUES = {
    PATIENTS: {"gender": GENDERS, "insurance_type": INSURANCE_TYPES},
    ENCOUNTERS: {
        "encounter_type": ENCOUNTER_TYPES,
        "hospital_unit": HOSPITAL_UNITS,
        "status": ENCOUNTERS.statuses,
    },
    TREATMENTS: {"procedure_name": PROCEDURES, "status": TREATMENTS.statuses},
}
# Accepted synonyms, keyed by standard value.
SYNONYMS = {"M": ["MALE"], "F": ["FEMALE"], CANCELLED: ["CANCELED"]}


def standard_value(raw_value: Column, allowed_values: Sequence[str]) -> Column:
    """Map ``raw_value`` to a standard value or UNKNOWN, accepting synonyms and ignoring case and non-letters."""
    value_lookup = {
        re.sub("[^a-z]", "", spelling.lower()): value
        for value in allowed_values
        for spelling in [value, *SYNONYMS.get(value, [])]
    }
    matched_value = F.create_map(
        *[F.lit(text) for entry in value_lookup.items() for text in entry]
    )[extract_letters(raw_value)]
    # Fast path: nearly all values are already standard and skip the regex.
    return F.when(raw_value.isin(*allowed_values), raw_value).otherwise(
        F.coalesce(matched_value, F.lit(UNKNOWN))
    )


def standardize(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Standardize the values in the dataset's categorical columns, keeping all rows."""
    values_by_column = STANDARD_VALUES[dataset]
    return df.withColumns(
        {
            name: standard_value(F.col(name), values)
            for name, values in values_by_column.items()
        }
    )


def build_spelling_report(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each distinct raw value per categorical column, with its standard value and row count."""
    values_by_column = STANDARD_VALUES[dataset]
    value_counts = (
        df.unpivot([], list(values_by_column), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .count()
    )
    mapping_exprs = [
        F.when(F.col("column_name") == name, standard_value(F.col("raw_value"), values))
        for name, values in values_by_column.items()
    ]
    return value_counts.select(
        F.lit(dataset.name).alias("table_name"),
        "column_name",
        "raw_value",
        F.coalesce(*mapping_exprs).alias("standard_value"),
        F.col("count").alias("row_count"),
    )


@job
def standardize_categories(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the extracts with standardized categorical columns and report the raw-to-standard value mappings."""
    raw_tables = read_extracts(spark, data_dir)
    Lake.at(spark, output).write_all(
        STANDARDIZED,
        {
            dataset.name: standardize(raw_tables[dataset.name], dataset)
            for dataset in STANDARD_VALUES
        },
    )
    return union_all(
        build_spelling_report(raw_tables[dataset.name], dataset)
        for dataset in STANDARD_VALUES
    )
