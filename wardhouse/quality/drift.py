"""Detect data drift between consecutive deliveries, since a broken export can still pass every quality gate."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import ENCOUNTERS, PATIENTS, TREATMENTS, Dataset
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.sources.csv_files import QUOTE_OPTIONS
from wardhouse.sources.deliveries import list_delivery_dates, is_record, read_archive
from wardhouse.sources.scratch import materialize

MONITORED_COLUMNS = {
    PATIENTS: ["gender", "insurance_type"],
    ENCOUNTERS: ["encounter_type", "diagnosis", "hospital_unit", "status"],
    TREATMENTS: ["procedure_name", "status"],
}
_CHECK_KEYS = ["delivery_date", "dataset", "column_name"]
_CHECK_SCHEMA = "delivery_date date, dataset string, column_name string, records long, previous_records long, previous date"


class DriftError(ValueError):
    """Raised when a delivery's drift from the previous delivery exceeds a threshold."""


def _extract_monitored_values(lines: DataFrame, dataset: Dataset) -> DataFrame:
    fields = F.from_csv("line_text", dataset.text_schema.toDDL(), QUOTE_OPTIONS)
    return (
        lines.filter((F.col("dataset") == dataset.name) & is_record())
        .select(
            F.col("delivery_date").alias("day"), "dataset", F.inline(F.array(fields))
        )
        .unpivot(["day", "dataset"], MONITORED_COLUMNS[dataset], "column_name", "value")
    )


def compute_drift(lines: DataFrame) -> DataFrame:
    """Return record counts and total variation ``distance`` per monitored column for consecutive deliveries."""
    values_df = union_all(
        _extract_monitored_values(lines, dataset) for dataset in MONITORED_COLUMNS
    )
    value_counts = materialize(values_df.groupBy(values_df.columns).count())
    totals = (
        value_counts.groupBy("day", "dataset", "column_name").sum("count").collect()
    )
    record_counts = Counter({tuple(key): total for *key, total in totals})
    monitored_columns = [
        (dataset.name, column)
        for dataset, columns in MONITORED_COLUMNS.items()
        for column in columns
    ]
    check_rows = [
        (
            day,
            *column,
            record_counts[day, *column],
            record_counts[previous_day, *column],
            previous_day,
        )
        for previous_day, day in pairwise(list_delivery_dates(lines))
        for column in monitored_columns
    ]
    checks_df = create_literal_df(lines.sparkSession, check_rows, _CHECK_SCHEMA)

    checks_by_day = checks_df.withColumn(
        "day", F.explode(F.array("delivery_date", "previous"))
    )
    # Use a common denominator for the proportions, so rounding cannot push a distance exactly at the threshold over it.
    current_total = F.col("records").cast("double")
    previous_total = F.col("previous_records").cast("double")
    scaled_diff = F.sum(
        F.col("count")
        * F.when(F.col("day") == F.col("delivery_date"), previous_total).otherwise(
            -current_total
        )
    )
    grouped_counts = value_counts.join(
        checks_by_day, ["day", "dataset", "column_name"]
    ).groupBy(*_CHECK_KEYS, "value")
    abs_diff_totals = (
        grouped_counts.agg(scaled_diff.alias("surplus"))
        .groupBy(_CHECK_KEYS)
        .agg(F.sum(F.abs("surplus")).alias("moved"))
    )
    distance = F.try_divide("moved", 2 * current_total * previous_total).alias(
        "distance"
    )
    return checks_df.join(abs_diff_totals, _CHECK_KEYS, "left").select(
        *_CHECK_KEYS, "records", "previous_records", distance
    )


@job
def delivery_drift_check(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance: float = 0.1,
    max_change: float = 0.2,
    enforce: bool = False,
) -> DataFrame:
    """Check each delivery for drift in volume or category distribution relative to the previous delivery.

    A column is flagged as ``drifted`` if its total variation distance exceeds ``max_distance``, or if the relative
    change in record count exceeds ``max_change``. With ``enforce``, any drift raises ``DriftError``.
    """
    previous_total = F.col("previous_records")
    has_volume_drift = (
        F.abs(F.col("records") - previous_total) > max_change * previous_total
    )
    has_drift = (
        F.coalesce(F.col("distance") > max_distance, F.lit(False)) | has_volume_drift
    )
    report = compute_drift(read_archive(spark, data_dir)).withColumn(
        "drifted", has_drift
    )
    if enforce and (
        failed_checks := sorted(report.filter("drifted").select(_CHECK_KEYS).collect())
    ):
        raise DriftError(
            "drifted: "
            + ", ".join(
                f"{dataset}.{column} on {day}" for day, dataset, column in failed_checks
            )
        )
    return report
