"""Audits of the delivered CSV files, read line by line from the archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import DATASETS, Dataset
from wardhouse.operators.frames import union_all
from wardhouse.sources.csv_files import QUOTE_OPTIONS
from wardhouse.sources.deliveries import (
    expected_header,
    list_delivery_dates,
    is_header,
    is_record,
    filter_known_datasets,
    per_dataset,
    read_archive,
)

_QUOTED_TEXT_PATTERN = r'"[^"]*+"?'


def _expected_field_count() -> Column:
    return per_dataset(lambda dataset: len(dataset.columns))


def audit_files(lines: DataFrame) -> DataFrame:
    """Compute audit metrics per file. A record's field count is its number of unquoted commas plus one."""
    delimiter_count = F.regexp_count(
        F.regexp_replace("line_text", _QUOTED_TEXT_PATTERN, ""), F.lit(",")
    )
    extra_fields = F.col("extra_fields")
    return (
        filter_known_datasets(lines)
        .withColumn(
            "extra_fields",
            F.when(is_record(), delimiter_count + 1 - _expected_field_count()),
        )
        .groupBy("delivery_date", "dataset", "file_name")
        .agg(
            F.bool_or(is_header() & (F.col("line_text") == expected_header())).alias(
                "header_ok"
            ),
            F.count_if(~is_header() & ~is_record()).alias("blank_lines"),
            F.count(extra_fields).alias("records"),
            F.count_if(extra_fields < 0).alias("short_records"),
            F.count_if(extra_fields > 0).alias("long_records"),
        )
    )


def _parse_records(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's CSV lines into a record id and a content string.

    The content is the unquoted non-key fields joined by newlines, which cannot occur within a line.
    """
    fields = F.from_csv("line_text", dataset.text_schema.toDDL(), QUOTE_OPTIONS)
    content = F.array_join(
        F.array(*[f"fields.{column}" for column in dataset.columns[1:]]), "\n", ""
    )
    return (
        lines.filter((F.col("dataset") == dataset.name) & is_record())
        .withColumn("fields", fields)
        .select(
            "delivery_date",
            "dataset",
            F.col("fields")[dataset.key].alias("record_id"),
            content.alias("content"),
        )
    )


def diff_deliveries(lines: DataFrame, delivery_dates: Sequence[date]) -> DataFrame:
    """Return the ids added, removed or changed between consecutive ``delivery_dates``.

    Each distinct record is grouped with the deliveries that contain it, so the unchanged majority is deduplicated in
    the first aggregation and no join between deliveries is needed.
    """
    date_array = F.array(*map(F.lit, delivery_dates)).cast("array<date>")
    parsed_df = union_all(_parse_records(lines, dataset) for dataset in DATASETS)
    record_versions = parsed_df.groupBy("dataset", "record_id", "content").agg(
        F.collect_set(
            F.array_position(date_array, F.col("delivery_date")).cast("int")
        ).alias("held_in")
    )
    delivery_indices = F.col("held_in")
    current_index = F.col("later")
    comparison_indices = F.array_union(
        delivery_indices, F.transform(delivery_indices, lambda index: index + 1)
    )
    in_previous = F.array_contains(delivery_indices, current_index - 1)
    in_current = F.array_contains(delivery_indices, current_index)
    change_type = (
        F.when(~F.bool_or(in_previous), "added")
        .when(~F.bool_or(in_current), "removed")
        .when(F.bool_or(in_previous != in_current), "changed")
    )
    return (
        record_versions.select(
            "dataset",
            "record_id",
            delivery_indices,
            F.explode(comparison_indices).alias("later"),
        )
        .filter(
            F.col("record_id").isNotNull()
            & current_index.between(2, len(delivery_dates))
        )
        .groupBy(
            F.element_at(date_array, current_index).alias("delivery_date"),
            "dataset",
            "record_id",
        )
        .agg(change_type.alias("change_type"))
        .dropna(subset="change_type")
    )


@job
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-file issues that the permissive CSV reader hides: bad headers, blank lines and wrong field counts."""
    return audit_files(read_archive(spark, data_dir))


@job
def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records added, removed or changed between consecutive full deliveries, ignoring file and quoting."""
    lines = read_archive(spark, data_dir)
    return diff_deliveries(lines, list_delivery_dates(lines))
