"""Data profiling for raw extracts. Both jobs shuffle only small aggregates and avoid a single-task merge bottleneck."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from wardhouse.catalog import job
from wardhouse.datasets import ENCOUNTERS, PATIENTS
from wardhouse.functions.sketches import distinct_sketch
from wardhouse.functions.text import is_blank
from wardhouse.operators.frames import union_all
from wardhouse.sources.extracts import read_extract, read_extracts

# Columns in which no legitimate value should occur frequently.
HIGH_CARDINALITY_COLUMNS = {
    PATIENTS: ("date_of_birth", "email", "phone_number"),
    ENCOUNTERS: ("patient_id", "encounter_timestamp"),
}

# Number of intermediate groups in the two-stage merge of per-partition sketches.
_MERGE_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computed in a single scan."""

    def build_partial_stats(field: StructField) -> Column:
        value = F.col(field.name)
        is_string = field.dataType == StringType()
        return F.struct(
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(is_blank(value) if is_string else F.lit(False)).alias("blanks"),
            F.max(F.length(value) if is_string else F.lit(None).cast("int")).alias(
                "longest"
            ),
            distinct_sketch(value).alias("sketch"),
        ).alias(field.name)

    def merge_partial_stats(field: StructField) -> Column:
        stats = F.col(field.name)
        is_string = field.dataType == StringType()
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum(stats["rows"])).alias("row_count"),
            F.zeroifnull(F.sum(stats["nulls"])).alias("null_count"),
            F.when(F.lit(is_string), F.zeroifnull(F.sum(stats["blanks"]))).alias(
                "blank_count"
            ),
            F.max(stats["longest"]).alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg(stats["sketch"])).alias(
                "approx_distinct"
            ),
        )

    grouped = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    summary_df = grouped.agg(*map(build_partial_stats, df.schema)).agg(
        F.array(*map(merge_partial_stats, df.schema)).alias("columns")
    )
    return summary_df.select(F.inline("columns"))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the values that make up more than ``share`` of a column's non-null values, with their counts.

    The first pass counts values per hash bucket. A frequent value always falls in a frequent bucket, and a column has
    fewer than ``1 / share`` of those, so they are broadcast. The second pass counts only the values in those buckets.
    """
    values_df = (
        df.select([F.col(column).cast("string") for column in columns])
        .unpivot([], list(columns), "column_name", "frequent_value")
        .dropna()
        .withColumn(
            "bucket", F.pmod(F.xxhash64("frequent_value"), math.ceil(32 / share))
        )
    )
    frequent_buckets_df = (
        values_df.groupBy("column_name", "bucket")
        .count()
        .withColumn(
            "bar", share * F.sum("count").over(Window.partitionBy("column_name"))
        )
        .filter(F.col("count") > F.col("bar"))
    )
    return (
        values_df.join(F.broadcast(frequent_buckets_df), ["column_name", "bucket"])
        .groupBy("column_name", "frequent_value", "bar")
        .agg(F.count("*").alias("approx_count"))
        .filter(F.col("approx_count") > F.col("bar"))
        .drop("bar")
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, blank count, maximum length and approximate distinct count of every extract column."""
    return union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_extracts(spark, data_dir).items()
    )


@job
def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.0015
) -> DataFrame:
    """Find unusually frequent values in high-cardinality columns, such as placeholders and shared IDs."""
    return union_all(
        find_frequent_values(
            read_extract(spark, data_dir, dataset), columns, share
        ).select(F.lit(dataset.name).alias("table_name"), "*")
        for dataset, columns in HIGH_CARDINALITY_COLUMNS.items()
    )
