"""Hospital revenue analytics. Revenue is the total cost of billable (completed) treatments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import CANCELLED, COMPLETED, SCHEDULED
from wardhouse.functions.clinical import (
    sum_finite_costs,
    has_finite_cost,
    is_billable,
    has_billable_cost,
)
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.windows import running_sum, apply_split_window, total

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


@job
def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the count and total cost of billable treatments."""
    billable = CleanedRecords.open(spark, data_dir).treatments().filter(is_billable())
    return billable.agg(
        F.count("*").alias("billable_treatments"),
        sum_finite_costs().alias("total_revenue"),
    )


@job
def billable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate treatment count and cost by billable flag, which is null when the status is missing."""
    return (
        CleanedRecords.open(spark, data_dir)
        .treatments()
        .groupBy(is_billable().alias("is_billable"))
        .agg(
            F.count("*").alias("total_treatments"),
            sum_finite_costs().alias("total_cost"),
        )
    )


@job
def financial_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum completed, scheduled and cancelled treatment cost per unit, with the completed share of their total."""
    completed, scheduled, cancelled = (
        sum_finite_costs(status) for status in (COMPLETED, SCHEDULED, CANCELLED)
    )
    total_cost = (
        F.zeroifnull(completed) + F.zeroifnull(scheduled) + F.zeroifnull(cancelled)
    )
    return (
        CleanedRecords.open(spark, data_dir)
        .treatments(encounter=["hospital_unit"])
        .groupBy("hospital_unit")
        .agg(
            completed.alias("completed_cost"),
            scheduled.alias("scheduled_cost"),
            cancelled.alias("cancelled_cost"),
            F.try_divide(F.zeroifnull(completed), total_cost).alias("completed_share"),
        )
    )


@job
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by unit, insurance type and procedure, with all subtotals.

    ``total_level`` is the grouping ID: a bitmask of the rolled-up dimensions (4, 2 and 1, in that order) that
    distinguishes subtotals from actual nulls. The cube runs on pre-aggregated rows to avoid expanding each treatment
    eight times.
    """
    dimensions = ["hospital_unit", "insurance_type", "procedure_name"]
    treatments = CleanedRecords.open(spark, data_dir).treatments(
        encounter=["hospital_unit"], patient=["insurance_type"]
    )
    base_agg = (
        treatments.filter(is_billable())
        .groupBy(dimensions)
        .agg(F.count("*").alias("rows"), sum_finite_costs().alias("cost"))
    )
    return (
        base_agg.cube(dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("rows").alias("treatments"),
            F.sum("cost").alias("revenue"),
        )
        .select("total_level", *dimensions, "treatments", "revenue")
    )


@job
def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per unit and month, with the previous calendar month's revenue and the year-to-date total."""
    monthly = (
        CleanedRecords.open(spark, data_dir)
        .treatments(encounter=["hospital_unit"])
        .filter(is_billable() & has_finite_cost() & F.col("procedure_date").isNotNull())
        .groupBy(
            "hospital_unit", F.trunc("procedure_date", "month").alias("month_start")
        )
        .agg(F.sum("cost").alias("revenue"))
    )
    year = F.year("month_start")
    prev_month_window = (
        Window.partitionBy("hospital_unit")
        .orderBy(year * 12 + F.month("month_start"))
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("hospital_unit", year).orderBy("month_start")
    return monthly.withColumns(
        {
            "previous_revenue": F.sum("revenue").over(prev_month_window),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


@job
def patient_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billed patients by descending total cost, with their cumulative share of revenue."""
    patient_totals = (
        CleanedRecords.open(spark, data_dir)
        .treatments(encounter=["patient_id"])
        .filter(is_billable() & has_billable_cost())
        .groupBy("patient_id")
        .agg(F.sum(F.floor(F.col("cost") * 100 + 0.5)).alias("billed_cents"))
        .filter(F.col("billed_cents") > 0)
    )
    ranked = apply_split_window(
        patient_totals,
        keys=[],
        order=[F.desc("billed_cents"), "patient_id"],
        cost_rank=running_sum(F.lit(1)),
        cents_so_far=running_sum("billed_cents"),
        all_cents=total("billed_cents"),
    )
    share = F.col("cents_so_far") / F.col("all_cents")
    return ranked.select(
        "patient_id", "billed_cents", "cost_rank", share.alias("cumulative_share")
    )


@job
def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile cost of completed treatments per procedure and unit."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "cost", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        CleanedRecords.open(spark, data_dir)
        .treatments(encounter=["hospital_unit"])
        .filter(is_billable() & has_finite_cost())
        .groupBy("procedure_name", "hospital_unit")
        .agg(
            F.count("*").alias("treatments"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )
