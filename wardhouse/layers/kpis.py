"""The four KPI tables published with the Gold layer on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import CANCELLED, COMPLETED, Tables
from wardhouse.functions.clinical import (
    cancellation_metrics,
    sum_finite_costs,
    has_status,
)
from wardhouse.layers.records import CleanedRecords


def compute_encounter_counts(encounters: DataFrame) -> DataFrame:
    """Count encounters by unit and type, including cancelled ones so that totals match the fact table's row count."""
    return encounters.groupBy("hospital_unit", "encounter_type").agg(
        F.count("*").alias("total_encounters")
    )


def compute_treatment_costs(treatments: DataFrame) -> DataFrame:
    """Sum completed treatment costs per procedure. Procedures with no completed treatments are omitted."""
    return _sum_cost_by_procedure(treatments, COMPLETED, "total_cost")


def cancellation_rate(treatments: DataFrame) -> DataFrame:
    """Compute the cancellation rate per procedure. Null or invalid statuses count only towards the total."""
    return treatments.groupBy("procedure_name").agg(
        *cancellation_metrics("total_treatments")
    )


def compute_revenue_loss(treatments: DataFrame) -> DataFrame:
    """Sum cancelled treatment costs per procedure. Procedures with no cancelled treatments are omitted."""
    return _sum_cost_by_procedure(treatments, CANCELLED, "revenue_lost")


def _sum_cost_by_procedure(treatments: DataFrame, status: str, name: str) -> DataFrame:
    return (
        treatments.filter(has_status(status))
        .groupBy("procedure_name")
        .agg(sum_finite_costs().alias(name))
    )


def from_facts(encounters: DataFrame, treatments: DataFrame) -> Tables:
    """Build all four KPI tables, keyed by table name."""
    return {
        "kpi_encounter_counts": compute_encounter_counts(encounters),
        "kpi_treatment_costs": compute_treatment_costs(treatments),
        "kpi_cancellation_rate": cancellation_rate(treatments),
        "kpi_revenue_loss": compute_revenue_loss(treatments),
    }


@job
def kpi_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters of any status per hospital unit and encounter type."""
    return compute_encounter_counts(
        CleanedRecords.open(spark, data_dir).encounters(
            "hospital_unit", "encounter_type"
        )
    )


@job
def kpi_treatment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cost of completed treatments per procedure."""
    return compute_treatment_costs(CleanedRecords.open(spark, data_dir).treatments())


@job
def kpi_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment cancellation rate per procedure."""
    return cancellation_rate(CleanedRecords.open(spark, data_dir).treatments())


@job
def kpi_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost to cancelled treatments per procedure."""
    return compute_revenue_loss(CleanedRecords.open(spark, data_dir).treatments())
