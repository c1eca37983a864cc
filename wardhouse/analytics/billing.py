"""Reports that select treatments for billing review or audit."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import CANCELLED, TREATMENTS
from wardhouse.functions.clinical import has_finite_cost, is_billable, has_billable_cost
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.dedup import top_k_per_key
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.operators.ranks import exact_quantiles
from wardhouse.sources.scratch import materialize

# Treatments that match on these columns are duplicates of the same charge.
DUPLICATE_CHARGE_KEY = ("encounter_id", "procedure_name", "procedure_date", "cost")


@job
def billing_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable treatments that belong to a cancelled encounter, lack a valid cost or duplicate another charge.

    Each duplicate references the minimum treatment ID in its group, which requires one aggregation and one lookup
    join instead of a pairwise comparison.
    """
    records = CleanedRecords.open(spark, data_dir)
    duplicate_charges_df = (
        records.unique(TREATMENTS)
        .filter(is_billable() & has_billable_cost())
        .groupBy(*DUPLICATE_CHARGE_KEY)
        .agg(F.min("treatment_id").alias("first_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    billable_df = records.treatments(encounter=["status"]).filter(is_billable())
    hot_keys = HotKeys.of(
        records.source(TREATMENTS), DUPLICATE_CHARGE_KEY, TREATMENTS.key
    )
    flagged_df = lookup_join(
        billable_df, duplicate_charges_df, DUPLICATE_CHARGE_KEY, "left", hot=hot_keys
    ).select(
        "treatment_id",
        "encounter_id",
        F.col("encounter_status").eqNullSafe(CANCELLED).alias("in_cancelled_encounter"),
        (~has_billable_cost()).alias("unpriced"),
        F.nullif("first_id", "treatment_id").alias("duplicate_of"),
    )
    return flagged_df.filter(
        F.col("in_cancelled_encounter")
        | F.col("unpriced")
        | F.col("duplicate_of").isNotNull()
    )


@job
def billing_audit_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 25, seed: int = 42
) -> DataFrame:
    """Return a sample of billable treatments, stratified by unit and procedure, with sampling weights.

    The treatments with the lowest SHA-256 of ``<seed>:<treatment_id>`` in each stratum are selected, so the sample
    is reproducible.
    """
    stratum_cols = ["hospital_unit", "procedure_name"]
    treatments_df = CleanedRecords.open(spark, data_dir).treatments(
        encounter=["hospital_unit"]
    )
    population_df = materialize(
        treatments_df.filter(is_billable()).select(
            "treatment_id", *stratum_cols, "cost"
        )
    )
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), "treatment_id"), 256)
    sample_df = top_k_per_key(
        population_df, stratum_cols, [sample_hash], per_stratum, "place"
    ).drop("place")
    stratum_sizes_df = population_df.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return lookup_join(
        sample_df, stratum_sizes_df, stratum_cols, nulls_match=True
    ).withColumn("weight", weight)


@job
def cost_outliers(
    spark: SparkSession, data_dir: str, *, fence: float = 3.0
) -> DataFrame:
    """Return treatments whose cost is more than ``fence`` interquartile ranges outside their procedure's quartiles."""
    treatments_df = CleanedRecords.open(spark, data_dir).treatments(
        "treatment_id", "procedure_name", "cost"
    )
    costs_df = materialize(treatments_df.filter(has_finite_cost()))
    # Materialize the quartiles so Spark knows they are small enough to broadcast, avoiding a shuffle of the costs.
    quartiles_df = materialize(
        exact_quantiles(
            costs_df, ["procedure_name"], "cost", q1=Fraction(1, 4), q3=Fraction(3, 4)
        )
    )
    cost = F.col("cost")
    q1 = F.col("q1")
    q3 = F.col("q3")
    outlier_side = F.when(cost < q1 - fence * (q3 - q1), "low").when(
        cost > q3 + fence * (q3 - q1), "high"
    )
    return (
        lookup_join(costs_df, quartiles_df, "procedure_name", nulls_match=True)
        .withColumn("side", outlier_side)
        .dropna(subset="side")
    )
