"""Doctor referral and shared-care networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import COMPLETED, ENCOUNTERS
from wardhouse.functions.clinical import has_status
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.graphs import detect_communities, pagerank
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.operators.windows import lag, apply_split_window
from wardhouse.sources.scratch import materialize

# Total edge weight each patient contributes. Integer weights keep sums independent of aggregation order.
POINTS_PER_PATIENT = 1_000_000


def count_handoffs(encounters: DataFrame) -> DataFrame:
    """Count handoffs from doctor ``src`` to ``dst`` as ``weight``, over each patient's consecutive completed encounters."""
    order_by = ["encounter_timestamp", "encounter_id"]
    visits = encounters.filter(has_status(COMPLETED)).select(
        "patient_id", *order_by, F.col("doctor_id").alias("dst")
    )
    return (
        apply_split_window(visits.dropna(), ["patient_id"], order_by, src=lag("dst"))
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


@job
def doctor_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doctor's inbound and outbound handoff counts and PageRank in the handoff graph.

    Scores sum to one. A high score indicates a doctor who receives patients from other highly ranked doctors, and
    whose absence would have a wide impact.
    """
    edges = materialize(
        count_handoffs(CleanedRecords.open(spark, data_dir).encounters())
    )
    endpoints = edges.unpivot("weight", ["src", "dst"], "end", "doctor_id")
    totals = endpoints.groupBy("doctor_id").agg(
        F.sum(F.when(F.col("end") == "dst", F.col("weight")).otherwise(0)).alias(
            "handoffs_in"
        ),
        F.sum(F.when(F.col("end") == "src", F.col("weight")).otherwise(0)).alias(
            "handoffs_out"
        ),
    )
    return totals.join(
        pagerank(edges).withColumnRenamed("node", "doctor_id"), "doctor_id"
    )


def build_shared_care_edges(visits: DataFrame) -> DataFrame:
    """Build weighted edges from each patient's other doctors to their most-visited one, given ``visits`` per pair.

    This avoids the quadratic cost of linking every pair of a patient's doctors. Every patient contributes the same
    total weight, so a shared patient record linked to every doctor has negligible influence.
    """
    primary_doctors = visits.groupBy("patient_id").agg(
        F.min(
            F.struct(
                -F.col("visits"), F.xxhash64("patient_id", "doctor_id"), "doctor_id"
            )
        )["doctor_id"].alias("dst"),
        (F.count("*") - 1).alias("other_doctors"),
    )
    return (
        lookup_join(
            visits,
            primary_doctors,
            "patient_id",
            hot=HotKeys.of(visits, "patient_id", "doctor_id"),
        )
        .filter(F.col("doctor_id") != F.col("dst"))
        .groupBy(F.col("doctor_id").alias("src"), "dst")
        .agg(F.sum(F.ceil(POINTS_PER_PATIENT / F.col("other_doctors"))).alias("weight"))
    )


def detect_care_teams(visits: DataFrame, max_passes: int) -> DataFrame:
    """Return each doctor's community, community size, patient count and ``team_share`` from materialized ``visits``."""
    edges = materialize(build_shared_care_edges(visits))
    # Dampen the weights so that a few heavy edges cannot dominate a community and split it.
    labels = detect_communities(
        edges.withColumn("weight", F.ceil(F.sqrt("weight"))), max_passes=max_passes
    )
    labelled = edges
    for end in ("src", "dst"):
        labelled = lookup_join(
            labelled,
            labels.toDF(end, f"{end}_label"),
            end,
            hot=HotKeys.of(edges, end, ["src", "dst"]),
        )
    team_shares = (
        labelled.withColumn(
            "inside",
            F.when(F.col("src_label") == F.col("dst_label"), F.col("weight")).otherwise(
                0
            ),
        )
        .unpivot(["weight", "inside"], ["src", "dst"], "end", "doctor_id")
        .groupBy("doctor_id")
        .agg((F.sum("inside") / F.sum("weight")).alias("team_share"))
    )
    doctors = materialize(
        visits.groupBy("doctor_id")
        .agg(F.count("*").alias("patients"))
        .join(labels.toDF("doctor_id", "label"), "doctor_id", "left")
        .join(team_shares, "doctor_id", "left")
        .withColumn("label", F.coalesce("label", "doctor_id"))
    )
    teams = doctors.groupBy("label").agg(
        F.min("doctor_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(
        doctors, teams, "label", hot=HotKeys.of(doctors, "label", "doctor_id")
    ).select("doctor_id", "community_id", "community_size", "patients", "team_share")


@job
def doctor_communities(
    spark: SparkSession, data_dir: str, *, max_passes: int = 200
) -> DataFrame:
    """Group doctors into informal care teams by the patients they share.

    Each team is identified by its minimum doctor id. ``team_share`` is the fraction of a doctor's edge weight within
    the team; it is null for a doctor with no shared patients, who forms a team of one. At convergence no doctor is more
    strongly connected to another team than to their own. The job fails if it does not converge within ``max_passes``.
    """
    records = CleanedRecords.open(spark, data_dir)
    pairs = records.unique(ENCOUNTERS, "patient_id", "doctor_id").dropna()
    visits = pairs.groupBy("patient_id", "doctor_id").agg(F.count("*").alias("visits"))
    return detect_care_teams(
        materialize(records.of_known_patients(visits, spread_by="doctor_id")),
        max_passes,
    )
