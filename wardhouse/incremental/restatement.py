"""Reconcile revenue reported from the extracts with revenue restated after applying the update feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import ENCOUNTERS, PATIENTS, TREATMENTS, Dataset
from wardhouse.functions.clinical import has_finite_cost, is_billable
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.dedup import latest_per_key
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.extracts import VERSION_COLUMNS, read_feed
from wardhouse.sources.lake import GOLD, Lake
from wardhouse.sources.scratch import Snapshot, materialize

# Sign of each measure in the bridge from reported to restated revenue. Each cell's signed sum must be zero.
SIGNS = {
    "reported": 1,
    "added": 1,
    "reversed": -1,
    "moved_in": 1,
    "moved_out": -1,
    "repriced": 1,
    "restated": -1,
}
_ROUNDING_TOLERANCE = 1e-9
_COLUMNS = {
    PATIENTS: ["patient_id"],
    ENCOUNTERS: ["encounter_id", "patient_id", "hospital_unit"],
    TREATMENTS: ["treatment_id", "encounter_id", "procedure_date", "cost", "status"],
}


def _select_bookings(treatments: DataFrame, alias: str) -> DataFrame:
    """Select billable treatments with a finite cost, with ``cell`` (hospital unit, month) and ``cost`` in a struct."""
    cell = F.struct(
        "hospital_unit", F.trunc("procedure_date", "month").alias("month_start")
    )
    booking = F.struct(cell.alias("cell"), "cost").alias(alias)
    return treatments.filter(is_billable() & has_finite_cost()).select(
        TREATMENTS.key, booking
    )


def _get_latest_treatments(
    spark: SparkSession, data_dir: str, records: CleanedRecords
) -> DataFrame:
    """Return the latest treatments whose latest encounter has a matching patient, with that encounter's unit."""

    def get_latest_records(dataset: Dataset) -> DataFrame:
        updates = read_feed(spark, data_dir, dataset).select(
            *_COLUMNS[dataset], *VERSION_COLUMNS
        )
        versions = union_all([records.unique(dataset, *_COLUMNS[dataset]), updates])
        return materialize(
            latest_per_key(versions, dataset.key, VERSION_COLUMNS).drop(
                *VERSION_COLUMNS
            )
        )

    patients, encounters, treatments = map_concurrently(
        spark, get_latest_records, _COLUMNS
    )
    valid_encounters = lookup_join(
        encounters,
        patients,
        PATIENTS.key,
        "semi",
        hot=HotKeys.of(encounters, PATIENTS.key, ENCOUNTERS.key),
    )
    return lookup_join(
        treatments,
        valid_encounters,
        ENCOUNTERS.key,
        hot=HotKeys.of(treatments, ENCOUNTERS.key, TREATMENTS.key),
    )


def build_revenue_bridge(bookings: DataFrame) -> DataFrame:
    """Aggregate ``old`` and ``new`` bookings by unit, month and change type. Raise if any totals do not reconcile."""
    old, new = F.col("old"), F.col("new")
    has_moved = old["cell"] != new["cell"]

    def build_entry(booking: Column, **measures: Column) -> Column:
        amounts = [measures.get(name, F.lit(0.0)).alias(name) for name in SIGNS]
        return F.when(
            booking.isNotNull(), F.struct(booking["cell"].alias("cell"), *amounts)
        )

    old_cost, new_cost = old["cost"], new["cost"]
    entries = F.array(
        build_entry(
            old,
            reported=old_cost,
            reversed=F.when(new.isNull(), old_cost),
            moved_out=F.when(has_moved, old_cost),
        ),
        build_entry(
            new,
            restated=new_cost,
            added=F.when(old.isNull(), new_cost),
            moved_in=F.when(has_moved, new_cost),
        ),
        build_entry(new, repriced=F.when(~has_moved, new_cost - old_cost)),
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in SIGNS]
    volume = F.sum(F.abs("reported") + F.abs("restated")).alias("volume")
    bridge_df = (
        bookings.select(F.inline(F.array_compact(entries)))
        .groupBy("cell")
        .agg(*sums, volume)
    )
    residual = sum(sign * F.col(name) for name, sign in SIGNS.items())
    snapshot = Snapshot(
        bridge_df,
        unexplained=F.count_if(F.abs(residual) > _ROUNDING_TOLERANCE * F.col("volume")),
    )
    if unreconciled_count := snapshot.metrics["unexplained"]:
        raise ArithmeticError(
            f"in {unreconciled_count} cells the causes do not add up to the change in revenue"
        )
    return snapshot.rows.select("cell.*", *SIGNS)


@job
def revenue_restatement(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report revenue per unit and month before and after applying all three feeds, with the variance by change type.

    Treatments are ``added`` or ``reversed`` if booked only after or only before the updates, ``moved_in`` and
    ``moved_out`` if their unit or month changed, and ``repriced`` otherwise. Each changed booking is written with its
    old and new unit, month and cost.
    """
    records = CleanedRecords.open(spark, data_dir)
    reported_df = _select_bookings(
        records.treatments(encounter=["hospital_unit"]), "old"
    )
    restated_df = _select_bookings(
        _get_latest_treatments(spark, data_dir, records), "new"
    )
    bookings = Snapshot(reported_df.join(restated_df, TREATMENTS.key, "full"))
    changed_df = bookings.rows.filter(~F.col("old").eqNullSafe(F.col("new")))
    Lake.at(spark, output).write(GOLD, "restated_bookings", changed_df)
    bridge_df = build_revenue_bridge(bookings.rows)
    bookings.release()
    return bridge_df
