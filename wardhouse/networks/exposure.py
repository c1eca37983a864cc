"""Contact tracing through sessions. A session is one doctor's encounters on one day."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import run_concurrently
from wardhouse.datasets import ENCOUNTERS
from wardhouse.functions import utc
from wardhouse.functions.clinical import is_visit
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.joins import HotKeys, flag_matches, lookup_join
from wardhouse.sources.scratch import Snapshot, materialize

_SESSION = ["doctor_id", "day"]
_PATIENT_SLOT = ["patient_id", "slot"]


def build_attendances(
    visits: DataFrame, contagious_days: int, hot_patients: HotKeys
) -> DataFrame:
    """Return one row per patient and session, with ``exposed`` set if the patient was a case in that session.

    ``may_bring`` and ``may_take`` are false when the patient has no other session within ``contagious_days`` before
    or after, respectively, so no exposure chain can enter or leave through that attendance. Hot patient keys are
    salted across tasks and always have both flags set.
    """
    partition_cols = ["patient_id", "is_busy", "_salt"]
    window = Window.partitionBy(partition_cols).orderBy("day")
    gaps = {
        "may_bring": F.datediff("day", F.lag("day").over(window)),
        "may_take": F.datediff(F.lead("day").over(window), "day"),
    }
    hot_patient_ids = F.broadcast(hot_patients.parts.select("patient_id"))
    return (
        flag_matches(
            hot_patients.salted(visits), hot_patient_ids, "patient_id", "is_busy"
        )
        .repartition(*partition_cols)
        .groupBy(*partition_cols, *_SESSION)
        .agg(F.bool_or("exposed").alias("exposed"))
        .withColumns(
            {
                flag: F.col("is_busy") | (gap <= contagious_days).eqNullSafe(True)
                for flag, gap in gaps.items()
            }
        )
        .drop("is_busy", "_salt")
    )


def trace(attendances: DataFrame, contagious_days: int) -> DataFrame:
    """Return each reachable patient's shortest distance from a session with a case, and the first day at that distance.

    ``attendances`` comes from ``build_attendances``. The breadth-first search reads only attendances through which a
    chain can enter or leave a session; the rest get their session's distance at the end. Each iteration materializes
    its sessions and their carriers. Once these are small Spark broadcasts them, so late iterations shuffle very little.
    """
    all_attendances = materialize(attendances)
    slot = F.floor(F.unix_date("day") / contagious_days).alias("slot")

    def build_edges(
        flag_col: str, keys: list[str], spread_by: list[str]
    ) -> tuple[Snapshot, HotKeys]:
        edges = Snapshot(
            all_attendances.filter(flag_col).select("patient_id", *_SESSION, slot)
        )
        return edges, HotKeys.of(edges.rows, keys, spread_by).stored()

    (out_edges, hot_sessions), (in_edges, hot_patients) = run_concurrently(
        all_attendances.sparkSession,
        lambda: build_edges("may_take", _SESSION, ["patient_id"]),
        lambda: build_edges("may_bring", _PATIENT_SLOT, _SESSION),
    )
    frontier = all_attendances.filter("exposed")
    levels = []
    visited = None
    to_release = [out_edges, in_edges]
    while True:
        sessions = Snapshot(
            frontier.select(_SESSION)
            .distinct()
            .withColumn("distance", F.lit(len(levels)))
        )
        unvisited = sessions.rows.select(_SESSION)
        if levels:
            unvisited = unvisited.join(
                visited.join(unvisited, _SESSION, "semi"), _SESSION, "anti"
            )
        visited = sessions.with_rows_of(levels)
        levels.append(sessions)
        exposures = lookup_join(
            out_edges.rows, unvisited, _SESSION, "semi", hot=hot_sessions
        )
        carriers = Snapshot(_summarize_exposures_by_slot(exposures), count=F.count("*"))
        to_release.append(carriers)
        if not carriers.metrics["count"]:
            break
        candidates = lookup_join(
            in_edges.rows, carriers.rows, _PATIENT_SLOT, hot=hot_patients
        )
        is_recent = F.datediff("day", "last_before_slot") <= contagious_days
        frontier = candidates.filter(
            (F.col("first_in_slot") < F.col("day")) | is_recent
        )
    for snapshot in to_release:
        snapshot.release()
    distances = visited.groupBy(_SESSION).agg(F.min("distance").alias("distance"))
    reachable = lookup_join(
        all_attendances,
        distances,
        _SESSION,
        hot=HotKeys.of(all_attendances, _SESSION, "patient_id"),
    )
    nearest = F.min(F.struct("distance", "day"))
    return reachable.groupBy("patient_id").agg(
        nearest["distance"].alias("distance"), nearest["day"].alias("exposed_on")
    )


def _summarize_exposures_by_slot(exposures: DataFrame) -> DataFrame:
    """Return the first exposure in each patient's time slot and the last exposure in the previous slot.

    A slot spans one contagious period, so no other exposure can affect an attendance in it. This avoids a self-join
    of each patient's attendances.
    """
    slot_offset = F.col("ahead")
    return (
        exposures.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("patient_id", (F.col("slot") + slot_offset).alias("slot"))
        .agg(
            F.min(F.when(slot_offset == 0, F.col("day"))).alias("first_in_slot"),
            F.max(F.when(slot_offset == 1, F.col("day"))).alias("last_before_slot"),
        )
    )


@job
def exposure_chains(
    spark: SparkSession,
    data_dir: str,
    *,
    diagnosis: str = "COVID-19",
    contagious_days: int = 14,
) -> DataFrame:
    """Find patients potentially exposed to an infection, with the exposure date and distance in sessions from a case.

    Sessions with a case have ``distance`` 0. An exposed patient propagates the exposure to any session they attend in
    the following ``contagious_days``. Patients not reached by any chain are omitted.
    """
    records = CleanedRecords.open(spark, data_dir).with_unknown_patients()
    day = utc.date_of("encounter_timestamp")
    is_case = F.col("diagnosis").eqNullSafe(diagnosis)
    visits = (
        records.encounters()
        .filter(is_visit() & F.col("doctor_id").isNotNull())
        .select("patient_id", "doctor_id", day.alias("day"), is_case.alias("exposed"))
    )
    hot_patients = replace(
        records.busy_parents(ENCOUNTERS), spread_by=_SESSION
    ).stored()
    return trace(
        build_attendances(visits, contagious_days, hot_patients), contagious_days
    )
