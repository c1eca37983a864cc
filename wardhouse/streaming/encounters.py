"""Streaming arrival counts, patient enrichment and overdue alerts for the encounter feed.

Spark disables adaptive query execution (AQE) in stateful streaming queries. The queries here that perform joins
therefore keep their state in lake tables, so that skewed patient or encounter keys can still be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.analytics.census import build_encounter_intervals
from wardhouse.catalog import job
from wardhouse.concurrency import run_concurrently
from wardhouse.datasets import EMERGENCY, ENCOUNTERS, PATIENTS
from wardhouse.functions import utc
from wardhouse.layers.bronze import conform_to_schema
from wardhouse.layers.gold import dim_patient
from wardhouse.operators.joins import HotKeys, flag_matches, filter_by_batch_keys
from wardhouse.sources.batch_log import BatchLog
from wardhouse.sources.extracts import VERSION_COLUMNS
from wardhouse.sources.lake import GOLD, Lake
from wardhouse.sources.scratch import Snapshot
from wardhouse.streaming.runtime import replay
from wardhouse.streaming.state import KeyedHistoryStore, RollingTable

OVERDUE_AFTER_SECONDS = 48 * utc.SECONDS_PER_HOUR
PATIENT_DETAIL_COLUMNS = ("gender", "date_of_birth", "insurance_type")
HOURLY_ARRIVALS = "hourly_arrivals"
ENRICHED = "enriched_encounter_updates"
OVERDUE = "overdue_encounters"


def count_arrivals(lake: Lake, messages: DataFrame) -> DataStreamWriter:
    """Count distinct encounters and distinct emergency encounters per hour and hospital unit.

    Structured Streaming does not support distinct aggregations. Each message is exploded into one row per metric it
    contributes to, and those rows are deduplicated before counting.
    """
    group_columns = ["hour_start", "hospital_unit"]
    emergency_flags = F.when(
        F.col("encounter_type") == EMERGENCY, F.lit([False, True])
    ).otherwise(F.lit([False]))
    exploded = conform_to_schema(messages, ENCOUNTERS).select(
        utc.hour_of("encounter_timestamp").alias("hour_start"),
        "hospital_unit",
        "encounter_id",
        F.explode(emergency_flags).alias("as_emergency"),
    )
    counts = (
        exploded.dropna(subset=["hour_start", "encounter_id"])
        .dropDuplicates()
        .groupBy(group_columns)
        .agg(
            F.count_if(~F.col("as_emergency")).alias("encounters"),
            F.count_if("as_emergency").alias("emergencies"),
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.write(GOLD, HOURLY_ARRIVALS, batch_df)

    return counts.writeStream.outputMode("complete").foreachBatch(process_batch)


def hourly_arrivals(lake: Lake) -> DataFrame:
    """Read the Gold table written by ``count_arrivals``."""
    return lake.read(GOLD, HOURLY_ARRIVALS)


def enrich(lake: Lake, messages: DataFrame) -> DataStreamWriter:
    """Deduplicate messages, enrich them from the patient dimension and append them to Gold."""
    enriched_log = BatchLog(lake, GOLD, ENRICHED)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        patient_dim = lake.read(GOLD, "dim_patient", PATIENTS.schema).select(
            PATIENTS.key, *PATIENT_DETAIL_COLUMNS
        )
        patients = filter_by_batch_keys(patient_dim, batch_df, PATIENTS.key)
        new_rows = enriched_log.unseen(batch_df, batch_id)
        hot_keys = HotKeys.of(batch_df, PATIENTS.key, "update_id")
        enriched = flag_matches(
            new_rows, patients, PATIENTS.key, "patient_known", hot=hot_keys
        )
        enriched_log.write(
            enriched.select(
                *batch_df.columns, "patient_known", *PATIENT_DETAIL_COLUMNS
            ),
            batch_id,
        )

    return messages.select(
        "update_id", "encounter_id", "patient_id", "status"
    ).writeStream.foreachBatch(process_batch)


def enriched_messages(lake: Lake) -> DataFrame:
    """Read the Gold table written by ``enrich``."""
    return BatchLog(lake, GOLD, ENRICHED).read()


def watch_overdue(lake: Lake, messages: DataFrame) -> DataStreamWriter:
    """Maintain a table of overdue encounters, open or closed, using the feed's latest event time as the current time.

    A late message can move an encounter's start or end in either direction, so the interval of each encounter in a
    batch is recomputed from its status history. Open or overdue intervals are stored in a watch list, and only that
    list is rechecked as event time advances. The cost of a batch therefore scales with its own encounters and the
    watch list, not with the full feed history.
    """
    history = KeyedHistoryStore(
        lake, "encounter_statuses", ENCOUNTERS.key, spread_by="update_id"
    )
    watch_list = RollingTable(lake, "watched_encounters")
    event_time_state = RollingTable(lake, "encounter_clock")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = Snapshot(batch_df.select(ENCOUNTERS.key).dropna().distinct())
        statuses = Snapshot(
            batch_df.unionByName(
                history.about(batch_keys.rows, batch_id, batch_df.schema)
            )
        )
        candidates = build_encounter_intervals(statuses.rows).filter(
            F.col("closed_at").isNull() | _is_overdue(F.col("closed_at"))
        )
        unchanged = watch_list.before(batch_id, candidates.schema).join(
            batch_keys.rows, ENCOUNTERS.key, "anti"
        )
        times = batch_df.select("changed_at")
        max_time = times.union(event_time_state.before(batch_id, times.schema)).agg(
            F.max("changed_at").alias("changed_at")
        )
        watched_intervals, stored_max_time, _ = run_concurrently(
            lake.spark,
            lambda: watch_list.write(candidates.unionByName(unchanged), batch_id),
            lambda: event_time_state.write(max_time, batch_id),
            lambda: history.add(
                batch_df.dropna(subset=ENCOUNTERS.key),
                batch_id,
                lambda df: df.distinct(),
            ),
        )
        end = F.coalesce("closed_at", stored_max_time.agg(F.max("changed_at")).scalar())
        alerts = watched_intervals.filter(_is_overdue(end)).withColumn(
            "open_seconds", utc.seconds_between("opened_at", end)
        )
        lake.write(GOLD, OVERDUE, alerts)
        batch_keys.release()
        statuses.release()

    return messages.select(
        ENCOUNTERS.key, "status", *VERSION_COLUMNS
    ).writeStream.foreachBatch(process_batch)


def overdue_alerts(lake: Lake) -> DataFrame:
    """Read the Gold table written by ``watch_overdue``."""
    return lake.read(GOLD, OVERDUE)


def _is_overdue(end: Column) -> Column:
    return (
        utc.micros_between("opened_at", end)
        > OVERDUE_AFTER_SECONDS * utc.MICROS_PER_SECOND
    )


@job
def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, *, output: str | None = None, waves: int = 2
) -> DataFrame:
    """Count distinct encounters and emergencies per unit and event-time hour, including all late-arriving data."""
    lake = Lake.at(spark, output)
    replay(lake, data_dir, count_arrivals, [ENCOUNTERS], waves)
    return hourly_arrivals(lake)


@job
def stream_enrich_encounters(
    spark: SparkSession, data_dir: str, *, output: str | None = None, waves: int = 2
) -> DataFrame:
    """Join incoming encounter messages to the patient dimension to flag known patients and add their details."""
    lake = Lake.at(spark, output)
    dim_patient(spark, data_dir, output=lake.root)
    replay(lake, data_dir, enrich, [ENCOUNTERS], waves)
    return enriched_messages(lake)


@job
def stream_overdue_encounters(
    spark: SparkSession, data_dir: str, *, output: str | None = None, waves: int = 2
) -> DataFrame:
    """Alert on encounters in progress for more than 48 hours; a late closing message corrects or retracts an alert."""
    lake = Lake.at(spark, output)
    replay(lake, data_dir, watch_overdue, [ENCOUNTERS], waves)
    return overdue_alerts(lake)
