"""Streaming data quality checks and KPIs for the treatment feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.catalog import job
from wardhouse.concurrency import run_concurrently
from wardhouse.datasets import CANCELLED, COMPLETED, TREATMENTS
from wardhouse.functions import utc
from wardhouse.functions.clinical import has_finite_cost, has_status
from wardhouse.layers.gates import first_failed_rule
from wardhouse.operators.dedup import latest_per_key
from wardhouse.operators.frames import union_all
from wardhouse.sources.batch_log import BatchLog
from wardhouse.sources.extracts import VERSION_COLUMNS
from wardhouse.sources.lake import BRONZE, GOLD, QUARANTINE, Lake
from wardhouse.sources.scratch import Snapshot
from wardhouse.streaming.runtime import replay
from wardhouse.streaming.state import KeyedHistoryStore, RollingTable

ACCEPTED = "accepted"
LATE_AFTER_SECONDS = utc.SECONDS_PER_HOUR
MESSAGES = "treatment_updates"
QUALITY_COUNTS = "treatment_feed_quality"
LIVE_KPIS = "live_treatment_kpis"
# IEEE 754 double precision: significand bits and the base-2 exponent of the smallest subnormal value.
_MANTISSA_BITS, _LEAST_EXPONENT = 53, -1074


def monitor_quality(lake: Lake, messages: DataFrame) -> DataStreamWriter:
    """Route deduplicated messages to Bronze or quarantine, and log each batch's counts by received date and outcome."""
    is_late = (
        utc.micros_between("changed_at", "received_at")
        > LATE_AFTER_SECONDS * utc.MICROS_PER_SECOND
    )
    is_valid = F.col("reason").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = Snapshot(
            batch_df.withColumn("reason", first_failed_rule(TREATMENTS))
        )
        counts = validated.rows.groupBy(
            utc.date_of("received_at").alias("received_date"),
            F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome"),
        ).agg(
            F.count("*").alias("messages"), F.count_if(is_late).alias("late_messages")
        )
        run_concurrently(
            lake.spark,
            lambda: BatchLog(lake, BRONZE, MESSAGES).write(
                validated.rows.filter(is_valid).drop("reason"), batch_id
            ),
            lambda: BatchLog(lake, QUARANTINE, MESSAGES).write(
                validated.rows.filter(~is_valid), batch_id
            ),
            lambda: BatchLog(lake, GOLD, QUALITY_COUNTS).write(counts, batch_id),
        )
        validated.release()

    return messages.dropDuplicates(["update_id"]).writeStream.foreachBatch(
        process_batch
    )


def daily_quality(lake: Lake) -> DataFrame:
    """Aggregate the per-batch counts logged by ``monitor_quality`` by received date and outcome."""
    return (
        BatchLog(lake, GOLD, QUALITY_COUNTS)
        .read()
        .groupBy("received_date", "outcome")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("late_messages").alias("late_messages"),
        )
    )


def refresh_kpis(lake: Lake, messages: DataFrame) -> DataStreamWriter:
    """Maintain running totals per procedure, and rebuild the small KPI table from them after every batch.

    Each batch looks up stored versions only for the treatments it contains. It retracts those from the totals and adds
    the latest versions, which avoids reprocessing the full feed history.
    """
    key = TREATMENTS.key
    versions = KeyedHistoryStore(lake, "treatment_versions", key)
    totals = RollingTable(lake, "treatment_totals")

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return latest_per_key(df, key, VERSION_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = Snapshot(get_latest_versions(batch_df))
        existing = Snapshot(
            get_latest_versions(
                versions.about(incoming.rows, batch_id, batch_df.schema)
            )
        )
        deltas = [
            _compute_deltas(existing.rows, -1),
            _compute_deltas(
                get_latest_versions(existing.rows.unionByName(incoming.rows)), 1
            ),
        ]
        updated_totals = (
            union_all([totals.before(batch_id, deltas[0].schema), *deltas])
            .groupBy("procedure_name", "status", "exponent")
            .agg(F.sum("treatments").alias("treatments"), F.sum("units").alias("units"))
            .filter(F.col("treatments") > 0)
        )
        run_concurrently(
            lake.spark,
            lambda: lake.write(
                GOLD, LIVE_KPIS, _compute_kpis(totals.write(updated_totals, batch_id))
            ),
            lambda: versions.add(incoming.rows, batch_id, get_latest_versions),
        )
        incoming.release()
        existing.release()

    return messages.select(
        key, *VERSION_COLUMNS, "procedure_name", "status", "cost"
    ).writeStream.foreachBatch(process_batch)


def _compute_deltas(treatments: DataFrame, sign: int) -> DataFrame:
    """Compute each treatment's delta to the running totals. ``sign`` is 1 to add it or -1 to retract it.

    Each cost is encoded as ``units * 2**exponent`` with integer ``units``. Integer sums are exact, so retracting a
    superseded cost leaves no floating-point rounding error, regardless of its magnitude.
    """
    magnitude = F.floor(F.log2(F.abs("cost")))
    exponent = F.when(
        has_finite_cost(),
        F.greatest(magnitude - _MANTISSA_BITS, F.lit(_LEAST_EXPONENT)),
    )
    return treatments.select(
        "procedure_name",
        F.when(F.col("status").isin(COMPLETED, CANCELLED), F.col("status")).alias(
            "status"
        ),
        exponent.alias("exponent"),
        F.lit(sign).cast("long").alias("treatments"),
        (sign * F.col("cost") / F.pow(2.0, exponent))
        .cast("long")
        .cast("decimal(38, 0)")
        .alias("units"),
    )


def _compute_kpis(totals: DataFrame) -> DataFrame:
    def sum_cost(status: str) -> Column:
        return F.sum(
            F.when(
                has_status(status),
                F.col("units").cast("double") * F.pow(2.0, "exponent"),
            )
        )

    cancelled_count = F.sum(
        F.when(has_status(CANCELLED), F.col("treatments")).otherwise(0)
    )
    return totals.groupBy("procedure_name").agg(
        F.sum("treatments").alias("total_treatments"),
        cancelled_count.alias("cancelled_count"),
        (cancelled_count / F.sum("treatments")).alias("cancellation_rate"),
        sum_cost(COMPLETED).alias("total_cost"),
        sum_cost(CANCELLED).alias("revenue_lost"),
    )


def live_kpis(lake: Lake) -> DataFrame:
    """Read the Gold table written by ``refresh_kpis``."""
    return lake.read(GOLD, LIVE_KPIS)


@job
def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, output: str | None = None, waves: int = 2
) -> DataFrame:
    """Validate the treatment stream and count total and late messages by received date and outcome."""
    lake = Lake.at(spark, output)
    replay(lake, data_dir, monitor_quality, [TREATMENTS], waves)
    return daily_quality(lake)


@job
def stream_treatment_kpis(
    spark: SparkSession, data_dir: str, *, output: str | None = None, waves: int = 2
) -> DataFrame:
    """Update cost, cancellation rate and lost revenue per procedure as treatment statuses and costs change."""
    lake = Lake.at(spark, output)
    replay(lake, data_dir, refresh_kpis, [TREATMENTS], waves)
    return live_kpis(lake)
