"""Concurrent encounter counts, derived from the status messages in the encounter feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import CANCELLED, COMPLETED, ENCOUNTERS, IN_PROGRESS
from wardhouse.functions import utc
from wardhouse.functions.clinical import has_status
from wardhouse.operators.dedup import top_k_per_key
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.extracts import VERSION_COLUMNS, read_feed


def build_encounter_intervals(messages: DataFrame, *opening_columns: str) -> DataFrame:
    """Return each encounter's open and close timestamps, plus the given columns from its opening message.

    An encounter opens at its first IN_PROGRESS message and closes at the first COMPLETED or CANCELLED message at or
    after that time. ``closed_at`` is null if it is still open. Encounters that never open are excluded.
    """
    messages = messages.dropna(subset="encounter_id")
    open_events = top_k_per_key(
        messages.filter(has_status(IN_PROGRESS)),
        ["encounter_id"],
        VERSION_COLUMNS,
        1,
        "_rank",
    ).select("encounter_id", F.col("changed_at").alias("opened_at"), *opening_columns)
    end_events = messages.filter(F.col("status").isin(COMPLETED, CANCELLED)).select(
        "encounter_id", *VERSION_COLUMNS
    )
    close_times = (
        lookup_join(
            end_events,
            open_events,
            "encounter_id",
            hot=HotKeys.of(end_events, "encounter_id", "update_id"),
        )
        .filter(F.col("changed_at") >= F.col("opened_at"))
        .groupBy("encounter_id")
        .agg(F.min("changed_at").alias("closed_at"))
    )
    return open_events.join(close_times, "encounter_id", "left")


def compute_daily_peaks(intervals: DataFrame) -> DataFrame:
    """Return the number of intervals opened and the peak concurrency at any open event, per unit and day.

    Days with no open event are omitted. The sweep line is partitioned by hour so that it runs in parallel. Each hour
    is reduced to its net change and relative peak, and a running sum over those rows gives its starting count.
    """
    is_open_event = F.col("event") == "opened_at"
    deltas = (
        intervals.unpivot("hospital_unit", ["opened_at", "closed_at"], "event", "at")
        .dropna(subset="at")
        .groupBy("hospital_unit", "at")
        .agg(
            F.count_if(is_open_event).alias("opened"),
            F.sum(F.when(is_open_event, 1).otherwise(-1)).alias("change"),
        )
        .withColumn("hour", utc.hour_of("at"))
    )
    hourly_stats = (
        deltas.withColumn(
            "rise",
            F.sum("change").over(
                Window.partitionBy("hospital_unit", "hour").orderBy("at")
            ),
        )
        .groupBy("hospital_unit", "hour")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("change").alias("change"),
            F.max(F.when(F.col("opened") > 0, F.col("rise"))).alias("rise"),
        )
    )
    open_at_hour_start = F.sum("change").over(
        Window.partitionBy("hospital_unit").orderBy("hour")
    ) - F.col("change")
    return (
        hourly_stats.withColumn("peak", open_at_hour_start + F.col("rise"))
        .filter(F.col("opened") > 0)
        .groupBy("hospital_unit", utc.date_of("hour").alias("census_date"))
        .agg(F.sum("opened").alias("opened"), F.max("peak").alias("peak_open"))
    )


@job
def unit_peak_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent encounters per unit and day, for bed and staff planning.

    ``opened`` counts the day's new encounters. ``peak_open`` is measured whenever an encounter opens, and includes
    encounters still open from earlier days.
    """
    return compute_daily_peaks(
        build_encounter_intervals(
            read_feed(spark, data_dir, ENCOUNTERS), "hospital_unit"
        )
    )
