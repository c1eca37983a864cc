"""Forecast daily encounters for staffing.

A forecast is the product of a recent level, a weekday factor and a damped trend. The level is estimated per series.
Weekday factors of sparse series are shrunk towards the pooled profile of their encounter type, and the trend is
hospital-wide, because low daily counts are too noisy to estimate either.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.functions import utc
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import Snapshot

SERIES_KEYS = ["hospital_unit", "encounter_type"]
# Both windows span whole weeks, so that every weekday is weighted equally.
LEVEL_DAYS = 28
PROFILE_DAYS = 182
# Prior weight of the encounter type's pooled weekday profile, as a pseudo-count of encounters.
POOLED_WEIGHT = 500
TREND_DAMPING = 0.5
MAX_GROWTH = 0.1


def forecast_demand(encounters: DataFrame, start: date, days: int) -> DataFrame:
    """Return forecast and actual counts per series for ``days`` days, fitted on the encounters before ``start``."""
    offset = F.col("offset")

    def count_in_window(
        start_offset: int, end_offset: int, condition: Column | bool = True
    ) -> Column:
        return F.sum(
            F.when(
                (offset >= start_offset) & (offset < end_offset) & condition,
                F.col("count"),
            ).otherwise(0)
        )

    grouped = encounters.groupBy(
        *SERIES_KEYS,
        F.datediff(utc.date_of("encounter_timestamp"), F.lit(start)).alias("offset"),
    )
    daily_counts = Snapshot(
        grouped.count(),
        recent=count_in_window(-LEVEL_DAYS, 0),
        before=count_in_window(-2 * LEVEL_DAYS, -LEVEL_DAYS),
    )
    history_df = daily_counts.rows.filter(offset < 0)

    weekday_counts = F.array(
        *[
            count_in_window(-PROFILE_DAYS, 0, F.pmod(offset, 7) == weekday)
            for weekday in range(7)
        ]
    )
    series_stats = history_df.groupBy(SERIES_KEYS).agg(
        (count_in_window(-LEVEL_DAYS, 0) / LEVEL_DAYS).alias("level"),
        weekday_counts.alias("own"),
        count_in_window(-PROFILE_DAYS, 0).alias("own_total"),
    )
    pooled_stats = history_df.groupBy("encounter_type").agg(
        weekday_counts.alias("pooled"),
        count_in_window(-PROFILE_DAYS, 0).alias("pooled_total"),
    )
    pooled_share = (F.col("pooled")[offset % 7] + 1) / (F.col("pooled_total") + 7)
    weekday_share = (F.col("own")[offset % 7] + POOLED_WEIGHT * pooled_share) / (
        F.col("own_total") + POOLED_WEIGHT
    )
    trend = F.pow(
        1 + _compute_growth_rate(**daily_counts.metrics),
        TREND_DAMPING * (offset / LEVEL_DAYS + 0.5),
    )

    horizon_df = lookup_join(
        series_stats, pooled_stats, "encounter_type", nulls_match=True
    ).withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    return lookup_join(
        horizon_df,
        daily_counts.rows,
        [*SERIES_KEYS, "offset"],
        "left",
        nulls_match=True,
    ).select(
        *SERIES_KEYS,
        F.date_add(F.lit(start), offset).alias("forecast_date"),
        F.zeroifnull("count").alias("actual"),
        (F.col("level") * 7 * weekday_share * trend).alias("forecast"),
    )


def _compute_growth_rate(recent: int | None, before: int | None) -> float:
    return max(-MAX_GROWTH, min(MAX_GROWTH, recent / before - 1)) if before else 0.0


@job
def unit_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily encounters by unit and encounter type for the coming weeks, alongside the actual counts."""
    return forecast_demand(
        CleanedRecords.open(spark, data_dir).encounters(
            *SERIES_KEYS, "encounter_timestamp"
        ),
        start,
        days,
    )
