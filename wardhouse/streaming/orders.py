"""Stream-stream join of treatment orders to encounter opening events.

Spark's stream-stream outer join requires watermarks, so it drops late messages and delays the most recent unmatched
rows. This module logs both sides instead and appends new matches in each micro-batch, so an order is reported as
unmatched immediately and until a match arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import ENCOUNTERS, IN_PROGRESS, SCHEDULED, TREATMENTS
from wardhouse.functions import utc
from wardhouse.functions.clinical import has_status
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import HotKeys, lookup_join, many_to_many_join
from wardhouse.sources.batch_log import BatchLog
from wardhouse.sources.lake import CURRENT, Lake
from wardhouse.streaming.runtime import replay

ORDERS = "treatment_orders"
OPENINGS = "encounter_openings"
MATCHES = "order_matches"
MAX_DELAY_SECONDS = 24 * utc.SECONDS_PER_HOUR


def join_orders_to_openings(orders: DataFrame, openings: DataFrame) -> DataFrame:
    """Range-join each order to every opening of its encounter at most ``MAX_DELAY_SECONDS`` before it.

    Both inputs need a ``slot`` time bucket column. An opening is only compared with orders in the same or next bucket.
    """
    exploded_openings = openings.select(
        "encounter_id",
        F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("slot"),
        F.col("update_id").alias("encounter_update_id"),
        F.col("changed_at").alias("opened_at"),
        "hospital_unit",
    )
    join_keys = ["encounter_id", "slot"]
    hot_keys = HotKeys.of(orders, join_keys, "update_id"), HotKeys.of(
        exploded_openings, join_keys, "encounter_update_id"
    )
    return (
        many_to_many_join(orders, exploded_openings, join_keys, *hot_keys)
        .filter(
            utc.micros_between("opened_at", "changed_at").between(
                0, MAX_DELAY_SECONDS * utc.MICROS_PER_SECOND
            )
        )
        .withColumn("delay_seconds", utc.seconds_between("opened_at", "changed_at"))
        .select("update_id", "encounter_update_id", "hospital_unit", "delay_seconds")
    )


def match_orders(
    lake: Lake, encounter_messages: DataFrame, treatment_messages: DataFrame
) -> DataStreamWriter:
    """Log deduplicated orders and openings, and append the matches that involve a new message on either side."""
    common_columns = ["update_id", "changed_at", "encounter_id"]
    time_bucket = utc.time_bucket("changed_at", MAX_DELAY_SECONDS).alias("slot")
    streams = {
        ORDERS: treatment_messages.filter(has_status(SCHEDULED)).select(
            *common_columns, time_bucket, "treatment_id"
        ),
        OPENINGS: encounter_messages.filter(has_status(IN_PROGRESS)).select(
            *common_columns, time_bucket, "hospital_unit"
        ),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_bucket_range = F.col("slot").between(
            *batch_df.agg(F.min("slot") - 1, F.max("slot") + 1).first()
        )

        def append_and_read_history(side: str) -> tuple[DataFrame, DataFrame]:
            log = BatchLog(lake, CURRENT, side)
            incoming = batch_df.filter(F.col("side") == side).select(
                streams[side].columns
            )
            history = log.before(batch_id, incoming.schema).filter(in_bucket_range)
            return log.write(log.unseen(incoming, batch_id), batch_id), history

        (new_orders, old_orders), (new_openings, old_openings) = map_concurrently(
            lake.spark, append_and_read_history, streams
        )
        new_matches = join_orders_to_openings(
            new_orders, new_openings.unionByName(old_openings)
        ).unionByName(join_orders_to_openings(old_orders, new_openings))
        BatchLog(lake, CURRENT, MATCHES).write(new_matches, batch_id)

    combined_stream = union_all(
        messages.withColumn("side", F.lit(side)) for side, messages in streams.items()
    )
    return combined_stream.writeStream.foreachBatch(process_batch)


def orders_with_openings(lake: Lake) -> DataFrame:
    """Left-join logged orders to their matches: one row per match, or one row with nulls for an unmatched order."""
    orders, matches = (
        BatchLog(lake, CURRENT, name).read() for name in (ORDERS, MATCHES)
    )
    matched_orders = lookup_join(
        matches,
        orders,
        "update_id",
        hot=HotKeys.of(matches, "update_id", "encounter_update_id"),
    )
    return union_all(
        [
            matched_orders,
            orders.join(matches.select("update_id").distinct(), "update_id", "anti"),
        ]
    ).select(
        F.col("update_id").alias("treatment_update_id"),
        "encounter_update_id",
        "treatment_id",
        "encounter_id",
        "hospital_unit",
        "delay_seconds",
    )


@job
def stream_treatment_encounter_join(
    spark: SparkSession, data_dir: str, *, output: str | None = None, waves: int = 2
) -> DataFrame:
    """Join each treatment order to its encounter's openings in the preceding 24 hours, keeping unmatched orders."""
    lake = Lake.at(spark, output)
    replay(lake, data_dir, match_orders, [ENCOUNTERS, TREATMENTS], waves)
    return orders_with_openings(lake)
