"""Test streaming jobs with out-of-order messages, duplicates across batches and replayed batches."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    assert_results_equal,
    encounter,
    make_feed_message,
    collect_sorted_rows,
    run_sql,
    settings,
    treatment,
)
from wardhouse.catalog import get_all_jobs, load_sql_spec
from wardhouse.datasets import ENCOUNTERS, PATIENTS, TREATMENTS
from wardhouse.layers import bronze
from wardhouse.layers.gold import dim_patient
from wardhouse.operators.frames import create_literal_df
from wardhouse.sources.batch_log import BatchLog
from wardhouse.sources.deliveries import LandingZone
from wardhouse.sources.extracts import feed_schema, read_feed
from wardhouse.sources.lake import Lake
from wardhouse.streaming import encounters, ingest, orders, runtime, treatments
from wardhouse.streaming.state import KeyedHistoryStore

STREAMS = {
    "stream_quality_monitor": (
        treatments.monitor_quality,
        [TREATMENTS],
        treatments.daily_quality,
    ),
    "stream_treatment_kpis": (
        treatments.refresh_kpis,
        [TREATMENTS],
        treatments.live_kpis,
    ),
    "stream_hourly_arrivals": (
        encounters.count_arrivals,
        [ENCOUNTERS],
        encounters.hourly_arrivals,
    ),
    "stream_enrich_encounters": (
        encounters.enrich,
        [ENCOUNTERS],
        encounters.enriched_messages,
    ),
    "stream_overdue_encounters": (
        encounters.watch_overdue,
        [ENCOUNTERS],
        encounters.overdue_alerts,
    ),
    "stream_treatment_encounter_join": (
        orders.match_orders,
        [ENCOUNTERS, TREATMENTS],
        orders.orders_with_openings,
    ),
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def inject_failure_before_commit(patch):
    """Make a stream fail after a micro-batch is written but before it is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_spec_after_out_of_order_arrival_and_crash(
    spark, awkward_dir, lake, monkeypatch, name
):
    define_stream, datasets, read_result = STREAMS[name]
    dim_patient(spark, awkward_dir, output=lake.root)
    for step, buckets in enumerate([(0, 1), (2, 3, 0), (4, 1, 2)]):
        for dataset in datasets:
            in_buckets = F.pmod(F.xxhash64("update_id"), 5).isin(*buckets)
            runtime.append_to_feed(
                lake, dataset, read_feed(spark, awkward_dir, dataset).filter(in_buckets)
            )
        if step == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                inject_failure_before_commit(patch)
                runtime.process_available(lake, define_stream, datasets)
        runtime.process_available(lake, define_stream, datasets)
    assert_results_equal(
        read_result(lake), run_sql(load_sql_spec(get_all_jobs()[name]), awkward_dir)
    )


def test_every_message_is_stored_once_as_accepted_or_quarantined(
    spark, awkward_dir, lake
):
    treatments.stream_quality_monitor(spark, awkward_dir, output=lake.root)
    accepted_df, rejected_df = (
        BatchLog(lake, layer, treatments.MESSAGES).read()
        for layer in ("bronze", "quarantine")
    )
    assert_results_equal(
        accepted_df.union(rejected_df.drop("reason")),
        read_feed(spark, awkward_dir, TREATMENTS).distinct(),
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "null_key",
        "invalid_status",
        "nonpositive_cost",
    }
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_event_time_triggers_overdue_alert_and_late_completion_retracts_it(spark, lake):
    steps = [
        (make_feed_message(1, 0, encounter("E1", status="IN_PROGRESS")), []),
        (make_feed_message(2, 50, encounter()), [("E1", 50 * 3600)]),
        (make_feed_message(3, 48, encounter("E1", status="COMPLETED")), []),
    ]
    for message, expected_alerts in steps:
        runtime.append_to_feed(
            lake,
            ENCOUNTERS,
            create_literal_df(spark, [message], feed_schema(ENCOUNTERS)),
        )
        runtime.process_available(lake, encounters.watch_overdue, [ENCOUNTERS])
        assert (
            collect_sorted_rows(
                encounters.overdue_alerts(lake).select("encounter_id", "open_seconds")
            )
            == expected_alerts
        )


def test_cost_correction_leaves_no_residual_rounding_error(spark, lake):
    def make_cost_update(update_id, treatment_id, cost):
        return make_feed_message(
            update_id, update_id, treatment(treatment_id, cost=cost, status="COMPLETED")
        )

    for messages in (
        [make_cost_update(1, "T1", 1e300), make_cost_update(2, "T2", 0.25)],
        [make_cost_update(3, "T1", 0.5)],
    ):
        runtime.append_to_feed(
            lake,
            TREATMENTS,
            create_literal_df(spark, messages, feed_schema(TREATMENTS)),
        )
        runtime.process_available(lake, treatments.refresh_kpis, [TREATMENTS])
    assert collect_sorted_rows(treatments.live_kpis(lake)) == [
        (None, 2, 0, 0.0, 0.75, None)
    ]


def test_history_lookup_by_key_avoids_full_scan(spark, lake):
    history = KeyedHistoryStore(lake, "history", "id")
    keys_df = spark.range(10_000)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2000"}):
        for batch_id in range(5):
            history.add(
                keys_df.withColumn("batch", F.lit(batch_id)), batch_id, lambda df: df
            )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = history.about(
            spark.range(7, 8), 5, keys_df.withColumn("batch", F.lit(0)).schema
        )
        assert sorted(result_df.collect()) == [(7, batch_id) for batch_id in range(5)]
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    ]
    assert (
        len(scans) == 2
        and sum(scan.longMetric("numOutputRows").value() for scan in scans) < 10_000
    )


def test_files_of_any_age_are_ingested_exactly_once_across_restarts(spark, lake):
    landing = LandingZone(spark, lake.path("landing", "deliveries"))
    landing_dir = Path(landing.folder(PATIENTS, date(2026, 1, 3)))
    query = ingest.start_ingest(lake, landing, PATIENTS, every="100 milliseconds")
    (landing_dir / "_upload").write_text("header\n1\n")
    (landing_dir / "_upload").rename(landing_dir / "a.csv")
    query.processAllAvailable()
    query.stop()
    (landing_dir / "b.csv").write_text("header\n2\n")
    os.utime(landing_dir / "b.csv", (1_000_000_000, 1_000_000_000))
    for _ in range(2):
        ingest.ingest_new_files(lake, landing)
        stored_df = bronze.read_tables(lake)["patients"]
        assert collect_sorted_rows(stored_df.select("patient_id", "source_file")) == [
            (1, "a.csv"),
            (2, "b.csv"),
        ]
