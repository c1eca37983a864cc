import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    list_data_files,
    encounter,
    make_feed_message,
    patient,
    collect_sorted_rows,
    run_sql,
    treatment,
    write_tables,
)
from wardhouse.catalog import load_sql_spec
from wardhouse.datasets import ENCOUNTERS, PATIENTS, TREATMENTS
from wardhouse.incremental import facts
from wardhouse.incremental.late_parents import late_parent_recovery
from wardhouse.incremental.merges import (
    EncounterMerge,
    PatientMerge,
    merge_patient_updates,
)
from wardhouse.layers.gold import DIM_PATIENT_COLUMNS, dim_patient
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.frames import create_literal_df
from wardhouse.sources.extracts import split_by_arrival_time, feed_schema, read_feed
from wardhouse.sources.lake import IncompleteWriteError, Lake

ALWAYS, NEVER = 0.0, float("inf")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def batch(spark, dataset, *messages):
    return create_literal_df(spark, messages, feed_schema(dataset))


def die(*_, **__):
    raise OSError("storage went away")


@pytest.mark.parametrize("compact_at", [ALWAYS, NEVER])
def test_patient_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, lake, compact_at
):
    PatientMerge(lake).start_from(CleanedRecords.open(spark, awkward_dir))
    initial_files = list_data_files(lake.path("silver", "patients"))
    first, second, third = split_by_arrival_time(
        read_feed(spark, awkward_dir, PATIENTS), 3
    )
    for batch_df in (third, second, first, second):
        PatientMerge(lake, compact_at).apply(batch_df)
    expected = run_sql(load_sql_spec(merge_patient_updates), awkward_dir)
    assert_results_equal(PatientMerge(lake).read(), expected)
    assert_results_equal(
        dim_patient(spark, lake.root), expected.select(DIM_PATIENT_COLUMNS)
    )
    assert (initial_files <= list_data_files(lake.path("silver", "patients"))) == (
        compact_at == NEVER
    )


def test_merged_patients_are_readable_as_plain_parquet(spark, awkward_dir, lake):
    merged_df = merge_patient_updates(spark, awkward_dir, output=lake.root).select(
        PATIENTS.columns
    )
    assert_results_equal(
        spark.read.parquet(lake.path("silver", "patients")).select(PATIENTS.columns),
        merged_df,
    )


def inject_rewrite_failure(patch, table_name):
    """Make a table rewrite fail after the old files are deleted but before any new file is in place."""
    original_install = Lake._install

    def delete_and_fail(lake, layer, table, **commit_metadata):
        if table != table_name:
            return original_install(lake, layer, table, **commit_metadata)
        for folder in [
            f"{table}/{commit_metadata['partition']}={value}"
            for value in commit_metadata["values"]
        ] or [table]:
            shutil.rmtree(lake.path(layer, folder))
        die()

    patch.setattr(Lake, "_install", delete_and_fail)


@pytest.mark.parametrize(
    ("table", "compact_at"), [("patients", ALWAYS), ("patients/_changes/rows", NEVER)]
)
def test_patient_merge_recovers_from_failed_commit_without_data_loss(
    spark, tmp_path, lake, monkeypatch, table, compact_at
):
    merge = PatientMerge(lake, compact_at)
    merge.start_from(
        CleanedRecords.open(
            spark,
            write_tables(
                tmp_path / "data", patients=[patient(1, "A"), patient(2, "B")]
            ),
        )
    )
    merge.apply(batch(spark, PATIENTS, make_feed_message(1, 0, patient(3, "C"))))
    update_df = batch(spark, PATIENTS, make_feed_message(2, 0, patient(2, "Z")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_rewrite_failure(patch, table)
        merge.apply(update_df)
    with pytest.raises(IncompleteWriteError):
        dim_patient(spark, lake.root)
    merge.apply(update_df)
    assert collect_sorted_rows(
        dim_patient(spark, lake.root).select("patient_id", "first_name")
    ) == [(1, "A"), (2, "Z"), (3, "C")]


@pytest.fixture
def three_months(spark, tmp_path, lake):
    encounters = [
        encounter(f"E{month}", 1, f"2025-0{month}-15 08:00:00") for month in (1, 2, 3)
    ]
    merge = EncounterMerge(lake)
    merge.start_from(
        CleanedRecords.open(
            spark, write_tables(tmp_path / "data", encounters=encounters)
        )
    )
    return merge


def collect_encounter_months(merge):
    return collect_sorted_rows(
        merge.read().select("encounter_id", F.month("month_start"))
    )


def test_corrected_encounter_changes_partition_without_rewriting_other_months(
    spark, lake, three_months
):
    march_files = list_data_files(lake.path("current", "encounters/month=2025-03-01"))
    invalid_update = make_feed_message(3, 0, encounter("E3", status="closed"))
    corrections = [
        make_feed_message(1, 0, encounter("E1", 1, "2025-02-01 00:00:00")),
        make_feed_message(2, 0, encounter("E2", 1, "soon")),
    ]
    files_per_run = []
    for _ in range(2):
        three_months.apply(
            batch(
                spark,
                ENCOUNTERS,
                *corrections,
                invalid_update,
                invalid_update,
                make_feed_message(4, 0, encounter()),
            ),
            batch_id=0,
        )
        assert collect_encounter_months(three_months) == [
            ("E1", 2),
            ("E2", None),
            ("E3", 3),
        ]
        rejected_df = three_months.quarantine.read().select("update_id", "reason")
        assert collect_sorted_rows(rejected_df) == [
            (3, "invalid_status"),
            (4, "null_key"),
        ]
        files_per_run.append(list_data_files(lake.path("current", "encounters")))
    assert march_files and march_files < files_per_run[0] == files_per_run[1]


def test_batch_retry_completes_interrupted_partition_move(
    spark, three_months, monkeypatch
):
    update_df = batch(
        spark,
        ENCOUNTERS,
        make_feed_message(1, 0, encounter("E1", 1, "2025-02-01 00:00:00")),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_rewrite_failure(patch, "encounters")
        three_months.apply(update_df, batch_id=0)
    three_months.apply(update_df, batch_id=0)
    assert collect_encounter_months(three_months) == [("E1", 2), ("E2", 2), ("E3", 3)]


@pytest.mark.parametrize("compact_at", [ALWAYS, NEVER])
def test_fact_reflects_updated_late_and_missing_encounters_after_retry(
    spark, tmp_path, lake, monkeypatch, compact_at
):
    treatments = [
        treatment("T1", "E1"),
        treatment("T2", "E1"),
        treatment("T3", "E2"),
        treatment("T4", "E1"),
    ]
    data_dir = write_tables(
        tmp_path / "data", encounters=[encounter("E1", 1)], treatments=treatments
    )
    fact = facts.TreatmentFact(lake, compact_at)
    fact.start_from(CleanedRecords.open(spark, data_dir))
    assert [row[0] for row in collect_sorted_rows(fact.held())] == ["T3"]

    batches = (
        batch(
            spark,
            ENCOUNTERS,
            make_feed_message(1, 0, encounter("E1", 7)),
            make_feed_message(2, 0, encounter("E2", 8)),
        ),
        batch(spark, TREATMENTS, make_feed_message(1, 0, treatment("T4", "E9"))),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(facts, "Snapshot", die)
        fact.apply(*batches)
    fact.apply(*batches)
    assert collect_sorted_rows(fact.read().select("treatment_id", "patient_id")) == [
        ("T1", 7),
        ("T2", 7),
        ("T3", 8),
    ]
    assert [row[0] for row in collect_sorted_rows(fact.held())] == ["T4"]


def test_released_and_held_rows_are_stored_separately_with_all_columns(
    spark, tmp_path, lake
):
    released = encounter("E1", 1, "soon", diagnosis="Flu")
    held = treatment("T1", "E2", "MRI", date(2025, 1, 1), 9.0)
    data_dir = write_tables(
        tmp_path / "data",
        encounters=[released],
        treatments=[held],
        patient_updates=[make_feed_message(1, 5, patient(1))],
    )
    late_parent_recovery(spark, data_dir, output=lake.root)
    tables = [
        "released_encounters",
        "held_encounters",
        "released_treatments",
        "held_treatments",
    ]
    stored_rows = [
        collect_sorted_rows(lake.read("quarantine", table).drop("released_at"))
        for table in tables
    ]
    assert stored_rows == [[released], [], [], [held]]
