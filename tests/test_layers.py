"""Test the writes, reporting and validation errors of the layer jobs, beyond the rows they return."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.small_delivery import write_delivery
from tests.support import (
    assert_results_equal,
    list_data_files,
    encounter,
    patient,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardhouse.catalog import get_all_jobs, load_sql_spec
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import DATASETS, ENCOUNTERS, TREATMENTS, UNKNOWN
from wardhouse.layers import gates, kpis, silver
from wardhouse.layers.bronze import Batch
from wardhouse.layers.records import CleanedRecords
from wardhouse.plans import history, quarantine, steps
from wardhouse.quality import categories
from wardhouse.sources.extracts import read_extract
from wardhouse.sources.lake import COMMIT_MARKER_FILE, IncompleteWriteError, Lake


def test_quality_gate_report_raises_first_failure_when_enforced(
    spark, awkward_dir, empty_dir
):
    with pytest.raises(gates.QualityGateError, match="patients.null_key"):
        gates.quality_gate_report(spark, awkward_dir, enforce=True)
    assert gates.quality_gate_report(spark, empty_dir, enforce=True).count() == 9


@pytest.mark.parametrize(
    ("store", "find_orphans"),
    [
        (silver.silver_encounters, silver.orphan_encounters),
        (silver.silver_treatments, silver.orphan_treatments),
    ],
)
def test_silver_logs_orphans_or_raises_when_enforced(
    spark, awkward_dir, tmp_path, caplog, store, find_orphans
):
    with pytest.raises(gates.QualityGateError, match="orphan"):
        store(spark, awkward_dir, output=str(tmp_path), enforce=True)
    assert not list_data_files(tmp_path)
    store(spark, awkward_dir, output=str(tmp_path))
    assert f"left out {find_orphans(spark, awkward_dir).count()} " in caplog.text


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_column_pruning_does_not_change_deduplicated_rows(spark, awkward_dir, dataset):
    records = CleanedRecords.open(spark, awkward_dir)
    full_table = records.unique(dataset).toArrow()
    for column in dataset.columns[1:]:
        assert_results_equal(
            records.unique(dataset, dataset.key, column),
            full_table.select([dataset.key, column]),
        )


def test_treatment_kpis_scan_only_join_keys_of_parent_tables(spark, awkward_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(kpis.kpi_treatment_costs(spark, awkward_dir)),
    )
    assert sorted(re.sub(r"#\w+", "", scan) for scan in scans) == [
        "encounter_id,patient_id",
        "patient_id",
        ",".join(TREATMENTS.columns),
    ]


def test_reports_from_stored_silver_match_reports_from_extracts(
    spark, awkward_dir, tmp_path
):
    steps.write_silver(spark, awkward_dir, output=str(tmp_path))
    job_names = [
        "revenue_cube",
        "patient_summary",
        "doctor_scorecard",
        "billing_exceptions",
        "date_order_audit",
    ]

    def assert_matches_spec(job):
        assert_results_equal(
            job(spark, str(tmp_path)), run_sql(load_sql_spec(job), awkward_dir)
        )

    map_concurrently(
        spark, assert_matches_spec, [get_all_jobs()[name] for name in job_names]
    )


def test_jobs_writing_to_their_source_lake_leave_silver_intact(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path / "my lake"))
    steps.write_silver(spark, awkward_dir, output=lake.root)
    silver_files = list_data_files(f"{lake.root}/silver")
    for name in [
        "write_gold",
        "write_silver",
        "silver_patients",
        "silver_encounters",
        "silver_treatments",
    ]:
        job = get_all_jobs()[name]
        assert_results_equal(
            job(spark, lake.root, output=f"file://{lake.root}/"),
            run_sql(load_sql_spec(job), awkward_dir),
        )
    with pytest.raises(ValueError, match="would delete"):
        lake.write("silver", "patients", lake.read("silver", "patients").limit(1))
    assert list_data_files(f"{lake.root}/silver") == silver_files

    (tmp_path / "my lake/silver" / COMMIT_MARKER_FILE).write_text("")
    with pytest.raises(IncompleteWriteError):
        kpis.kpi_encounter_counts(spark, lake.root)


def test_by_month_writes_same_rows_in_monthly_partitions(spark, tmp_path):
    timestamps = ["2025-01-31 23:59:59", "2025-02-01 00:00:00", None]
    encounters = [
        encounter(f"E{n}", 1, timestamp) for n, timestamp in enumerate(timestamps)
    ]
    data_dir = write_tables(
        tmp_path / "data", patients=[patient(1)], encounters=encounters
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    steps.write_gold(spark, data_dir, output=lake.root, by_month=True)
    assert_results_equal(
        CleanedRecords.open(spark, lake.root).encounters(),
        CleanedRecords.open(spark, data_dir).encounters(),
    )
    assert collect_sorted_rows(
        lake.read("gold", "fact_encounters/month=2025-02-01").select("encounter_id")
    ) == [("E1",)]


@pytest.mark.parametrize("mode", ["append", "error"])
def test_batch_history_is_the_same_in_every_write_mode(spark, awkward_dir, mode):
    job = history.bronze_batch_history
    assert_results_equal(
        job(spark, awkward_dir, mode=mode), run_sql(load_sql_spec(job), awkward_dir)
    )


def test_quarantine_preserves_raw_values_and_prefers_valid_duplicate(spark, tmp_path):
    invalid_row = encounter("E1", 1, "2025-01-01 08:00:00", status="done")
    valid_row = encounter("E1", 1, "2025-06-01 08:00:00", status="COMPLETED")
    orphan = encounter("E2", 2, "last week")
    encounters = [invalid_row, valid_row, valid_row, orphan]
    data_dir = write_tables(
        tmp_path / "data", patients=[patient(1)], encounters=encounters
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    quarantine.quarantine_run(spark, data_dir, output=lake.root)
    assert collect_sorted_rows(lake.read("quarantine", "encounters")) == [
        (*invalid_row, "invalid_status"),
        (*valid_row, "duplicate_key"),
        (*orphan, "orphan"),
    ]
    assert collect_sorted_rows(
        lake.read("gold", "fact_encounters").select("encounter_id", "status")
    ) == [("E1", "COMPLETED")]
    assert collect_sorted_rows(lake.read("gold", "kpi_encounter_counts")) == [
        (None, None, 1)
    ]


def test_reloading_a_day_overwrites_only_its_partition_even_with_empty_input(
    spark, tmp_path
):
    environment = write_delivery(tmp_path, "json")
    lake = environment.lake(spark)
    for day in (1, 2):
        history.load_day(lake, environment, Batch.of_day(date(2026, 1, day)))
    first_day_files = {
        path for path in list_data_files(lake.root) if "2026-01-01" in str(path)
    }
    write_delivery(tmp_path, patients="1004,Di")
    (tmp_path / "encounters.csv").write_text(",".join(ENCOUNTERS.columns))
    history.load_day(lake, environment, Batch.of_day(date(2026, 1, 2)))
    assert first_day_files < list_data_files(lake.root)
    assert dict(
        collect_sorted_rows(
            history.summarize_stored_batches(lake).select("batch_id", "row_count")
        )
    ) == {
        "patient_2026-01-01": 3,
        "patient_2026-01-02": 4,
        "encounter_2026-01-01": 4,
        "treatment_2026-01-01": 6,
        "treatment_2026-01-02": 6,
    }


def test_standardized_tables_preserve_all_rows_and_match_report(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    report = categories.standardize_categories(
        spark, awkward_dir, output=lake.root
    ).toPandas()
    reported_counts = report.groupby(
        ["table_name", "column_name", "standard_value"]
    ).row_count.sum()
    for dataset, columns in categories.STANDARD_VALUES.items():
        stored_df = lake.read(categories.STANDARDIZED, dataset.name)
        assert_results_equal(
            stored_df.drop(*columns),
            read_extract(spark, awkward_dir, dataset).drop(*columns),
        )
        for column, standard_values in columns.items():
            counts = dict(stored_df.groupBy(column).agg(F.count("*")).collect())
            assert counts == reported_counts[dataset.name, column].to_dict()
            assert counts.keys() <= {*standard_values, UNKNOWN}
