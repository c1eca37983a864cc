from datetime import UTC, date, datetime

import pytest

from tests.small_delivery import write_delivery
from tests.support import (
    assert_results_equal,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
)
from wardhouse.layers import bronze, kpis, silver
from wardhouse.layers.bronze import Batch
from wardhouse.layers.gates import QualityGateError
from wardhouse.plans import one_shot
from wardhouse.plans.receipts import read_commit_marker

BATCH = Batch(datetime(2026, 1, 10, 0, 30, tzinfo=UTC))


@pytest.fixture(scope="module")
def environment(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("delivery"))


@pytest.fixture(scope="module")
def outcome(spark, environment):
    return one_shot.run(spark, environment, BATCH)


def test_bronze_has_typed_columns_and_ingestion_metadata(outcome):
    assert outcome.records == {"patients": 3, "encounters": 4, "treatments": 6}
    patients = outcome.layers["bronze"]["patients"]
    assert [row[4] for row in collect_sorted_rows(patients)] == [
        date(1980, 2, 29),
        date(1955, 7, 4),
        None,
    ]
    assert {row[9:] for row in collect_sorted_rows(patients)} == {
        (
            date(2026, 1, 10),
            datetime(2026, 1, 10, 0, 30),
            "patients.csv",
            "faker_healthcare",
            "patient_2026-01-10",
        )
    }


def test_silver_has_defaults_billable_flag_and_bronze_lineage(outcome):
    tables = outcome.layers["silver"]
    assert collect_sorted_rows(
        tables["patients"].select("patient_id", "gender", "insurance_type")
    )[1][1:] == ("UNKNOWN", "UNKNOWN")
    flags = [
        flag
        for _, flag in collect_sorted_rows(
            tables["treatments"].select("treatment_id", "is_billable")
        )
    ]
    assert flags == [True, True, False, None, False, False]
    assert tables["encounters"].columns[:2] == ["patient_id", "encounter_id"]
    assert collect_sorted_rows(
        tables["treatments"].select("ingestion_ts").distinct()
    ) == [(datetime(2026, 1, 10, 0, 30),)]


def test_gold_has_star_schema_and_kpis(outcome):
    gold = {
        name: collect_sorted_rows(df) for name, df in outcome.layers["gold"].items()
    }
    expected_counts = {
        "dim_patient": 3,
        "dim_date": 4,
        "fact_encounters": 4,
        "fact_treatments": 6,
    }
    assert {name: len(gold[name]) for name in expected_counts} == expected_counts
    assert gold["dim_doctor"] == [("DR100",), ("DR101",), (None,)]
    assert gold["dim_hospital_unit"] == [("GENERAL",), ("ORTHOPEDICS",), (None,)]
    assert gold["dim_date"][2:] == [
        (datetime(2025, 2, 1), 2025, 2, 1),
        (None, None, None, None),
    ]
    assert gold["kpi_encounter_counts"] == [
        ("GENERAL", "INPATIENT", 1),
        ("ORTHOPEDICS", "EMERGENCY", 2),
        (None, "OUTPATIENT", 1),
    ]
    assert gold["kpi_treatment_costs"] == [("MRI", pytest.approx(1200.30))]
    assert gold["kpi_cancellation_rate"] == [
        ("MRI", 4, 1, 0.25),
        ("SURGERY", 1, 0, 0.0),
        ("X-RAY", 1, 1, 1.0),
    ]
    assert gold["kpi_revenue_loss"] == [("MRI", 500.0), ("X-RAY", None)]


def test_silver_from_validated_bronze_does_not_shuffle(outcome):
    for df in silver.from_bronze(outcome.layers["bronze"]).values():
        assert "Exchange" not in get_physical_plan(df)


def test_lake_reports_read_persisted_silver_without_recleaning(
    spark, environment, outcome
):
    report = kpis.kpi_revenue_loss(spark, environment.output)
    assert_results_equal(report, outcome.layers["gold"]["kpi_revenue_loss"])
    plan = get_physical_plan(report)
    assert (
        "Join" not in plan
        and "Window" not in plan
        and "EqualTo(status,CANCELLED)" in plan
    )


@pytest.mark.parametrize(
    ("extra_lines", "gate"),
    [
        ({"patients": "abc,Di"}, "patients.null_key"),
        ({"patients": "1001,Di"}, "patients.duplicate_key"),
        ({"encounters": ",1001"}, "encounters.null_key"),
        ({"encounters": "ENC00001,1001"}, "encounters.duplicate_key"),
        ({"encounters": "ENC9,1001,,,,,,SCHEDULED"}, "encounters.invalid_status"),
        ({"encounters": "ENC9,1001,,,,,,completed"}, "encounters.invalid_status"),
        ({"treatments": ",ENC00001,MRI,,-1,"}, "treatments.null_key"),
        ({"treatments": "TRT0001,ENC00001"}, "treatments.duplicate_key"),
        (
            {"treatments": "TRT9,ENC00001,MRI,,0,IN_PROGRESS"},
            "treatments.invalid_status",
        ),
        ({"treatments": "TRT9,ENC00001,MRI,,0,"}, "treatments.nonpositive_cost"),
        ({"patients": "1001,Di", "treatments": ",ENC00001"}, "patients.duplicate_key"),
    ],
)
def test_first_failed_quality_gate_aborts_run_before_any_write(
    spark, tmp_path, extra_lines, gate
):
    with pytest.raises(QualityGateError, match=gate):
        one_shot.run(spark, write_delivery(tmp_path, **extra_lines))
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize(
    ("extra_lines", "gate", "shown"),
    [
        (
            {"encounters": "ENC8,9999\nENC9,", "treatments": "TRT9,"},
            "encounters.orphan",
            2,
        ),
        (
            {"treatments": "\n".join(f"T{n},ENC99999,MRI,,NaN" for n in range(25))},
            "treatments.orphan",
            20,
        ),
    ],
)
def test_orphan_records_abort_run_after_bronze(
    spark, tmp_path, extra_lines, gate, shown
):
    outcome = one_shot.try_run(spark, write_delivery(tmp_path, **extra_lines), BATCH)
    assert (
        str(outcome.failure.gate),
        len(outcome.failure.sample),
        outcome.last_layer,
    ) == (gate, shown, "bronze")
    assert [layer.name for layer in (tmp_path / "lake").iterdir()] == ["bronze"]


def test_failed_run_leaves_downstream_layers_unchanged(spark, tmp_path):
    one_shot.run(spark, write_delivery(tmp_path), BATCH)
    files_before = list_data_files(tmp_path / "lake/silver") | list_data_files(
        tmp_path / "lake/gold"
    )
    environment = write_delivery(tmp_path, encounters="ENC9,9999")
    one_shot.try_run(spark, environment, Batch.of_day(date(2026, 1, 11)))
    assert (
        list_data_files(tmp_path / "lake/silver")
        | list_data_files(tmp_path / "lake/gold")
        == files_before
    )
    commit_dates = [
        read_commit_marker(environment.lake(spark), layer).day
        for layer in ("bronze", "silver", "gold")
    ]
    assert commit_dates == ["2026-01-11", "2026-01-10", "2026-01-10"]


def test_batch_accepts_custom_label_and_source_system(spark, environment):
    df = bronze.ingest(
        spark, environment, Batch(source_system="north", label="evening")
    )["encounters"]
    assert collect_sorted_rows(df.select("source_system", "batch_id").distinct()) == [
        ("north", "encounter_evening")
    ]
