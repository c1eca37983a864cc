"""Test reports and audits on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    encounter,
    make_feed_message,
    patient,
    collect_sorted_rows,
    submit_checks,
    treatment,
    write_tables,
)
from wardhouse.catalog import get_all_jobs
from wardhouse.datasets import TREATMENTS
from wardhouse.layers.bronze import conform_to_schema
from wardhouse.operators.frames import create_literal_df

DONE = "COMPLETED"
CANCELLED = "CANCELLED"
OPEN = "IN_PROGRESS"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
FIRST_DAY = date(2026, 1, 1)
SECOND_DAY = date(2026, 1, 2)
HEADER = ",".join(TREATMENTS.columns)

# Patient 1 is readmitted after exactly 30 days, then again after 30 days and one second.
# Patient 2 turns 30 one day after the as-of date.
CLINIC_DATA = {
    "patients": [
        patient(
            1,
            "Ana",
            "Ek",
            "F",
            "1996-01-01",
            insurance_type="PRIVATE",
            registration_date="2025-01-01",
        ),
        patient(
            2,
            "Bea",
            "Ek",
            "F",
            "1996-01-02",
            insurance_type="PRIVATE",
            registration_date="2025-01-09",
        ),
        patient(3, date_of_birth="2026-01-02", registration_date="2025-12-31"),
    ],
    "encounters": [
        encounter("E1", 1, "2025-01-01 08:00:00", "INPATIENT", "Flu", "DR1", "A", DONE),
        encounter("E2", 1, "2025-01-31 08:00:00", "INPATIENT", "Flu", "DR1", "A", DONE),
        encounter("E3", 1, "2025-03-02 08:00:01", "INPATIENT", "Flu", "DR2", "A", DONE),
        encounter("E4", 2, "2025-01-07 23:59:59", "EMERGENCY", "Cut", "DR2", "A", None),
        encounter(
            "E5", 2, "2025-01-08 00:00:00", "EMERGENCY", None, None, None, CANCELLED
        ),
    ],
    "treatments": [
        treatment("T1", "E1", "MRI", date(2025, 1, 1), 100.0, DONE),
        treatment("T2", "E1", "MRI", date(2025, 1, 1), 100.0, DONE),
        treatment("T3", "E3", "MRI", date(2025, 3, 12), math.nan, DONE),
        treatment("T4", "E2", "MRI", date(2025, 3, 2), 50.0, DONE),
        treatment("T5", "E5", "MRI", date(2025, 1, 5), 250.0, DONE),
        treatment("T6", "E4", "MRI", None, 750.0, CANCELLED),
        treatment("T7", "E4", "MRI", None, None, None),
    ],
}
CLINIC_EXPECTED = {
    "total_revenue": [(5, 500.0)],
    "billable_split": [(True, 5, 500.0), (False, 1, 750.0), (None, 1, None)],
    "financial_performance": [
        ("A", 250.0, None, 750.0, 0.25),
        (None, 250.0, None, None, 1.0),
    ],
    "revenue_cube": [
        (unit_level + level, unit, *dimensions, *measures)
        for unit_level, unit, measures in [
            (0, "A", (4, 250.0)),
            (0, None, (1, 250.0)),
            (4, None, (5, 500.0)),
        ]
        for level, *dimensions in [
            (0, "PRIVATE", "MRI"),
            (1, "PRIVATE", None),
            (2, None, "MRI"),
            (3, None, None),
        ]
    ],
    "monthly_revenue_trend": [
        ("A", JANUARY, 200.0, None, 200.0),
        ("A", MARCH, 50.0, None, 250.0),
        (None, JANUARY, 250.0, None, 250.0),
    ],
    "patient_cost_ranking": [(1, 25_000, 1, 0.5), (2, 25_000, 2, 1.0)],
    "encounters_per_department": [("A", 4), (None, 1)],
    "encounter_type_distribution": [("INPATIENT", 3, 0.6), ("EMERGENCY", 2, 0.4)],
    "encounter_cancellation_rate": [("A", 4, 0, 0.0), (None, 1, 1, 1.0)],
    "department_workload": [("A", 4, 2, 2, 2.0), (None, 1, 1, 0, None)],
    "doctor_scorecard": [
        ("A", "DR1", 2, 1, 0.0, 250.0, 1),
        ("A", "DR2", 2, 2, 0.0, 0.0, 1),
    ],
    "top_diagnoses_per_unit": [
        ("A", JANUARY, 1, "Flu", 2, 2 / 3),
        ("A", JANUARY, 2, "Cut", 1, 1 / 3),
        ("A", MARCH, 1, "Flu", 1, 1.0),
    ],
    "daily_unit_load": [
        ("A", date(2025, 1, 1), 1, 1, 1),
        ("A", date(2025, 1, 7), 1, 2, 2),
        ("A", date(2025, 1, 31), 1, 1, 1),
        ("A", date(2025, 3, 2), 1, 1, 1),
    ],
    "patient_demographics": [
        ("F", "PRIVATE", 30, 1),
        ("F", "PRIVATE", 20, 1),
        ("UNKNOWN", "UNKNOWN", None, 1),
    ],
    "registration_trend": [(2025, 1, 2), (2025, 12, 1)],
    "cohort_retention": [(JANUARY, 0, 2, 1, 0.5), (JANUARY, 2, 2, 1, 0.5)],
    "patient_summary": [
        (
            1,
            3,
            2,
            4,
            datetime(2025, 1, 1, 8),
            datetime(2025, 3, 2, 8, 0, 1),
            "Flu",
            250.0,
        ),
        (
            2,
            2,
            1,
            3,
            datetime(2025, 1, 7, 23, 59, 59),
            datetime(2025, 1, 8),
            "Cut",
            250.0,
        ),
        (3, 0, 0, 0, None, None, None, 0.0),
    ],
    "readmissions_30_day": [
        ("E1", 1, "E2", 2_592_000, True),
        ("E2", 1, "E3", 2_592_001, False),
        ("E3", 1, None, None, False),
    ],
    "care_episodes": [
        (1, "Flu", datetime(2025, 1, 1, 8), datetime(2025, 1, 31, 8), 2, 250.0),
        (
            1,
            "Flu",
            datetime(2025, 3, 2, 8, 0, 1),
            datetime(2025, 3, 2, 8, 0, 1),
            1,
            0.0,
        ),
        (
            2,
            "Cut",
            datetime(2025, 1, 7, 23, 59, 59),
            datetime(2025, 1, 7, 23, 59, 59),
            1,
            0.0,
        ),
    ],
    "treatment_wait_times": [("MRI", "INPATIENT", 4, 10.0, 0, 30)],
    "billing_exceptions": [
        ("T2", "E1", False, False, "T1"),
        ("T3", "E3", False, True, None),
        ("T5", "E5", True, False, None),
    ],
    "billing_audit_sample": [
        *[
            (treatment_id, "A", "MRI", cost, 4, 1.0)
            for treatment_id, cost in dict(
                T1=100.0, T2=100.0, T3=math.nan, T4=50.0
            ).items()
        ],
        ("T5", None, "MRI", 250.0, 1, 1.0),
    ],
    "date_order_audit": [
        ("registration_before_birth", "3", 2),
        ("encounter_before_registration", "E4", 2),
        ("encounter_before_registration", "E5", 1),
        ("procedure_before_encounter", "T5", 3),
    ],
}

# Five patients have Flu and Cut, and four of them also have Gout.
# Quartiles of 10 and 20 put the IQR outlier bounds at exactly -20 and 50.
BOUNDARY_DATA = {
    "patients": [patient(n, gender="M", date_of_birth="1989-12-31") for n in range(5)],
    "encounters": [
        *[
            encounter(
                f"{diagnosis}{n}",
                n,
                "2025-01-01 00:00:00",
                diagnosis=diagnosis,
                status=DONE,
            )
            for diagnosis, patient_count in dict(Flu=5, Cut=5, Gout=4).items()
            for n in range(patient_count)
        ],
        *[
            encounter(day, 0, f"{day} 12:00:00", "EMERGENCY")
            for day in ("2025-01-01", "2025-01-31", "2025-02-01")
        ],
    ],
    "treatments": [
        *[
            treatment(f"S{n}", f"Flu{n}", "SURGERY", JANUARY, None, DONE)
            for n in range(2)
        ],
        *[
            treatment(f"T{cost}", "Cut0", cost=float(cost))
            for cost in [-21, -20, 10, 11, 15, 19, 20, 50, 51]
        ],
    ],
}
BOUNDARY_EXPECTED = {
    "suppressed_case_counts": [
        (2025, "Flu", "M", 1980, 5, 5),
        (2025, "Cut", "M", 1980, 5, 5),
    ],
    "frequent_diagnosis_sets": [("Cut|Flu", 2, 5, 1.0)],
    "emergency_after_surgery": [("S0", 0, 1, 30), ("S1", 1, 0, None)],
    "cost_outliers": [
        ("T-21", None, -21.0, 10.0, 20.0, "low"),
        ("T51", None, 51.0, 10.0, 20.0, "high"),
    ],
}

PATIENT_TWICE = [patient(1, gender=" male"), patient(1, "Al", gender=" male")]
ENCOUNTER_TWICE = [encounter("E1")] * 2
FREE = treatment("T1", cost=0.0, status="canceled")
NOT_A_NUMBER = treatment("T1", cost=math.nan)
DIRTY_DATA = {
    "patients": [*PATIENT_TWICE, patient(), patient()],
    "encounters": [*ENCOUNTER_TWICE, encounter(status="SCHEDULED")],
    "treatments": [FREE, NOT_A_NUMBER, treatment(cost=0.01)],
    "csv_lines": [
        (day, "treatments", "t.csv", line_number, line)
        for day, lines in {
            FIRST_DAY: [
                HEADER,
                "T1,E1,MRI,,1,",
                "T2,E1,MRI,,2,",
                " ",
                "T3,E1,MRI",
                "T5,E1,MRI",
                "T6,E1,MRI",
            ],
            SECOND_DAY: [
                "id",
                '"T1",E1,MRI,,1,,"a,b"',
                "T2,E1,CT,,2,",
                "T4,E1,MRI,,,",
                "T5,E1,MRI,,,",
            ],
        }.items()
        for line_number, line in enumerate(lines, 1)
    ],
}
DIRTY_EXPECTED = {
    "check_patient_key_not_null": [patient(), patient()],
    "check_encounter_key_not_null": [encounter(status="SCHEDULED")],
    "check_treatment_key_not_null": [treatment(cost=0.01)],
    "check_patient_key_unique": PATIENT_TWICE,
    "check_encounter_key_unique": ENCOUNTER_TWICE,
    "check_treatment_key_unique": [FREE, NOT_A_NUMBER],
    "check_encounter_status": [encounter(status="SCHEDULED")],
    "check_treatment_status": [FREE],
    "check_cost_positive": [FREE],
    "duplicate_key_conflicts": [
        ("patients", "1", 2, 2, "first_name"),
        ("encounters", "E1", 2, 1, ""),
        ("treatments", "T1", 2, 2, "cost,status"),
    ],
    "standardize_categories": [
        ("patients", "gender", " male", "M", 2),
        ("patients", "gender", None, "UNKNOWN", 2),
        ("patients", "insurance_type", None, "UNKNOWN", 4),
        ("encounters", "encounter_type", None, "UNKNOWN", 3),
        ("encounters", "hospital_unit", None, "UNKNOWN", 3),
        ("encounters", "status", None, "UNKNOWN", 2),
        ("encounters", "status", "SCHEDULED", "UNKNOWN", 1),
        ("treatments", "procedure_name", None, "UNKNOWN", 3),
        ("treatments", "status", None, "UNKNOWN", 2),
        ("treatments", "status", "canceled", CANCELLED, 1),
    ],
    "csv_file_audit": [
        (FIRST_DAY, "treatments", "t.csv", True, 1, 5, 3, 0),
        (SECOND_DAY, "treatments", "t.csv", False, 0, 4, 0, 1),
    ],
    "delivery_diff": [
        (SECOND_DAY, "treatments", *change)
        for change in dict(T2="changed", T3="removed", T4="added", T6="removed").items()
    ],
    "delivery_drift_check": [
        *[
            (SECOND_DAY, "patients", column, 0, 0, None, False)
            for column in ("gender", "insurance_type")
        ],
        *[
            (SECOND_DAY, "encounters", column, 0, 0, None, False)
            for column in ("encounter_type", "diagnosis", "hospital_unit", "status")
        ],
        (SECOND_DAY, "treatments", "procedure_name", 4, 5, 0.25, True),
        (SECOND_DAY, "treatments", "status", 4, 5, 0.0, False),
    ],
}

# Two insurance updates tie at 02:00, which is also E2's timestamp. E3 opens at the same time that E1 closes.
FEED_DATA = {
    "patients": [patient(1, insurance_type="PRIVATE")],
    "encounters": [encounter("E0", 1, hospital_unit="A")],
    "treatments": [
        treatment(f"T{n}", "E0", "MRI", JANUARY, 10.0**n, DONE) for n in range(4)
    ],
    "patient_updates": [
        make_feed_message(1, 1, patient(1, insurance_type="PRIVATE")),
        make_feed_message(2, 2, patient(1, insurance_type="MEDICAID")),
        make_feed_message(3, 2, patient(1, insurance_type="MEDICARE")),
    ],
    "encounter_updates": [
        make_feed_message(1, 1, encounter("E1", hospital_unit="A", status=OPEN)),
        make_feed_message(
            2,
            2,
            encounter("E2", 1, "2026-01-01 02:00:00", hospital_unit="A", status=OPEN),
        ),
        make_feed_message(
            3, 30, encounter("E1", 1, "2026-01-01 00:59:59", status=DONE)
        ),
        make_feed_message(4, 30, encounter("E3", 9, hospital_unit="A", status=OPEN)),
    ],
    "treatment_updates": [
        make_feed_message(1, 0, treatment("T1", "E0", "MRI", JANUARY, 12.0, DONE)),
        make_feed_message(2, 0, treatment("T2", "E0", "MRI", FEBRUARY, 90.0, DONE)),
        make_feed_message(3, 0, treatment("T3", "E3", "MRI", JANUARY, 1000.0, DONE)),
        make_feed_message(4, 0, treatment("T4", "E2", "MRI", FEBRUARY, 5.0, DONE)),
    ],
}
FEED_EXPECTED = {
    "patient_insurance_history": [
        (1, 1, "PRIVATE", None, datetime(2026, 1, 1, 2), False),
        (1, 2, "MEDICARE", datetime(2026, 1, 1, 2), None, True),
    ],
    "insurance_at_encounter": [
        ("E1", 1, datetime(2026, 1, 1, 0, 59, 59), "PRIVATE", "extract"),
        ("E2", 1, datetime(2026, 1, 1, 2), "MEDICARE", "update"),
        ("E3", 9, None, None, "none"),
    ],
    "unit_peak_census": [("A", FIRST_DAY, 2, 2), ("A", SECOND_DAY, 1, 2)],
    "revenue_restatement": [
        ("A", JANUARY, 1111.0, 0.0, 1000.0, 0.0, 100.0, 2.0, 13.0),
        ("A", FEBRUARY, 0.0, 5.0, 0.0, 90.0, 0.0, 0.0, 95.0),
    ],
}

CASES = [
    (CLINIC_DATA, CLINIC_EXPECTED),
    (BOUNDARY_DATA, BOUNDARY_EXPECTED),
    (DIRTY_DATA, DIRTY_EXPECTED),
    (FEED_DATA, FEED_EXPECTED),
]
INPUTS_BY_JOB = {name: tables for tables, expected in CASES for name in expected}
EXPECTED_BY_JOB = {
    name: rows for _, expected in CASES for name, rows in expected.items()
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    jobs = get_all_jobs()
    return submit_checks(
        request,
        lambda name: collect_sorted_rows(
            jobs[name](spark, write_tables(base_dir / name, **INPUTS_BY_JOB[name]))
        ),
    )


@pytest.mark.parametrize("name", EXPECTED_BY_JOB)
def test_job_matches_hand_calculated_result(worked_results, name):
    assert sorted(map(repr, worked_results[name].result())) == sorted(
        map(repr, EXPECTED_BY_JOB[name])
    )


def test_conform_to_schema_casts_treatment_string_columns(spark):
    rows = [
        ("T1", "E1", "MRI", "2025-02-28", "12.50", DONE),
        ("T2", "E1", "MRI", "2025-02-29", "$12", None),
    ]
    typed_df = conform_to_schema(
        create_literal_df(spark, rows, TREATMENTS.text_schema), TREATMENTS
    )
    assert collect_sorted_rows(typed_df) == [
        ("T1", "E1", "MRI", date(2025, 2, 28), 12.5, DONE),
        ("T2", "E1", "MRI", None, None, None),
    ]


def test_enforced_drift_check_reports_drifted_columns(spark, tmp_path):
    drift_check = get_all_jobs()["delivery_drift_check"]
    data_dir = write_tables(tmp_path, **DIRTY_DATA)
    with pytest.raises(
        ValueError, match="drifted: treatments.procedure_name on 2026-01-02$"
    ):
        drift_check(spark, data_dir, enforce=True)
    drift_check(spark, data_dir, enforce=True, max_distance=0.25)
