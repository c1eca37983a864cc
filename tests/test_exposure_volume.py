"""Test the input volume of contact tracing on a long exposure chain."""

from tests.support import (
    encounter,
    patient,
    collect_sorted_rows,
    sum_stage_metric,
    write_tables,
)
from wardhouse.networks.exposure import exposure_chains


def test_iterations_do_not_scan_single_visit_patients(spark, tmp_path):
    hops, unexposed_ids = 10, range(100, 20_000)
    visits = [
        (patient_id, "A", day)
        for patient_id in range(1, hops + 1)
        for day in (patient_id, patient_id + 1)
    ]
    visits += [(99, "A", hops + 1)] + [
        (patient_id, f"DR{patient_id % 500}", 1 + patient_id % 28)
        for patient_id in unexposed_ids
    ]
    encounters = [
        encounter(
            f"E{n}",
            patient_id,
            f"2025-01-{day:02} 09:00:00",
            doctor_id=doctor_id,
            diagnosis="Flu" if n else "COVID-19",
        )
        for n, (patient_id, doctor_id, day) in enumerate(visits)
    ]
    data_dir = write_tables(
        tmp_path,
        patients=[patient(patient_id) for patient_id in range(20_000)],
        encounters=encounters,
    )
    exposures = []
    records_read = sum_stage_metric(
        spark,
        "inputRecords",
        lambda: exposures.extend(collect_sorted_rows(exposure_chains(spark, data_dir))),
    )
    assert [row[:2] for row in exposures] == [
        *[(patient_id, patient_id - 1) for patient_id in range(1, hops + 1)],
        (99, hops),
    ]
    assert records_read < 15 * len(visits)
