"""Test the retention purge and the pseudonymized research release on synthetic records."""

from datetime import date
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.support import (
    list_data_files,
    encounter,
    patient,
    collect_sorted_rows,
    treatment,
    write_tables,
)
from wardhouse.plans.release import pseudonymized_release
from wardhouse.plans.retention import retention_purge
from wardhouse.sources.lake import Lake


def read_stored_values(data_dir):
    tables = [pq.read_table(path).to_pylist() for path in list_data_files(data_dir)]
    return {value for rows in tables for row in rows for value in row.values()}


def test_interrupted_purge_resumes_and_deletes_all_expired_data(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        patients=[
            patient(701, "Gone", registration_date="2025-03-31"),
            patient(702, "Treated"),
            patient(703),
        ],
        encounters=[
            encounter("E1", 701, doctor_id="DR1"),
            encounter("E2", 702, "2025-01-01 00:00:00"),
        ],
        treatments=[
            treatment("T1", "E1", "X-RAY"),
            treatment("T2", "E2", "MRI", date(2025, 4, 1)),
        ],
    )
    output = str(tmp_path / "lake")
    original_install = Lake._install

    def fail_on_treatments(lake, layer, table, **kwargs):
        if table == "treatments":
            raise OSError("storage went away")
        original_install(lake, layer, table, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "_install", fail_on_treatments)
        retention_purge(spark, data_dir, output=output)
    counts = {"encounters": (2, 1, 1), "patients": (3, 1, 2), "treatments": (2, 1, 1)}
    expected = [
        (layer, dataset, *counts[dataset])
        for layer in ("bronze", "gold", "silver")
        for dataset in counts
    ]
    assert (
        collect_sorted_rows(retention_purge(spark, data_dir, output=output)) == expected
    )
    remaining = read_stored_values(output)
    assert {"Treated", "E2", "T2", "MRI"} <= remaining and not remaining & {
        701,
        "Gone",
        "E1",
        "T1",
        "DR1",
        "X-RAY",
    }


def test_release_preserves_joins_and_date_intervals_and_removes_identifiers(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        patients=[patient(701, "Ana", "Ek", None, "1990-05-06", "ana@example.org")],
        encounters=[
            encounter(
                "E1", 701, "2025-01-01 23:00:00", diagnosis="Rare", doctor_id="DR1"
            )
        ],
        treatments=[treatment("T1", "E1", "MRI", date(2025, 1, 4))],
    )
    (row,) = pseudonymized_release(
        spark, data_dir, output=str(tmp_path / "lake"), secret="s"
    ).collect()
    assert (row.patient_key, row.birth_year) == (
        sha256(b"s:patient:701").hexdigest(),
        1990,
    )
    assert 1 <= (date(2025, 1, 1) - row.encounter_date).days <= 365
    assert (row.procedure_date - row.encounter_date).days == 3
    sensitive_values = {
        701,
        "Ana",
        "Ek",
        date(1990, 5, 6),
        "ana@example.org",
        "E1",
        "T1",
        "DR1",
        "Rare",
        "s",
    }
    assert not read_stored_values(tmp_path / "lake") & sensitive_values
