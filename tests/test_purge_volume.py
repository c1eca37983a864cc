"""Test the shuffle volume of a purge when the patients table is too large to broadcast."""

import random

from tests.support import (
    assert_results_equal,
    encounter,
    patient,
    settings,
    measure_shuffle_bytes,
    write_tables,
)
from wardhouse.layers.records import CleanedRecords
from wardhouse.plans.retention import retention_purge

NOTE_BYTES, ROWS = 600, 10_000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


def create_tables_with_long_notes(data_dir):
    """Write tables whose size is dominated by synthetic, incompressible encounter notes."""
    rng = random.Random(9)
    timestamp = "2025-06-01 00:00:00"
    return write_tables(
        data_dir,
        patients=[patient(n) for n in range(5, 5 * ROWS)],
        encounters=[
            encounter(
                f"E{n}", n, timestamp, diagnosis=rng.randbytes(NOTE_BYTES // 2).hex()
            )
            for n in range(ROWS)
        ],
    )


def test_purge_does_not_shuffle_full_encounter_rows_by_patient(spark, tmp_path):
    data_dir = create_tables_with_long_notes(tmp_path)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            measure_shuffle_bytes(
                spark, lambda: retention_purge(spark, data_dir).collect()
            )
            < 1.5 * NOTE_BYTES * ROWS
        )


def test_with_unknown_patients_returns_same_records(spark, awkward_dir):
    records = CleanedRecords.open(spark, awkward_dir)
    with_unknown = records.with_unknown_patients()
    assert_results_equal(with_unknown.encounters(), records.encounters())
    assert_results_equal(with_unknown.treatments(), records.treatments())
