"""Test the shuffle volume of a quarantine run when the patients table is too large to broadcast."""

from tests.support import settings, measure_shuffle_bytes
from tests.test_purge_volume import (
    LOW_BROADCAST_THRESHOLD_CONF,
    NOTE_BYTES,
    ROWS,
    create_tables_with_long_notes,
)
from wardhouse.plans.quarantine import quarantine_run


def test_quarantine_run_shuffles_encounters_once(spark, tmp_path):
    data_dir = create_tables_with_long_notes(tmp_path)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            measure_shuffle_bytes(
                spark, lambda: quarantine_run(spark, data_dir).collect()
            )
            < 1.5 * NOTE_BYTES * ROWS
        )
