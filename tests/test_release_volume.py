"""Test the research release's shuffle volume, storage size and joins on skewed patient and encounter keys."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    list_data_files,
    encounter,
    patient,
    run_sql,
    settings,
    measure_shuffle_bytes,
    treatment,
    write_tables,
)
from tests.test_operators import LARGE_DATA_CONF, max_partition_fraction
from wardhouse.catalog import load_sql_spec
from wardhouse.plans.release import pseudonymized_release

NUM_ENCOUNTERS = 20_000


def tables(data_dir, skewed):
    """Write input tables. If ``skewed``, one patient has half the encounters and one encounter half the treatments."""
    parent_ids = [n % 2 * n if skewed else n for n in range(NUM_ENCOUNTERS)]
    return write_tables(
        data_dir,
        patients=[patient(n) for n in range(NUM_ENCOUNTERS // 5)],
        encounters=[
            encounter(f"E{n}", parent_id // 5, "2025-01-01 00:00:00")
            for n, parent_id in enumerate(parent_ids)
        ],
        treatments=[
            treatment(f"T{n}", f"E{parent_ids[n] // 2}", "MRI", date(2025, 1, 2))
            for n in range(NUM_ENCOUNTERS // 2)
        ],
    )


def test_release_shuffle_and_storage_sizes_are_bounded(spark, tmp_path):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "4"}):
        release = pseudonymized_release(
            spark, tables(tmp_path / "data", False), output=str(tmp_path / "lake")
        )
        assert measure_shuffle_bytes(spark, release.toArrow) < 250 * NUM_ENCOUNTERS
    assert (
        sum(path.stat().st_size for path in list_data_files(tmp_path / "lake"))
        < 110 * NUM_ENCOUNTERS
    )


@pytest.mark.parametrize("busy", [False, True])
def test_release_matches_sql_spec_without_partition_skew(spark, tmp_path, busy):
    data_dir = tables(tmp_path, busy)
    with settings(spark, LARGE_DATA_CONF):
        release = pseudonymized_release(spark, data_dir)
        assert_results_equal(
            release, run_sql(load_sql_spec(pseudonymized_release), data_dir)
        )
        assert (
            max_partition_fraction(release.withColumn("task", F.spark_partition_id()))
            < 0.2
        )
