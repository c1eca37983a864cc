import math
from datetime import date

import pandas as pd
import pytest

from tests.support import (
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wardhouse import datasets
from wardhouse.datasets import DATASETS, ENCOUNTERS, PATIENTS, TREATMENTS
from wardhouse.layers import gates, silver
from wardhouse.sources import synthetic
from wardhouse.sources.extracts import read_extract


@pytest.fixture(scope="module")
def sizes(spark, sample_dir):
    return {
        dataset: read_extract(spark, sample_dir, dataset).count()
        for dataset in DATASETS
    }


def collect_generated_table(df, dataset):
    assert df.dtypes == [
        (column.name, column.dataType.simpleString()) for column in dataset.raw_schema
    ]
    assert "Exchange" not in get_physical_plan(df)
    table = df.toArrow().to_pandas()
    assert table.notna().all(axis=None)
    return table


def assert_uniform(column, values):
    counts = column.value_counts()
    assert set(counts.index) == set(values)
    assert (counts - len(column) / len(values)).abs().max() <= 3 * math.sqrt(
        len(column)
    )


def test_patients(spark, sample_dir, sizes):
    table = collect_generated_table(
        synthetic.generate_patients(spark, sample_dir), PATIENTS
    )
    assert sorted(table.patient_id) == list(range(1001, 1001 + sizes[PATIENTS]))
    assert (
        table.email.is_unique and table.email.str.fullmatch(r"[^@]+@example\.org").all()
    )
    assert table.date_of_birth.between("1935-01-02", "2026-01-01").all()
    assert table.registration_date.between("2021-01-01", "2026-01-01").all()
    pairs = [
        gender + insurance
        for gender in datasets.GENDERS
        for insurance in datasets.INSURANCE_TYPES
    ]
    assert_uniform(table.gender + table.insurance_type, pairs)


def test_encounters(spark, sample_dir, sizes):
    table = collect_generated_table(
        synthetic.generate_encounters(spark, sample_dir), ENCOUNTERS
    )
    assert set(table.encounter_id) == {
        f"ENC{number:05}" for number in range(1, sizes[ENCOUNTERS] + 1)
    }
    assert table.patient_id.between(1001, 1000 + sizes[PATIENTS]).all()
    assert (
        pd.to_datetime(table.encounter_timestamp, format="%Y-%m-%d %H:%M:%S").dt.year
        == 2025
    ).all()
    assert_uniform(table.encounter_type, datasets.ENCOUNTER_TYPES)
    assert_uniform(table.diagnosis, synthetic.DIAGNOSES)
    assert_uniform(table.doctor_id, [f"DR{number}" for number in range(100, 200)])
    assert_uniform(table.hospital_unit, datasets.HOSPITAL_UNITS)
    assert_uniform(table.status, ENCOUNTERS.statuses)


def test_treatments(spark, sample_dir, sizes):
    table = collect_generated_table(
        synthetic.generate_treatments(spark, sample_dir), TREATMENTS
    )
    assert set(table.treatment_id) == {
        f"TRT{number:04}" for number in range(1, sizes[TREATMENTS] + 1)
    }
    assert set(table.encounter_id) <= {
        f"ENC{number:05}" for number in range(1, sizes[ENCOUNTERS] + 1)
    }
    assert table.procedure_date.between(date(2025, 1, 1), date(2026, 1, 1)).all()
    assert (
        table.cost.between(200, 20_000).all()
        and (table.cost == table.cost.round(2)).all()
    )
    assert_uniform(table.procedure_name, datasets.PROCEDURES)
    assert_uniform(table.status, TREATMENTS.statuses)


def test_generated_rows_depend_on_seed_not_partition_count(spark):
    def generate_tables(num_partitions, seed):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}):
            return [
                df.toArrow()
                for df in synthetic.generate_all_tables(spark, seed=seed).values()
            ]

    for single_partition, multi_partition, reseeded in zip(
        generate_tables("1", 42), generate_tables("7", 42), generate_tables("7", 43)
    ):
        assert_results_equal(single_partition, multi_partition)
        assert collect_sorted_rows(single_partition) != collect_sorted_rows(reseeded)


def test_tables_generated_as_of_leap_day_pass_quality_gates(spark):
    tables = synthetic.generate_all_tables(spark, as_of=date(2024, 2, 29))
    gates.evaluate_gates(tables).enforce()
    silver.from_bronze(tables)
