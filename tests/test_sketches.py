"""Compare approximate results with exact, brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows
from wardhouse.analytics.finance import approx_cost_quantiles
from wardhouse.analytics.operations import approx_active_patients
from wardhouse.layers.records import CleanedRecords
from wardhouse.quality.profile import (
    HIGH_CARDINALITY_COLUMNS,
    approx_frequent_values,
    column_profile,
    find_frequent_values,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_raw_column(data_dir, table, column):
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[column]


def test_column_profile(spark, data_dir):
    result = collect_sorted_rows(column_profile(spark, data_dir))
    assert len(result) == 23
    for (
        table,
        column_name,
        row_count,
        null_count,
        blank_count,
        max_length,
        approx_distinct,
    ) in result:
        column = read_raw_column(data_dir, table, column_name)
        values = column.drop_null().to_pylist()
        assert (row_count, null_count) == (len(column), column.null_count)
        assert approx_distinct == pytest.approx(
            len(set(map(str, values))), rel=0.05, abs=2
        )
        if pa.types.is_string(column.type):
            assert (blank_count, max_length) == (
                sum(not value.strip(" ") for value in values),
                max(map(len, values)),
            )
        else:
            assert (blank_count, max_length) == (None, None)


def test_frequent_values(spark, data_dir):
    expected = []
    for dataset, columns in HIGH_CARDINALITY_COLUMNS.items():
        for column in columns:
            counts = Counter(
                map(
                    str,
                    read_raw_column(data_dir, dataset.name, column)
                    .drop_null()
                    .to_pylist(),
                )
            )
            threshold = 0.0015 * counts.total()
            expected += [
                (dataset.name, column, *entry)
                for entry in counts.items()
                if entry[1] > threshold
            ]
    assert collect_sorted_rows(approx_frequent_values(spark, data_dir)) == sorted(
        expected
    )


def test_frequent_value_is_found_among_many_nulls_and_rare_values(spark):
    value_expr = (
        "CASE WHEN id % 10 > 0 THEN NULL WHEN id % 900 = 0 THEN -1 ELSE id END AS value"
    )
    df = spark.range(90_000, numPartitions=6).selectExpr(value_expr)
    assert collect_sorted_rows(find_frequent_values(df, ["value"], share=0.01)) == [
        ("value", "-1", 100)
    ]


def test_active_patients(spark, data_dir):
    patients_by_unit_day = defaultdict(list)
    encounters = CleanedRecords.open(spark, data_dir).encounters(
        "hospital_unit", "encounter_timestamp", "patient_id"
    )
    for unit, timestamp, patient in collect_sorted_rows(encounters):
        if timestamp:
            patients_by_unit_day[unit, timestamp.toordinal()].append(patient)
    result = collect_sorted_rows(approx_active_patients(spark, data_dir))
    assert (
        len(result) == len(patients_by_unit_day)
        and {(row[0], row[1].toordinal()) for row in result}
        == patients_by_unit_day.keys()
    )
    for unit, day, count, estimate in result:
        patients = [
            patient
            for offset in range(30)
            for patient in patients_by_unit_day.get(
                (unit, day.toordinal() - offset), []
            )
        ]
        assert count == len(patients) and estimate == pytest.approx(
            len(set(patients)), rel=0.05, abs=2
        )


def test_cost_quantiles(spark, data_dir):
    costs_by_group = defaultdict(list)
    records = CleanedRecords.open(spark, data_dir)
    treatments = records.treatments(
        "procedure_name", "cost", "status", encounter=["hospital_unit"]
    )
    for procedure, cost, status, unit in collect_sorted_rows(treatments):
        if status == "COMPLETED" and cost is not None and abs(cost) < float("inf"):
            costs_by_group[procedure, unit].append(cost)
    result = collect_sorted_rows(approx_cost_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        group: len(costs) for group, costs in costs_by_group.items()
    }
    for procedure, unit, count, *quantiles in result:
        costs, tolerance = sorted(costs_by_group[procedure, unit]), 0.002 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(costs, value) + 1
            max_rank = bisect_right(costs, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
