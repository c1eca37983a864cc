"""Shared test helpers for writing small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardhouse.datasets import DATASETS, Dataset
from wardhouse.sources.extracts import feed_name, feed_schema

SCHEMAS = {
    **{dataset.name: to_arrow_schema(dataset.raw_schema) for dataset in DATASETS},
    **{
        feed_name(dataset): to_arrow_schema(feed_schema(dataset))
        for dataset in DATASETS
    },
    "csv_lines": pa.schema(
        {
            "delivery_date": pa.date32(),
            "dataset": pa.string(),
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "line_text": pa.string(),
        }
    ),
}


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as Parquet tables and return the directory path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _make_record(dataset: Dataset, *first_values: object, **values: object) -> tuple:
    """Build a raw row from positional and named column values. Unspecified columns are null."""
    column_values = {**dict(zip(dataset.columns, first_values)), **values}
    return tuple(column_values.get(column) for column in dataset.columns)


patient, encounter, treatment = (partial(_make_record, dataset) for dataset in DATASETS)


def make_feed_message(update_id: int, hour_offset: float, record: tuple) -> tuple:
    """Build a change feed message timestamped ``hour_offset`` hours after the start of 2026 (UTC)."""
    changed_at = datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hour_offset)
    return (update_id, changed_at, changed_at, *record)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC."""
    table = _normalize_types(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        _normalize_types(result.toArrow() if isinstance(result, DataFrame) else result)
        for result in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    # Python cannot represent dates before year 1, so compare dates as integers.
    comparison_schema = pa.schema(
        field.with_type(pa.int32()) if field.type == pa.date32() else field
        for field in actual.schema
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual.cast(comparison_schema)),
        collect_sorted_rows(expected.cast(comparison_schema)),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows are not {expected.num_rows}"


def assert_survives_shuffle_loss(df: DataFrame, shuffles: int) -> None:
    """Assert that results are unchanged after losing half the map outputs in each of at least ``shuffles`` shuffles."""
    context = df.sparkSession.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    shuffle_server_id = context.env().blockManager().shuffleServerId()
    first_shuffle_id = context.newShuffleId()
    expected = sorted(df.collect())
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, context.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
    remaining_counts = [
        tracker.getNumAvailableOutputs(shuffle_id) for shuffle_id in shuffle_ids
    ]
    assert sorted(df.collect()) == expected
    assert (
        sum(
            tracker.getNumAvailableOutputs(shuffle_id) > count
            for shuffle_id, count in zip(shuffle_ids, remaining_counts)
        )
        >= shuffles
    )


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run an action and sum a built-in Spark stage metric over all of its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum_stage_metric(spark, "shuffleWriteBytes", action)


def _normalize_types(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` concurrently on the ``name`` parameter of each selected test that uses the calling fixture.

    Small jobs are dominated by query planning, so running them serially would leave most cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))
