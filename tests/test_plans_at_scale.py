"""Test query plans when no table is small enough to broadcast."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    encounter,
    patient,
    get_physical_plan,
    settings,
    treatment,
    write_tables,
)
from tests.test_operators import LARGE_DATA_CONF, max_partition_fraction
from wardhouse.analytics.population import suppressed_case_counts
from wardhouse.catalog import get_all_jobs
from wardhouse.layers.gold import STAR_SCHEMA
from wardhouse.layers.records import CleanedRecords
from wardhouse.plans.steps import write_silver


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables where one patient has half the stays, at one timestamp, and one stay has half the surgeries."""
    ids, day = range(12_000), date(2025, 1, 1)
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        patients=[patient(n) for n in ids],
        encounters=[
            encounter(f"E{n}", n % 2 * n, "2025-01-01 00:00:00", "INPATIENT")
            for n in ids
        ],
        treatments=[
            treatment(f"T{n}", f"E{n % 2 * n}", "SURGERY", day, 1.0, "COMPLETED")
            for n in ids
        ],
    )


@pytest.fixture
def large(spark):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}):
        yield spark


@pytest.mark.parametrize(
    "name",
    [
        "encounters_with_patient",
        "treatments_with_encounter",
        "emergency_after_surgery",
        "readmissions_30_day",
    ],
)
def test_hot_key_is_distributed_without_aqe(large, skewed_dir, name):
    assert (
        max_partition_fraction(
            get_all_jobs()[name](large, skewed_dir).withColumn(
                "task", F.spark_partition_id()
            )
        )
        < 0.2
    )


def test_filter_is_pushed_down_through_salted_join(spark, skewed_dir, tmp_path):
    write_silver(spark, skewed_dir, output=str(tmp_path))
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_physical_plan(suppressed_case_counts(spark, str(tmp_path)))
    assert "_salt" in plan and "EqualTo(status,COMPLETED)" in plan


def test_fact_treatments_has_at_most_seven_shuffles(large, skewed_dir):
    def count_shuffles(node):
        if node.nodeName() in ("BroadcastExchange", "ReusedExchange"):
            return 0
        children = node.children()
        return (node.nodeName() == "Exchange") + sum(
            count_shuffles(children.apply(n)) for n in range(children.size())
        )

    fact_df = STAR_SCHEMA["fact_treatments"](CleanedRecords.open(large, skewed_dir))
    assert count_shuffles(fact_df._jdf.queryExecution().executedPlan()) <= 7
