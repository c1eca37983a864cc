"""Test edit-distance fuzzy matching against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    settings,
    measure_shuffle_bytes,
)
from tests.test_operators import (
    LARGE_DATA_CONF,
    create_skewed_df,
    max_partition_fraction,
)
from wardhouse.models.matching import FIELDS, generate_candidate_pairs
from wardhouse.operators.joins import with_key_count
from wardhouse.operators.typos import find_fuzzy_pairs
from wardhouse.sources.scratch import materialize


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_fuzzy_pairs_match_brute_force_for_single_and_multiple_blocks(
    spark, block_rows
):
    rng = random.Random(7)

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices("abé𝄞", k=rng.randrange(8)))
        )

    rows = [
        (row_id, row_id % 2, 150, random_text(), random_text()) for row_id in range(300)
    ]
    members_df = materialize(
        spark.createDataFrame(
            rows, "id long, group int, count long, code string, name string"
        )
    )
    is_fuzzy_match = (
        "levenshtein(a.code, b.code) = 1 OR levenshtein(a.name, b.name) BETWEEN 1 AND 2"
    )
    expected_df = (
        members_df.alias("a")
        .join(members_df.alias("b"), "group")
        .filter(f"a.id < b.id AND ({is_fuzzy_match})")
    )
    actual_pairs = collect_sorted_rows(
        find_fuzzy_pairs(members_df, "id", {"code": 1, "name": 2}, block_rows)
    )
    assert {tuple(sorted(pair)) for pair in actual_pairs} == set(
        collect_sorted_rows(expected_df.select("a.id", F.col("b.id").alias("to")))
    )


def test_matching_large_name_group_does_not_shuffle_value_variants(spark):
    # All names and email addresses are synthetic test data.
    patient_ids = random.Random(8).sample(range(10**7, 10**8), 2000)
    rows = [
        (patient_id, "john", None, "smith", f"john.smith{patient_id}@example.org", None)
        for patient_id in patient_ids
    ]
    schema = ", ".join(["patient_id long", *[f"{field} string" for field in FIELDS]])
    patients_df = materialize(spark.createDataFrame(rows, schema))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes(
            spark, lambda: generate_candidate_pairs(patients_df).collect()
        ) < 1000 * len(rows)


@pytest.mark.parametrize("weight", [None, "id"])
def test_key_count_avoids_partition_skew_on_hot_key(spark, weight):
    window_count = (F.sum(weight) if weight else F.count("*")).over(
        Window.partitionBy("key")
    )
    with settings(spark, LARGE_DATA_CONF):
        counted_df = with_key_count(create_skewed_df(spark), "key", "id", weight)
        assert_results_equal(
            counted_df, create_skewed_df(spark).withColumn("count", window_count)
        )
        assert (
            max_partition_fraction(
                counted_df.withColumn("task", F.spark_partition_id())
            )
            < 0.2
        )
