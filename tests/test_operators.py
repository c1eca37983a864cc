"""Test the generic operators against native windows and brute-force results, and check their skew handling."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    assert_survives_shuffle_loss,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wardhouse.operators import windows
from wardhouse.operators.as_of import as_of_join
from wardhouse.operators.dedup import flag_duplicates, latest_per_key, min_row_per_key
from wardhouse.operators.frames import create_literal_df
from wardhouse.operators.joins import (
    HotKeys,
    flag_matches,
    lookup_join,
    many_to_many_join,
)
from wardhouse.operators.ranks import exact_quantiles, rank_by_count

# Makes a few thousand rows behave like a table that is too large to broadcast or to handle in one task.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_skewed_df(spark, num_rows=30_000):
    """Return a DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=12).select(
        key.alias("key"), "id", F.xxhash64("id").alias("noise")
    )


def max_partition_fraction(df):
    sizes = (
        df.toArrow()
        .group_by("task")
        .aggregate([([], "count_all")])["count_all"]
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


def test_min_row_per_key_returns_full_row_and_sorts_nan_then_null_last(spark):
    rows = [
        (1, None, 1.0),
        (1, "b", None),
        (1, "b", math.nan),
        (1, "b", 9.0),
        (2, None, None),
        (None, "a", 1.0),
    ]
    df = create_literal_df(spark, rows, "key int, name string, cost double")
    assert collect_sorted_rows(min_row_per_key(df, "key")) == [
        (1, "b", 9.0),
        (2, None, None),
    ]
    assert collect_sorted_rows(min_row_per_key(df.drop("cost"), "key")) == [
        (1, "b"),
        (2, None),
    ]
    assert collect_sorted_rows(min_row_per_key(df.select("key"), "key")) == [(1,), (2,)]


def test_latest_per_key_treats_null_version_as_oldest(spark):
    df = create_literal_df(
        spark,
        [(1, None, None), (1, 5, 1), (1, 5, 2), (2, None, None)],
        "key int, at int, id int",
    )
    assert collect_sorted_rows(latest_per_key(df, "key", ["at", "id"])) == [
        (1, 5, 2),
        (2, None, None),
    ]


def test_min_row_per_key_prunes_duplicates_before_shuffle(spark):
    plan = get_physical_plan(min_row_per_key(create_skewed_df(spark), "key"))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_flags_duplicates_without_partition_skew(spark):
    with settings(spark, LARGE_DATA_CONF):
        flagged = flag_duplicates(
            create_skewed_df(spark), ["key"], [F.col("noise")], "surplus"
        )
        expected_flag = (
            F.row_number().over(Window.partitionBy("key").orderBy("noise")) > 1
        )
        assert_results_equal(
            flagged, create_skewed_df(spark).withColumn("surplus", expected_flag)
        )
        assert (
            max_partition_fraction(flagged.withColumn("task", F.spark_partition_id()))
            < 0.2
        )


def test_null_safe_key_matching_is_opt_in(spark):
    df = create_literal_df(
        spark, [("a", 1), ("b", 2), ("c", None)], "name string, key int"
    )
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "key int, label string"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key")) == [("a", 1, "one")]
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key", "anti")) == [
        ("b", 2),
        ("c", None),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key", nulls_match=True)) == [
        ("a", 1, "one"),
        ("c", None, "none"),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(flag_matches(df, lookup_df, "key", "found"))
    ] == [True, False, False]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_triggers_aqe_skew_split_unlike_native_join(spark, how):
    lookup_df = (
        spark.range(20_000)
        .select((F.col("id") % 15_000).alias("key"))
        .groupBy("key")
        .count()
    )

    def get_final_plan(joined):
        aggregated = joined.groupBy("key").max()
        aggregated.collect()
        return get_physical_plan(aggregated)

    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            lookup_join(create_skewed_df(spark), lookup_df, "key", how)
        )
        assert "skew=true" not in get_final_plan(
            create_skewed_df(spark).join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salting_distributes_hot_and_null_keys_without_aqe(spark, how):
    df = create_skewed_df(spark).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("key"))
    )
    lookup_df = spark.range(15_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}):
        salted = lookup_join(df, lookup_df, "key", how, hot=HotKeys.of(df, "key", "id"))
        unsalted = df.join(lookup_df, "key", how)
        assert_results_equal(salted, unsalted)
        max_fractions = [
            max_partition_fraction(joined.withColumn("task", F.spark_partition_id()))
            for joined in (salted, unsalted)
        ]
    assert max_fractions[0] < 0.2 < 0.33 < max_fractions[1]


def test_many_to_many_join_handles_skew_on_either_side(spark):
    skewed_df = create_skewed_df(spark, 6000)
    uniform_df = spark.range(3000).selectExpr("id % 1000 AS key", "id AS n")
    hot_keys = HotKeys.of(skewed_df, "key", "id"), HotKeys.of(uniform_df, "key", "n")
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}):
        for joined in (
            many_to_many_join(skewed_df, uniform_df, "key", *hot_keys),
            many_to_many_join(uniform_df, skewed_df, "key", *hot_keys[::-1]),
        ):
            assert_results_equal(
                joined.select("id", "n"),
                skewed_df.join(uniform_df, "key").select("id", "n"),
            )
            assert (
                max_partition_fraction(
                    joined.withColumn("task", F.spark_partition_id())
                )
                < 0.25
            )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("block_length", [None, 1, 2, 37, 10_000])
def test_split_window_matches_native_window(spark, keys, block_length):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, None]), i, rng.choice([None, None, -3, 5, 8]))
        for i in range(400)
    ]
    df = spark.createDataFrame([*rows, (9, 400, None)], "key int, at int, value int")
    window_spec = Window.partitionBy(*keys).orderBy("at")
    expected = df.withColumns(
        {
            "before": F.lag("value").over(window_spec),
            "after": F.lead("value").over(window_spec),
            "so_far": F.zeroifnull(F.sum("value").over(window_spec)),
            "total": F.sum("value").over(Window.partitionBy(*keys)),
            "seen": F.last("value", ignorenulls=True).over(window_spec),
        }
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = windows.apply_split_window(
            df,
            keys,
            ["at"],
            F.floor(F.col("at") / block_length) if block_length else None,
            before=windows.lag("value"),
            after=windows.lead("value"),
            so_far=windows.running_sum("value"),
            total=windows.total("value"),
            seen=windows.forward_fill("value"),
        )
        assert_results_equal(actual, expected)


@pytest.mark.parametrize("function", [windows.lag, windows.running_sum])
def test_split_window_distributes_hot_key(spark, function):
    with settings(spark, LARGE_DATA_CONF):
        result = windows.apply_split_window(
            create_skewed_df(spark), ["key"], ["id"], value=function("id")
        )
        assert (
            max_partition_fraction(result.withColumn("task", F.spark_partition_id()))
            < 0.25
        )


def test_salting_and_split_windows_survive_shuffle_output_loss(spark):
    with settings(spark, LARGE_DATA_CONF):
        df = flag_duplicates(
            create_skewed_df(spark), ["key"], [F.col("noise")], "surplus"
        )
        hot_keys = HotKeys.of(create_skewed_df(spark), "key", "id")
        df = lookup_join(
            df, spark.range(20_000).toDF("key"), "key", "semi", hot=hot_keys
        )
        df = windows.apply_split_window(
            df,
            ["key"],
            ["id"],
            before=windows.lag("id"),
            so_far=windows.running_sum("id"),
        )
        assert_survives_shuffle_loss(df, shuffles=7)


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(5)
    probes = [
        (i, rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(30)]))
        for i in range(300)
    ]
    versions = [(rng.choice([1, 2, None]), rng.randrange(5, 25), i) for i in range(40)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = as_of_join(
            spark.createDataFrame(probes, "probe int, key int, at int"),
            spark.createDataFrame(versions, "key int, since int, id int"),
            "key",
            "at",
            ["since", "id"],
            into="found",
        )
        actual = collect_sorted_rows(joined.select("probe", "found.id"))

    def get_latest_version_id(key, as_of):
        candidates = [
            version
            for version in versions
            if None not in (key, as_of) and version[0] == key and version[1] <= as_of
        ]
        return max(candidates)[2] if candidates else None

    assert actual == [
        (probe_id, get_latest_version_id(key, as_of)) for probe_id, key, as_of in probes
    ]


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(7)
    groups = {
        size: sorted(float(rng.randrange(40)) for _ in range(size))
        for size in (1, 2, 4, 5, 10, 333)
    }
    df = spark.createDataFrame(
        [(size, value) for size in groups for value in groups[size]],
        "n int, value double",
    )
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10), "top": Fraction(1)}
    expected = [
        (n, *[values[math.ceil(n * q) - 1] for q in quantiles.values()])
        for n, values in groups.items()
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted_rows(exact_quantiles(df, ["n"], "value", **quantiles))
            == expected
        )


def test_ties_share_a_rank(spark):
    df = create_literal_df(
        spark,
        [("a", 5), ("a", 9), ("a", 9), ("a", 1), (None, 2), (None, 3)],
        "unit string, n int",
    )
    expected = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("unit").orderBy(F.desc("n")))
    )
    assert_results_equal(rank_by_count(df, ["unit"], "n", "rank"), expected)
