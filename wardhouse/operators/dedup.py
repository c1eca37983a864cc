"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import HotKeys, lookup_join


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``k`` rows from each input task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row per non-null key, ordering by the other columns from left to right, nulls last."""
    keyed = df.filter(F.col(key).isNotNull())
    value_cols = [column for column in df.columns if column != key]
    if not value_cols:
        return keyed.distinct()
    if len(value_cols) == 1:
        return (
            keyed.groupBy(key)
            .agg(F.min(value_cols[0]).alias(value_cols[0]))
            .select(df.columns)
        )
    return top_k_per_key(
        keyed, [key], [F.asc_nulls_last(column) for column in value_cols], 1, "_rank"
    ).drop("_rank")


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per non-null key by ``version_cols``, treating null versions as the oldest."""
    keyed = df.filter(F.col(key).isNotNull())
    return top_k_per_key(
        keyed, [key], [F.desc_nulls_last(column) for column in version_cols], 1, "_rank"
    ).drop("_rank")


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Return every row of a table scan, with ``flag_col`` set on all but the first row per key.

    Rows are shuffled once. Only hot keys need a second shuffle, and their rows are never collected into one task.
    """
    numbered = df.select(*keys).withColumn("_row", F.monotonically_increasing_id())
    hot_keys = F.broadcast(HotKeys.of(numbered, keys, "_row").stored().parts)
    is_duplicate = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) > 1
    if hot_keys.isEmpty():
        return df.withColumn(flag_col, is_duplicate)
    unskewed, skewed = (
        lookup_join(df, hot_keys, keys, how, nulls_match=True)
        for how in ("anti", "semi")
    )
    return unskewed.withColumn(flag_col, is_duplicate).union(
        _flag_duplicates_by_split(skewed, keys, order_by, flag_col)
    )


def _flag_duplicates_by_split(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Flag duplicates in two stages, first ranking each key's rows within their input split.

    Only the top row from each split is then ranked in a single task; the rest stay salted by split.
    """
    local_window = Window.partitionBy(*keys, "_split").orderBy(*order_by)
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    return (
        df.withColumn("_split", F.spark_partition_id())
        .withColumn(
            "_salt", F.when(F.row_number().over(local_window) > 1, F.col("_split"))
        )
        .withColumn(
            flag_col,
            F.col("_salt").isNotNull() | (F.row_number().over(salted_window) > 1),
        )
        .drop("_split", "_salt")
    )
