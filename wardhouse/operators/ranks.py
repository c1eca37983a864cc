"""Exact quantiles and ranks that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup_join
from wardhouse.operators.windows import running_sum, apply_split_window, total


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: Fraction
) -> DataFrame:
    """Compute exact quantiles per key, with one output column per named fraction.

    Each quantile is the smallest value whose cumulative distribution reaches the fraction. Spark's exact percentiles
    hold all of a group's distinct values in memory, which does not scale to high-cardinality columns such as prices.
    """
    histogram = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()
    cumulative = apply_split_window(
        histogram, keys, [value], _so_far=running_sum("count"), _all=total("count")
    )

    def quantile(fraction: Fraction) -> Column:
        reaches_fraction = (
            F.col("_so_far") * fraction.denominator
            >= F.col("_all") * fraction.numerator
        )
        return F.min(F.when(reaches_fraction, F.col(value)))

    return cumulative.groupBy(*keys).agg(
        *[quantile(fraction).alias(name) for name, fraction in fractions.items()]
    )


def rank_by_count(
    rows: DataFrame, keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` of each row within its key by descending ``count_col``. Reads ``rows`` twice.

    Counts that sum to n have at most sqrt(2n) distinct values, so only a small histogram needs sorting.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = rows.groupBy(*keys, count_col).agg(F.count("*").alias("_rows"))
    ranks = histogram.select(
        *keys,
        count_col,
        (F.zeroifnull(F.sum("_rows").over(preceding)) + 1).cast("int").alias(rank_col),
    )
    return lookup_join(rows, ranks, [*keys, count_col], nulls_match=True)
