"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

# Hot keys are detected on a 1-in-N sample. Sampling only affects partitioning, never the join result.
_SAMPLING_FACTOR = 32

Columns = str | Sequence[str]


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than half the rows of an average shuffle partition, and the number of salt buckets for each.

    There are at most twice as many hot keys as shuffle partitions, so the table can be broadcast at any data volume.
    It is evaluated lazily as part of the join's plan and triggers no job of its own.

    Attributes:
        parts: The key columns and ``_parts``, the number of salt buckets.
        spread_by: Columns hashed to compute the salt. They should distinguish rows with the same key, as a row id does.
    """

    parts: DataFrame
    spread_by: Columns

    @classmethod
    def of(cls, df: DataFrame, on: Columns, spread_by: Columns) -> HotKeys:
        """Estimate hot keys by sampling a table that is cheap to scan: either the join input or its source."""
        sample = df.filter(
            F.pmod(F.xxhash64(*_to_column_list(spread_by)), _SAMPLING_FACTOR) == 0
        )
        return cls.from_counts(
            sample.groupBy(_to_column_list(on)).count(), on, "count", spread_by
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, on: Columns, count_col: str, spread_by: Columns
    ) -> HotKeys:
        """Derive hot keys from a table with one row per key and that key's row count in ``count_col``."""
        bucket_size = counts.agg(
            F.sum(count_col) / (2 * get_shuffle_partitions(counts.sparkSession))
        ).scalar()
        bucket_counts = counts.select(
            *_to_column_list(on), F.ceil(F.col(count_col) / bucket_size).alias("_parts")
        )
        return cls(bucket_counts.filter(F.col("_parts") > 1), spread_by)

    def stored(self) -> HotKeys:
        """Materialize the hot keys for reuse across query plans."""
        return replace(self, parts=materialize(self.parts))

    def salted(self, df: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket of its key. The salt is deterministic, so predicate pushdown still works."""
        salt = F.pmod(F.xxhash64(*_to_column_list(self.spread_by)), "_parts")
        return self._with_parts(df).withColumn("_salt", salt).drop("_parts")

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        return self._with_parts(df).withColumn("_salt", salts).drop("_parts")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        joined = _null_safe_join(
            df, F.broadcast(self.parts), self.parts.columns[:-1], "left"
        )
        return joined.withColumn("_parts", F.coalesce("_parts", F.lit(1)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Columns,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to ``lookup_df``, which has one or a few rows per key.

    The column order of ``df`` is preserved. Null keys never match unless ``nulls_match`` is set. If ``lookup_df`` is
    within Spark's broadcast threshold, ``df`` is not shuffled. In any shuffle join, regardless of row count, skew is
    handled in two ways.

    The ``hot`` keys are salted, which replicates only their rows of ``lookup_df``.

    Remaining skew is left to adaptive query execution, which only splits a join that has its own shuffles. If the
    lookup was just deduplicated on the key, or the result is grouped by it next, Spark would reuse one shuffle for
    both steps. Null-safe equality partitions by expressions derived from the key, which prevents that reuse.
    """
    keys = _to_column_list(on)
    if not nulls_match:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        lookup_df = lookup_df.filter(keys_not_null)
        if how in ("inner", "semi"):
            df = df.filter(keys_not_null)
    if hot is None or _is_broadcastable(lookup_df):
        return _null_safe_join(df, lookup_df, keys, how)
    return _null_safe_join(
        hot.salted(df), hot.copied(lookup_df), [*keys, "_salt"], how
    ).drop("_salt")


def with_key_count(
    df: DataFrame, on: Columns, spread_by: Columns, weight: str | None = None
) -> DataFrame:
    """Add a ``count`` column with each key's row count or total ``weight``, shuffling the materialized ``df`` once.

    Hot keys are pre-aggregated so their rows stay spread across tasks. All other keys are counted with a window.
    """
    keys = _to_column_list(on)
    total = F.sum(weight) if weight else F.count("*")
    hot_keys = HotKeys.of(df, on, spread_by).stored()
    hot_counts = (
        _null_safe_join(df, F.broadcast(hot_keys.parts), keys, "semi")
        .groupBy(keys)
        .agg(total.alias("count"))
    )
    counted = hot_keys.salted(df).withColumn(
        "_in_part", total.over(Window.partitionBy(*keys, "_salt"))
    )
    counted = _null_safe_join(counted, F.broadcast(hot_counts), keys, "left")
    return counted.select(*df.columns, F.coalesce("count", "_in_part").alias("count"))


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Columns,
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Inner-join tables that may be skewed on either or both sides, using two-dimensional salting."""
    left = right_hot.copied(
        left_hot.salted(left).withColumnRenamed("_salt", "_left_salt")
    )
    right = right_hot.salted(
        left_hot.copied(right).withColumnRenamed("_salt", "_left_salt")
    )
    return lookup_join(left, right, [*_to_column_list(on), "_left_salt", "_salt"]).drop(
        "_left_salt", "_salt"
    )


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    flag_col: str,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` and add a non-null boolean ``flag_col`` indicating whether the key matched."""
    joined = lookup_join(
        df, lookup_df.withColumn(flag_col, F.lit(True)), on, "left", hot=hot
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def find_unmatched_keys(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Materialize the distinct non-null keys of ``df`` that are missing from ``lookup_df``, shuffling only the keys.

    When nearly all keys match, the result can still be broadcast even if ``lookup_df`` is far too large, so wide rows
    can be checked against it without a shuffle. ``df`` should be cheap to scan.
    """
    keys = (
        df.select(on, F.lit(False).alias("_found"))
        .union(lookup_df.select(on, F.lit(True)))
        .dropna()
    )
    return materialize(
        keys.groupBy(on)
        .agg(F.max("_found").alias("_found"))
        .filter(~F.col("_found"))
        .select(on)
    )


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, on: str, *, spread_by: Columns = ()
) -> DataFrame:
    """Filter a large stored table to the keys in a batch. Pass ``spread_by`` unless the key is unique in ``df``.

    Spark cannot broadcast the preserved side of an outer join. Filtering with a semi join first lets it broadcast the
    keys of a small batch instead, so the table is scanned but not shuffled.
    """
    hot_keys = HotKeys.of(df, on, spread_by) if spread_by else None
    return lookup_join(df, batch_df.select(on).distinct(), on, "semi", hot=hot_keys)


def _is_broadcastable(df: DataFrame) -> bool:
    """Spark's own test: the size that it expects against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _to_column_list(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
