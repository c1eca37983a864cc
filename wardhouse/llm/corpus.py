"""Corpus table reader and the edge-case handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.sources.extracts import table_path

_NUM_HASH_BUCKETS = 2**40


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate by id, keeping the row whose JSON representation sorts first. Rows with a null id are all kept.

    Ids are usually unique, so the id column is checked first to avoid shuffling wide rows unnecessarily.
    """
    has_id = F.col(id_col).isNotNull()
    if df.filter(has_id).groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    packed = df.filter(has_id).select(id_col, F.struct("*").alias("row"))
    deduplicated = packed.groupBy(id_col).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return deduplicated.select("row.*").union(df.filter(~has_id))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    packed = df.select(F.struct("*").alias("row"), struct_col.alias("result"))
    field_names = {name.lower() for name in packed.schema["result"].dataType.names}
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return packed.select(*passthrough_cols, "result.*")


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``hash_cols``, so the result does not depend on partitioning."""
    bucket = F.pmod(F.xxhash64(*hash_cols), _NUM_HASH_BUCKETS)
    # Without this prefilter, every task would send its own top ``max_rows`` rows to the final merge.
    candidates = df.filter(
        bucket < _NUM_HASH_BUCKETS * min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    )
    return candidates.orderBy(bucket, *hash_cols).limit(max_rows)


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )
