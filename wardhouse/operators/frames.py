"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return one row per table, including empty tables, with its name in ``name_col`` and its ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from plan literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = [F.struct(*map(F.lit, row)).cast(struct_type) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*values).cast(ArrayType(struct_type)))
    )
