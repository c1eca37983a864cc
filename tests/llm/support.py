"""Helpers for building small corpora and brute-force reference results. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use themselves, included to catch name collisions.
CONFLICTING_COLUMNS = "row result id size count group shared lines dropped length rank place score Spans ids redacted".split()


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and append any ``CONFLICTING_COLUMNS`` not already in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    existing_columns = [name.lower() for name in df.columns]
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name.lower() not in existing_columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_test_df(spark, rows, "doc_id long, text string")


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(count)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(words(random.Random(seed), num_words))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
