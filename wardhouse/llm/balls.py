"""Find dense clusters (balls) in oversized projection forest leaves, to skip pairwise comparisons within them.

A ball's radius is half the angle of the similarity threshold, so any two vectors in it are linked. Centres are fitted
per oversized leaf, so clusters are found regardless of their number or their share of the table.
Balls are only an optimisation: a vector outside every ball is compared with all other vectors in its leaves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import make_list_array
from wardhouse.llm.projection_forest import (
    group_similar_vectors,
    normalize_rows,
    to_unit_vectors,
)
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.scratch import Snapshot, materialize

# Approximate sample size per leaf for fitting centres, and the minimum number of sampled vectors to form a ball.
_SAMPLED_PER_LEAF, _SAMPLED_PER_BALL = 256, 3
_CENTRES_SCHEMA = "leaf long, count long, id long, rank long, centre array<double>"


def with_balls(
    indexed: DataFrame, dimensions: int, threshold: float, block_rows: int
) -> DataFrame:
    """Add a ``ball`` column to materialised ``(id, embedding, leaves)`` rows, null for vectors outside every ball.

    A leaf is oversized if it has more than ``block_rows`` vectors. Each vector is assigned within its largest leaf.
    """
    leaf_rows = indexed.select("id", F.explode("leaves").alias("leaf"))
    oversized = materialize(
        leaf_rows.groupBy("leaf").count().filter(F.col("count") > block_rows)
    )
    if oversized.isEmpty():
        return indexed.withColumn("ball", F.lit(None).cast("long"))
    candidates = lookup_join(
        leaf_rows,
        oversized,
        "leaf",
        hot=HotKeys.from_counts(oversized, "leaf", "count", "id"),
    )
    largest_leaves = candidates.groupBy("id").agg(
        F.max(F.struct("count", "leaf")).alias("home")
    )
    members = Snapshot(
        indexed.join(largest_leaves, "id").select("id", "embedding", "home.*")
    )

    def fit(sample: pa.Table) -> pa.Table:
        return _find_centres(sample.sort_by("id"), dimensions, threshold)

    def assign(block: pa.Table, centres: pa.Table) -> pa.Table:
        return _assign_to_balls(block, centres.sort_by("rank"), dimensions, threshold)

    sampled = members.rows.filter(F.pmod(F.xxhash64("id"), "count") < _SAMPLED_PER_LEAF)
    fitted = sampled.groupBy("leaf").applyInArrow(fit, _CENTRES_SCHEMA)
    num_blocks = F.ceil(F.col("count") / block_rows)
    blocks = members.rows.withColumn(
        "block", F.pmod(F.xxhash64("leaf", "id"), num_blocks)
    ).groupBy("leaf", "block")
    replicas = fitted.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).groupBy("leaf", "block")
    result = materialize(
        indexed.join(
            blocks.cogroup(replicas).applyInArrow(assign, "id long, ball long"),
            "id",
            "left",
        )
    )
    members.release()
    return result


def links_within_balls(indexed: DataFrame) -> DataFrame:
    """Return each ball member's ``id``, ``links`` (total ``copies`` of other members) and ``root`` (ball's min id)."""
    members = indexed.dropna(subset="ball").select("id", "ball", "copies")
    ball_stats = members.groupBy("ball").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    joined = lookup_join(
        members, ball_stats, "ball", hot=HotKeys.of(members, "ball", "id")
    )
    return joined.select(
        "id", (F.col("total") - F.col("copies")).alias("links"), "root"
    )


def _find_centres(sample: pa.Table, dimensions: int, threshold: float) -> pa.Table:
    """Return the ``centre``, size ``rank`` and representative ``id`` of each dense cluster in a leaf's sample."""
    vectors = to_unit_vectors(sample["embedding"], dimensions)
    clusters = [
        group
        for group in group_similar_vectors(vectors, threshold)
        if len(group) >= _SAMPLED_PER_BALL
    ]
    clusters.sort(key=len, reverse=True)
    centres = normalize_rows(
        np.array([vectors[group].sum(axis=0) for group in clusters]).reshape(
            -1, dimensions
        )
    )
    representatives = sample.select(["leaf", "count", "id"]).take(
        np.array([group[0] for group in clusters], np.int64)
    )
    ranked = representatives.append_column("rank", pa.array(np.arange(len(clusters))))
    return ranked.append_column(
        "centre", make_list_array(centres.ravel(), np.full(len(clusters), dimensions))
    )


def _assign_to_balls(
    block: pa.Table, centres: pa.Table, dimensions: int, threshold: float
) -> pa.Table:
    """Assign each ``id`` in a block to the first ``ball`` that contains it, omitting vectors outside every ball."""
    similarities = (
        to_unit_vectors(block["embedding"], dimensions)
        @ to_unit_vectors(centres["centre"], dimensions).T
    )
    row_indices, ball_indices = np.nonzero(
        similarities >= math.sqrt((1 + threshold) / 2) + 1e-9
    )
    row_indices, first_matches = np.unique(row_indices, return_index=True)
    return pa.table(
        {
            "id": block["id"].take(row_indices),
            "ball": centres["id"].take(ball_indices[first_matches]),
        }
    )
