"""Partition a group's pairwise comparisons into tiles, so that a task holds at most two blocks of bounded size.

Members are rows ``(group, id, weight, ...)``. A group whose total weight fits in one block is a single tile. Oversized
groups are hash-partitioned into blocks, and tile ``(group, low, high)`` compares block ``low`` with block ``high``,
which may be the same block. Each member is replicated to every tile that includes its block, tagged with its ``block``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.scratch import materialize

TILE_KEYS = ["group", "low", "high"]


def find_oversized_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Materialize the groups that need multiple ``blocks``, with their ``total`` weight and most ``typical`` member."""
    anchor = F.max_by("id", F.struct("typical", "id"))
    totals = members.groupBy("group").agg(
        F.sum("weight").alias("total"), anchor.alias("anchor")
    )
    return materialize(
        totals.withColumn("blocks", F.ceil(F.col("total") / block_weight)).filter(
            F.col("blocks") > 1
        )
    )


def build_adjacent_tiles(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Pair each block with itself and the next, which is enough to connect a near-duplicate cluster at linear cost.

    Near-duplicates may match their original but not each other, so the most typical member (the anchor) is replicated
    to every block.
    """
    block = F.col("block")
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_anchor = F.col("id") == F.col("anchor")
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    assigned_df = _join_block_layout(members, oversized_groups).withColumn(
        "block", F.explode(block_ids)
    )
    return _explode_to_tiles(
        assigned_df,
        F.greatest(block - 1, F.lit(0)),
        F.least(block + 1, num_blocks - 1),
        members.columns,
    )


def covering_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that cover every pair in a group exactly once, except that pairs within a ``family`` may be skipped.

    Members of a family are already known to match; null means no family. In an oversized group, the family with the
    largest weight gets dedicated blocks that are never compared with each other, so its cost is linear, not quadratic.
    """
    family_weights = members.groupBy("group", "family").agg(
        F.sum("weight").alias("weight")
    )
    main_family = F.max(
        F.when(F.col("family").isNotNull(), F.struct("weight", "family"))
    )
    layouts = family_weights.groupBy("group").agg(
        F.sum("weight").alias("total"),
        main_family["family"].alias("main_family"),
        F.ceil(main_family["weight"] / block_weight).alias("main_blocks"),
        F.ceil(
            (F.sum("weight") - F.zeroifnull(main_family["weight"])) / block_weight
        ).alias("other_blocks"),
    )
    oversized_groups = materialize(layouts.filter(F.col("total") > block_weight))

    is_main = F.col("family") == F.col("main_family")
    other_blocks = F.coalesce("other_blocks", F.lit(1))
    main_blocks = F.zeroifnull("main_blocks")
    block = F.when(is_main, other_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(other_blocks)
    )
    assigned_df = (
        _join_block_layout(members, oversized_groups)
        .filter(other_blocks > 0)
        .withColumn("block", block)
    )
    return _explode_to_tiles(
        assigned_df,
        F.lit(0),
        other_blocks + F.when(is_main, 0).otherwise(main_blocks) - 1,
        members.columns,
    )


def get_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks. A single-block tile returns the same object twice."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    return left, left if low == high else np.flatnonzero(blocks == high)


def _join_block_layout(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    return lookup_join(
        members,
        oversized_groups,
        "group",
        "left",
        hot=HotKeys.from_counts(oversized_groups, "group", "total", "id"),
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id"), F.greatest(num_blocks, F.lit(1)))


def _explode_to_tiles(
    assigned_df: DataFrame,
    first_partner: Column,
    last_partner: Column,
    columns: list[str],
) -> DataFrame:
    paired_df = assigned_df.withColumn(
        "partner", F.explode(F.sequence(first_partner, last_partner))
    )
    tile_columns = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return paired_df.select(*columns, "block", *tile_columns)
