"""Find near-duplicate embeddings by comparing within projection forest leaves and computing connected components.

Pairs are never materialized as rows. Each tile of a leaf emits a link count per vector and a spanning forest of its
links. A pair that shares several leaves is counted only in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm import arrays, tiles
from wardhouse.llm.balls import links_within_balls, with_balls
from wardhouse.llm.corpus import bounded_sample, is_finite_vector, deduplicate_by_id
from wardhouse.llm.projection_forest import (
    ProjectionForest,
    ForestParams,
    to_unit_vectors,
)
from wardhouse.llm.tasks import prepare_executors
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.scratch import Snapshot, materialize


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    shape: ForestParams = ForestParams(),
    block_rows: int = 2048,
) -> DataFrame:
    """Link the ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the minimum id in the
    connected component) and ``kept`` (whether the row has that id). Pairs below the threshold are never linked. A pair
    above it is missed only if every tree separates it, which never happens to identical vectors. A leaf with more than
    ``block_rows`` vectors is compared in tiles, skipping only pairs within a dense cluster, which are guaranteed to link.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked. Shorter vectors are
    zero-padded. Rows are deduplicated by id, rows with a null id are dropped, and other columns are ignored. An empty
    input produces an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    ).dropna(subset="id")
    vectors_df = deduplicate_by_id(vectors_df, "id")
    valid_df = vectors_df.filter(
        is_finite_vector("embedding") & F.exists("embedding", lambda x: x != 0)
    )
    distinct_vectors = Snapshot(
        valid_df.groupBy("embedding").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        ),
        count=F.count("*"),
        dimensions=F.coalesce(F.max(F.size("embedding")), F.lit(1)),
    )
    dimensions = distinct_vectors.metrics["dimensions"]
    indexed_df = with_balls(
        _build_index(distinct_vectors, threshold, shape),
        dimensions,
        threshold,
        block_rows,
    )
    leaf_links = _compare_leaves(indexed_df, dimensions, threshold, block_rows)
    links = materialize(leaf_links.unionByName(links_within_balls(indexed_df)))
    components = connected_components(
        links.select(F.col("id").alias("src"), F.col("root").alias("dst"))
    )

    component_id = F.coalesce("root", "id")
    duplicates_df = (
        distinct_vectors.rows.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components.toDF("id", "root"), "id", "left")
        .select(
            "embedding",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
            component_id.alias("root"),
        )
        .filter(F.col("links") > 0)
    )
    return lookup_join(
        vectors_df,
        duplicates_df,
        "embedding",
        "left",
        hot=HotKeys.of(vectors_df, "embedding", "id"),
    ).select(
        F.col("id").alias("vec_id"),
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _build_index(
    distinct_vectors: Snapshot, threshold: float, shape: ForestParams
) -> DataFrame:
    """Fit the forest on a sample, then materialize every distinct vector with its assigned ``leaves``."""
    spark = distinct_vectors.rows.sparkSession
    dimensions = distinct_vectors.metrics["dimensions"]
    sample = bounded_sample(distinct_vectors.rows, shape.sample_size, "id").toArrow()[
        "embedding"
    ]
    forest = ProjectionForest.fit(
        to_unit_vectors(sample, dimensions),
        distinct_vectors.metrics["count"],
        threshold,
        shape,
    )
    broadcast_forest = spark.sparkContext.broadcast(forest)

    def assign_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield arrays.make_list_array(
                *broadcast_forest.value.leaves(to_unit_vectors(vectors, dimensions))
            )

    prepare_executors(spark)
    return materialize(
        distinct_vectors.rows.withColumn(
            "leaves", F.arrow_udf(assign_leaves, "array<long>")(F.col("embedding"))
        )
    )


def _compare_leaves(
    indexed_df: DataFrame, dimensions: int, threshold: float, block_rows: int
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile.sort_by("id"), dimensions, threshold)

    members = indexed_df.withColumnRenamed("ball", "family").withColumn(
        "weight", F.lit(1)
    )
    tiled_df = tiles.covering_tiles(
        members.withColumn("group", F.explode("leaves")), block_rows
    )
    return tiled_df.groupBy(tiles.TILE_KEYS).applyInArrow(
        compare_tile, "id long, links long, root long"
    )


def _find_links_in_tile(tile: pa.Table, dimensions: int, threshold: float) -> pa.Table:
    unit_vectors, (left, right) = to_unit_vectors(
        tile["embedding"], dimensions
    ), tiles.get_block_indices(tile)
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    # Exclude pairs already counted in a ball or an earlier leaf. Balls get negative ids to avoid colliding with leaf ids.
    leaves, leaf_counts = arrays.flatten_lists(tile["leaves"])
    is_earlier = leaves < tile["group"][0].as_py()
    ball_rows = np.flatnonzero(tile["family"].is_valid().to_numpy())
    _, ball_ids = np.unique(tile["family"].drop_null().to_numpy(), return_inverse=True)
    group_ids = np.append(leaves[is_earlier], -1 - ball_ids)
    row_indices = np.append(
        arrays.lengths_to_run_ids(leaf_counts)[is_earlier], ball_rows
    )
    has_link = adjacency.any(axis=1)[row_indices]
    for group_rows in _group_by_position(group_ids[has_link], row_indices[has_link]):
        adjacency[group_rows[:, None], group_rows] = False

    link_counts = np.einsum("ij,j->i", adjacency, copies)
    roots = ids[arrays.label_connected_components(len(ids), *np.nonzero(adjacency))]
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _group_by_position(
    group_ids: np.ndarray, row_indices: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(group_ids)
    return np.split(
        row_indices[order], np.flatnonzero(arrays.run_start_mask(group_ids[order]))[1:]
    )
