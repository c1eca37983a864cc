"""Exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper nodes would have every bit set. Instead,
each document is routed to a few candidate groups such that any two similar documents share at least one. Each group,
or each block of an oversized group, has its own trees. Every similar pair is found by traversing them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm import tiles
from wardhouse.llm.arrays import flatten_lists, label_connected_components
from wardhouse.llm.corpus import deduplicate_by_id
from wardhouse.llm.shingles import find_shared_shingles
from wardhouse.llm.signature_tree import find_similar_sets
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.scratch import materialize

# Approximate upper and lower bounds on documents per block, regardless of document length.
_MOST_PER_BLOCK, _FEWEST_PER_BLOCK = 1024, 4


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the similarity join. Two documents match if ``100 * intersection >= percent * union``.

    Attributes:
        sizes: Shingle set size (``n_shingles``) per ``doc_id``.
        copies: Each ``doc_id`` whose set is identical to a lower id's, with the minimum such id as ``representative``.
        sets: Representatives with enough shared shingles for a possible match: ``id``, ``size`` and ``shared``.
        members: Their candidate groups: ``group``, ``id``, ``weight`` and ``typical`` (how common the shingles are).
    """

    percent: int
    block_shingles: int
    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        *,
        width: int = 5,
        percent: int = 80,
        shard_bytes: int = 16 * 2**20,
        block_shingles: int = 2**18,
    ) -> JaccardJoin:
        """Prepare the join by shingling the full ``text`` of each document.

        A task either filters the shingles of about ``shard_bytes`` of text, using roughly eight times that much memory,
        or compares two blocks of about ``block_shingles`` shingles. Neither setting affects the result.

        Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``width`` words yields one
        shingle. Null or blank text yields an empty set and matches nothing. Rows are deduplicated by ``doc_id``, rows
        with a null id are dropped, other columns are ignored, and empty input gives empty results.
        """
        if not 0 < percent <= 100:
            raise ValueError("percent must be between 1 and 100")
        documents = deduplicate_by_id(
            documents.select("doc_id", "text").dropna(subset="doc_id"), "doc_id"
        )
        shared, size = F.col("shared"), F.col("size")
        # A set can only be an exact duplicate if all of its shingles are shared.
        fingerprint = F.when(
            (size > 0) & (F.size(shared) == size),
            F.array(size, F.get(shared, 0), F.xxhash64(shared)),
        )
        candidate_shingles = F.when(
            (size > 0) & _meets_overlap_threshold(F.size(shared), percent), shared
        )
        shingled = find_shared_shingles(documents, width, shard_bytes)
        shingled = materialize(
            shingled.select(
                "doc_id",
                size,
                fingerprint.alias("fingerprint"),
                candidate_shingles.alias("shared"),
            )
        )

        duplicates = materialize(
            _find_exact_duplicates(shingled.select("doc_id", "fingerprint").dropna())
        )
        sets = shingled.dropna(subset="shared").join(duplicates, "doc_id", "anti")
        sets = materialize(sets.select(F.col("doc_id").alias("id"), size, shared))
        min_weight, max_weight = (
            max(1, block_shingles // count)
            for count in (_MOST_PER_BLOCK, _FEWEST_PER_BLOCK)
        )
        weight = F.least(F.greatest(size, F.lit(min_weight)), F.lit(max_weight))
        members = materialize(
            _route_by_prefix(sets, percent).withColumn("weight", weight).drop("size")
        )
        return cls(
            percent,
            block_shingles,
            shingled.select("doc_id", size.alias("n_shingles")),
            duplicates,
            sets,
            members,
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        A near-duplicate cluster has a quadratic number of edges, nearly all of them redundant. The first pass therefore
        compares only adjacent blocks of each group, which connects such clusters. The second pass compares all blocks
        but skips pairs within the largest component. Connectivity is fully preserved.
        """
        oversized_groups = tiles.find_oversized_groups(
            self.members, self.block_shingles
        )
        edges = self._compare(
            tiles.build_adjacent_tiles(self.members, oversized_groups),
            _build_spanning_edges,
            "src long, dst long",
        )
        roots = connected_components(edges.union(self.copies))
        pending_groups = oversized_groups.filter(F.col("blocks") > 2)
        if not pending_groups.isEmpty():
            hot_keys = HotKeys.from_counts(pending_groups, "group", "total", "id")
            members = lookup_join(
                self.members, pending_groups, "group", "semi", hot=hot_keys
            )
            members = members.join(roots.toDF("id", "family"), "id", "left")
            members = members.withColumn("family", F.coalesce("family", "id"))
            remaining_tiles = tiles.covering_tiles(members, self.block_shingles)
            bridging_edges = materialize(
                self._compare(
                    remaining_tiles, _build_bridging_edges, "src long, dst long"
                )
            )
            if not bridging_edges.isEmpty():
                roots = connected_components(bridging_edges.union(roots))
        labelled = self.sizes.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``doc_id_a < doc_id_b``, with ``overlap`` and ``union`` sizes.

        Identical sets appear only as their representative; ``copies`` lists the duplicates.
        """
        unlabelled_members = self.members.withColumn("family", F.lit(None).cast("long"))
        schema = "doc_id_a long, doc_id_b long, overlap long, union long"
        return self._compare(
            tiles.covering_tiles(unlabelled_members, self.block_shingles),
            _build_all_edges,
            schema,
        ).distinct()

    def _compare(
        self,
        tile_assignments: DataFrame,
        build_edges: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Search each tile's signature trees for similar pairs and convert them to rows with ``build_edges``."""
        percent = self.percent

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            matches = find_similar_sets(
                *flatten_lists(tile["shared"]),
                tile["size"].to_numpy(),
                *tiles.get_block_indices(tile),
                percent,
            )
            return build_edges(tile, *matches)

        tile_sets = lookup_join(
            tile_assignments,
            self.sets,
            "id",
            hot=HotKeys.of(tile_assignments, "id", [*tiles.TILE_KEYS, "id"]),
        )
        return tile_sets.groupBy(tiles.TILE_KEYS).applyInArrow(compare_tile, schema)


def _meets_overlap_threshold(overlap: Column, percent: int) -> Column:
    return 100 * overlap.cast("long") >= percent * F.col("size")


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative")
    )
    matched = lookup_join(
        fingerprints,
        representatives,
        "fingerprint",
        hot=HotKeys.of(fingerprints, "fingerprint", "doc_id"),
    )
    return matched.filter(F.col("doc_id") != F.col("representative")).select(
        "doc_id", "representative"
    )


def _route_by_prefix(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to candidate groups by its rarest shingles (prefix filtering).

    With shingles ordered by ascending document frequency, the entire overlap of two similar sets lies at or after
    their first shared shingle. A set therefore only needs to be routed by shingles whose suffix is long enough to meet
    the threshold. A shingle's group key is the minimum id of the sets that contain it, so the many shingles shared by
    a few near duplicates map to the same group, and each set is assigned to it once.
    """
    postings = sets.select("id", "size", F.explode("shared").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("id").alias("group")
    )
    routed = lookup_join(
        postings,
        shingle_stats.filter(F.col("holders") > 1),
        "shingle",
        hot=HotKeys.of(postings, "shingle", "id"),
    )
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("holders"), F.desc("group")
    )
    return (
        routed.groupBy("id", "size", "holders", "group")
        .count()
        .withColumn("remaining", F.sum("count").over(frequency_window))
        .withColumn(
            "typical",
            F.sum(F.col("count") * F.col("holders")).over(Window.partitionBy("id"))
            / F.col("size"),
        )
        .filter(_meets_overlap_threshold(F.col("remaining"), percent))
        .select("group", "id", "size", "typical")
        .distinct()
    )


def _build_spanning_edges(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, _overlap: np.ndarray
) -> pa.Table:
    return _build_spanning_forest(tile["id"].to_numpy(), one, other)


def _build_bridging_edges(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, _overlap: np.ndarray
) -> pa.Table:
    component_ids, component_indices = np.unique(
        tile["family"].to_numpy(), return_inverse=True
    )
    return _build_spanning_forest(
        component_ids, component_indices[one], component_indices[other]
    )


def _build_spanning_forest(
    nodes: np.ndarray, one: np.ndarray, other: np.ndarray
) -> pa.Table:
    """Return a minimal edge set with the same connected components as the input edges."""
    roots = nodes[label_connected_components(len(nodes), one, other)]
    return pa.table({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})


def _build_all_edges(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, overlap: np.ndarray
) -> pa.Table:
    ids = tile["id"].to_numpy()
    sizes = tile["size"].to_numpy()
    endpoints = {
        "doc_id_a": ids[np.minimum(one, other)],
        "doc_id_b": ids[np.maximum(one, other)],
    }
    return pa.table(
        {**endpoints, "overlap": overlap, "union": sizes[one] + sizes[other] - overlap}
    )
