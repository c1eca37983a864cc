"""Exact top-k inner product search over sparse integer vectors, using MaxScore (Turtle and Flood, 1995).

Candidates are hash-partitioned into shards and queries into blocks. Each task builds an inverted index for one shard
and runs one block of queries against it, and the per-shard results are merged for each query. Both tables can be
arbitrarily large: neither is broadcast, and no task holds more than one shard and one block.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import flatten_lists, lengths_to_offsets, lengths_to_run_ids
from wardhouse.llm.corpus import deduplicate_by_id
from wardhouse.llm.tasks import prepare_executors
from wardhouse.operators.dedup import top_k_per_key
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import Snapshot

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62
# The initial threshold uses this many candidates per result, selected by the top quarter of terms by upper bound.
_SEEDS_PER_RESULT = 8
_CELL_KEY = ("shard", "block")


def quantize(embedding: Column | str, scale: int) -> Column:
    """Convert a dense vector to a map from index to ``floor(scale * x)``. Values that don't fit int64 become null."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    weights = F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**63, F.floor(component))
    )
    return F.map_from_arrays(
        F.transform(embedding, lambda _, position: position), weights
    )


class IndexShard:
    """An inverted index over one shard of candidates, with row indices assigned in id order."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, counts: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.size = len(counts)
        self._rows = lengths_to_run_ids(counts)[order]
        self._weights = weights[order]
        self._terms, lengths = np.unique(terms, return_counts=True)
        self._starts = lengths_to_offsets(lengths)
        self._keys = lengths_to_run_ids(lengths) * self.size + self._rows
        self._lowest = np.minimum.reduceat(self._weights, self._starts[:-1])
        self._highest = np.maximum.reduceat(self._weights, self._starts[:-1])

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` candidates, breaking ties by lowest index.

        Terms are sorted by the upper bound on their score contribution. The lowest, whose bounds sum to less than
        the k-th best score seen, are non-essential: they cannot put a candidate in the top k on their own. Only the
        posting lists of essential terms are traversed. The rest are probed, highest bound first, for candidates that
        can still reach the threshold.
        """
        is_indexed = np.searchsorted(self._terms, terms) < np.searchsorted(
            self._terms, terms, "right"
        )
        list_ids = np.searchsorted(self._terms, terms[is_indexed])
        weights = weights[is_indexed]
        bounds = np.maximum(
            weights * self._lowest[list_ids], weights * self._highest[list_ids]
        ).clip(0)
        order = np.argsort(bounds)
        list_ids = list_ids[order]
        weights = weights[order]
        cumulative_bounds = list(accumulate(bounds[order].tolist()))

        scores = np.zeros(self.size, np.int64)
        first_seed_term = 3 * len(list_ids) // 4
        self._traverse(list_ids[first_seed_term:], weights[first_seed_term:], scores)
        seeds = np.argpartition(-scores, min(_SEEDS_PER_RESULT * k, self.size) - 1)[
            : _SEEDS_PER_RESULT * k
        ]
        threshold = int(
            np.sort(weights @ self._probe(list_ids[:, None], seeds))[-k:][0]
        )

        first_essential = min(
            bisect_left(cumulative_bounds, threshold), first_seed_term
        )
        self._traverse(
            list_ids[first_essential:first_seed_term],
            weights[first_essential:first_seed_term],
            scores,
        )
        rows = np.arange(self.size)
        for term in reversed(range(first_essential)):
            competitive = np.flatnonzero(scores >= threshold - cumulative_bounds[term])
            rows = rows[competitive]
            scores = scores[competitive] + weights[term] * self._probe(
                list_ids[term], rows
            )
        qualifying = np.flatnonzero(scores >= threshold)
        top_indices = qualifying[np.argsort(-scores[qualifying], kind="stable")[:k]]
        return rows[top_indices], scores[top_indices]

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for start, end, weight in zip(
            self._starts[list_ids], self._starts[list_ids + 1], weights
        ):
            rows = slice(None) if end - start == self.size else self._rows[start:end]
            scores[rows] += weight * self._weights[start:end]

    def _probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows`` in the given posting lists, returning zero for missing postings."""
        if np.all(self._starts[list_ids + 1] - self._starts[list_ids] == self.size):
            return self._weights[self._starts[list_ids] + rows]
        keys = list_ids * self.size + rows
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[positions] == keys, self._weights[positions], 0)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, postings_per_task: int = 2**20
) -> DataFrame:
    """Find the top ``k`` candidates for each query by inner product.

    Both inputs have columns ``(vec_id, terms)``, where ``terms`` maps integer terms to integer weights.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Every candidate except the one with the query's
    id is ranked, even with a zero or negative score, and ties are broken by lowest id. A query gets fewer than ``k``
    rows only if there are too few candidates. Vectors that are null, contain a null weight, or have a norm large
    enough to overflow a score are excluded. Rows are deduplicated by id, rows with a null id are dropped, and other
    columns are ignored. Empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    query_vecs = _snapshot_valid_vectors(queries)
    candidate_vecs = _snapshot_valid_vectors(candidates)
    num_shards, num_blocks = (
        max(1, math.ceil(side.metrics["postings"] / postings_per_task))
        for side in (candidate_vecs, query_vecs)
    )
    # Each shard is indexed once per block, so add only enough blocks to keep all cores busy.
    num_blocks = max(
        num_blocks, math.ceil(spark.sparkContext.defaultParallelism / num_shards)
    )

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_buckets)

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k)

    prepare_executors(spark)
    query_rows = query_vecs.rows.withColumns(
        {
            "shard": explode_buckets(num_shards),
            "block": assign_bucket(num_blocks),
            "is_query": F.lit(True),
        }
    )
    candidate_rows = candidate_vecs.rows.withColumns(
        {
            "shard": assign_bucket(num_shards),
            "block": explode_buckets(num_blocks),
            "is_query": F.lit(False),
        }
    )
    # Each (shard, block) cell is compute-heavy for its size, so partitions must not be coalesced by size.
    cells = query_rows.union(candidate_rows).repartition(
        4 * min(num_shards * num_blocks, get_shuffle_partitions(spark)), *_CELL_KEY
    )
    local_top_k = cells.groupBy(*_CELL_KEY).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    merged = top_k_per_key(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


def _snapshot_valid_vectors(df: DataFrame) -> Snapshot:
    terms, weights = (
        extract("terms").cast("array<long>") for extract in (F.map_keys, F.map_values)
    )
    df = df.select(
        F.col("vec_id").cast("long"), terms.alias("terms"), weights.alias("weights")
    )
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + F.pow(weight, 2)
    )
    valid_vectors = deduplicate_by_id(df.dropna(subset="vec_id"), "vec_id").filter(
        squared_norm < _MAX_SQUARED_NORM
    )
    return Snapshot(valid_vectors, postings=F.zeroifnull(F.sum(F.size("terms") + 1)))


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    queries = cell.filter(cell["is_query"])
    candidates = cell.filter(pc.invert(cell["is_query"])).sort_by("vec_id")
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        ids = candidates["vec_id"].to_numpy()
        shard = IndexShard(*_flatten_postings(candidates))
        terms, weights, counts = _flatten_postings(queries)
        offsets = lengths_to_offsets(counts)
        for query_id, start, end in zip(
            queries["vec_id"].to_numpy(), offsets, offsets[1:]
        ):
            # Fetch one extra result in case the query matches itself.
            rows, scores = shard.search(terms[start:end], weights[start:end], k + 1)
            results.append(
                np.stack([np.full_like(rows, query_id), ids[rows], scores])[
                    :, ids[rows] != query_id
                ]
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _flatten_postings(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return flatten_lists(vectors["terms"])[0], *flatten_lists(vectors["weights"])
