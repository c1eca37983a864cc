"""A forest of random-projection spill trees over unit vectors (Dasgupta and Sinha, 2013).

Each node splits its vectors at the median of their projections onto a random direction. Vectors near the split spill
into both children, so near duplicates are rarely separated, and a pair missed by one tree is likely found by another.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardhouse.llm.arrays import flatten_lists

# Approximate number of samples a node needs to fit its own median. Deeper nodes pool their ancestor's samples.
_SAMPLES_PER_NODE = 64


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters that control the trade-off between recall and compute cost.

    Attributes:
        trees: Number of independent trees.
        leaf_size: Vectors per leaf before spill. Determines the depth, which is logarithmic in the row count.
        spill: Half-width of the overlap at a split, as a fraction of the distance at the similarity threshold.
        forks: Maximum spills per root-to-leaf path. Beyond this, a vector follows only its own side of each split.
        sample_size: Maximum number of vectors used to fit the splits.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.3
    forks: int = 4
    sample_size: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class ProjectionForest:
    """A fitted random-projection forest.

    Attributes:
        directions: Projection directions, indexed by level, tree and component.
        cuts: Split values, indexed by level, tree and node path. Paths are truncated at depth ``fitted``.
    """

    directions: np.ndarray
    cuts: np.ndarray
    fitted: int
    margin: float
    forks: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_rows: int, threshold: float, params: ForestParams
    ) -> ProjectionForest:
        """Fit the forest to a ``sample`` of unit vectors from a table with ``num_rows`` rows."""
        # Keep one vector per near-duplicate cluster. Otherwise the medians would fall inside large clusters.
        deduplicated = sample[
            [group[0] for group in group_similar_vectors(sample, threshold)]
        ]

        depth = math.ceil(math.log2(max(num_rows / params.leaf_size, 1)))
        fitted_depth = int(math.log2(max(len(deduplicated) / _SAMPLES_PER_NODE, 1)))
        directions = np.random.default_rng(params.seed).normal(
            size=(depth, params.trees, sample.shape[1])
        )
        splits = np.stack(
            [
                _compute_median_splits(
                    directions[:, tree] @ deduplicated.T, fitted_depth
                )
                for tree in range(params.trees)
            ],
            axis=1,
        )
        margin = params.spill * math.sqrt(2 - 2 * threshold)
        return cls(directions, splits, fitted_depth, margin, params.forks)

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of leaf ids ordered by input vector, and the number of leaves per vector."""
        depth, num_trees, _ = self.directions.shape
        rows, trees = np.divmod(np.arange(len(unit_vectors) * num_trees), num_trees)
        paths, spill_counts = np.zeros_like(rows), np.zeros_like(rows)
        for level in range(depth):
            projections = (unit_vectors @ self.directions[level].T)[rows, trees]
            split_offsets = (
                projections
                - self.cuts[level, trees, paths >> max(level - self.fitted, 0)]
            )
            spill_mask = (np.abs(split_offsets) < self.margin) & (
                spill_counts < self.forks
            )
            paths = 2 * paths + (split_offsets > 0)
            paths = np.append(paths, paths[spill_mask] ^ 1)
            rows, trees, spill_counts = (
                np.append(values, values[spill_mask])
                for values in (rows, trees, spill_counts + spill_mask)
            )
        return (trees << depth | paths)[np.argsort(rows, kind="stable")], np.bincount(
            rows, minlength=len(unit_vectors)
        )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert non-zero Arrow vectors to a matrix of unit rows, zero-padded to ``dimensions`` columns."""
    components, lengths = flatten_lists(vectors)
    padded = np.zeros((len(lengths), dimensions))
    padded[np.arange(dimensions) < lengths[:, None]] = components
    return normalize_rows(padded)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows, which must be non-zero. Scaling by the largest component avoids overflow and underflow."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def group_similar_vectors(
    unit_vectors: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Greedily group each unassigned vector with all unassigned vectors at cosine similarity >= ``threshold``."""
    groups = []
    is_unassigned = np.ones(len(unit_vectors), bool)
    for start in range(0, len(unit_vectors), 256):
        for leader, is_similar in enumerate(
            unit_vectors[start : start + 256] @ unit_vectors.T >= threshold, start
        ):
            if is_unassigned[leader]:
                is_similar[leader] = True
                groups.append(np.flatnonzero(is_similar & is_unassigned))
                is_unassigned &= ~is_similar
    return groups


def _compute_median_splits(projections: np.ndarray, fitted_depth: int) -> np.ndarray:
    """Compute one tree's split values from the sample's projections at each level."""
    splits = np.zeros((len(projections), 2**fitted_depth))
    nodes = np.zeros(projections.shape[1], int)
    for level, level_projections in enumerate(projections):
        for node in np.unique(nodes):
            splits[level, node] = np.median(level_projections[nodes == node])
        if level < fitted_depth:
            nodes = 2 * nodes + (level_projections > splits[level, nodes])
    return splits
