"""Set similarity join between two blocks of sets, using a signature tree for each block.

A leaf stores the bitmap of one set. An internal node stores the OR of its descendants' bitmaps and the range of their
sizes, which give an upper bound on the overlap between the sets under any two nodes. Node pairs that cannot reach the
threshold are pruned along with their subtrees. Each token maps to a unique bit, so the bound is exact at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardhouse.llm.arrays import lengths_to_run_ids

FANOUT = 4
# Node pairs are evaluated in batches of roughly this many bitmap words.
_WORDS_PER_STEP = 2**20


@dataclass(frozen=True)
class TreeLevel:
    """One level of a signature tree.

    Attributes:
        bitmaps: Per node, the union of the tokens of all sets in its subtree.
        least_size: Per node, the minimum set size.
        most_bits: Per node, the maximum set size, excluding tokens that occur in only one set.
        below: The child level, where the children of node ``n`` start at index ``n * FANOUT``.
    """

    bitmaps: np.ndarray
    least_size: np.ndarray
    most_bits: np.ndarray
    below: TreeLevel | None = None

    def root(self) -> TreeLevel:
        """Build the parent levels bottom-up and return the single-node root level."""
        if len(self.bitmaps) == 1:
            return self
        offsets = np.arange(0, len(self.bitmaps), FANOUT)
        size_bounds = np.minimum.reduceat(
            self.least_size, offsets
        ), np.maximum.reduceat(self.most_bits, offsets)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, offsets), *size_bounds, self
        ).root()


def find_similar_sets(
    tokens: np.ndarray,
    token_counts: np.ndarray,
    set_sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Find the pairs of sets whose Jaccard similarity is at least ``percent``.

    Args:
        tokens: The concatenated tokens of all sets. Tokens that occur in only one set may be omitted.
        token_counts: The number of entries in ``tokens`` for each set.
        set_sizes: The full size of each set, including omitted tokens.
        left: Indices of the sets on the left side.
        right: Indices of the sets on the right side. If this is the same object as ``left``, each pair is reported once.
        percent: The minimum similarity, as a percentage.

    Returns:
        An array of shape ``(3, num_pairs)`` with the left index, right index and overlap of each pair.
    """
    matches = [np.zeros((3, 0), np.int64)]
    if len(left) and len(right):
        bitmaps, first_bit = _build_bitmaps(tokens, token_counts)

        def build_tree(set_ids: np.ndarray) -> tuple[np.ndarray, TreeLevel]:
            # Tokens are hashes, so similar sets usually share their first bit. Sorting by it keeps node bitmaps sparse.
            set_ids = set_ids[np.lexsort((set_sizes[set_ids], first_bit[set_ids]))]
            return (
                set_ids,
                TreeLevel(
                    bitmaps[set_ids], set_sizes[set_ids], _bits_in(bitmaps[set_ids])
                ).root(),
            )

        (left_ids, left_root), (right_ids, right_root) = (
            [build_tree(left)] * 2
            if left is right
            else [build_tree(left), build_tree(right)]
        )
        for left_idx, right_idx, overlap in _traverse(
            left_root, right_root, np.zeros(1, int), np.zeros(1, int), percent
        ):
            matches.append(
                np.stack([left_ids[left_idx], right_ids[right_idx], overlap])
            )
    pairs = np.hstack(matches)
    return pairs[:, pairs[0] != pairs[1]]


def _build_bitmaps(
    tokens: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and lowest set bit, encoding only tokens that occur in at least two sets."""
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[token_ids] > 1
    num_bits = np.count_nonzero(frequencies > 1)
    bits = (np.cumsum(frequencies > 1) - 1)[token_ids[is_shared]]
    set_ids = lengths_to_run_ids(token_counts)[is_shared]
    bitmaps = np.zeros((len(token_counts), num_bits // 64 + 1), np.uint64)
    first_bit = np.full(len(token_counts), num_bits)
    np.add.at(
        bitmaps.ravel(),
        set_ids * bitmaps.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    np.minimum.at(first_bit, set_ids, bits)
    return bitmaps, first_bit


def _traverse(
    left: TreeLevel,
    right: TreeLevel,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Recurse into the node pairs that can reach the threshold, and yield matching leaf pairs with their overlap."""
    batch_size = max(1, _WORDS_PER_STEP // (left.bitmaps.shape[1] + FANOUT**2))
    for start in range(0, len(left_nodes), batch_size):
        left_idx = left_nodes[start : start + batch_size]
        right_idx = right_nodes[start : start + batch_size]
        overlap = _bits_in(left.bitmaps[left_idx] & right.bitmaps[right_idx])
        overlap = np.minimum(
            overlap, np.minimum(left.most_bits[left_idx], right.most_bits[right_idx])
        )
        left_size = left.least_size[left_idx]
        right_size = right.least_size[right_idx]
        union = np.maximum(
            left_size + right_size - overlap, np.maximum(left_size, right_size)
        )
        is_candidate = 100 * overlap >= percent * union
        if left.below is None and right.below is None:
            yield left_idx[is_candidate], right_idx[is_candidate], overlap[is_candidate]
            continue
        (next_left, left_idx), (next_right, right_idx) = _get_children(
            left, left_idx[is_candidate]
        ), _get_children(right, right_idx[is_candidate])
        left_idx, right_idx = np.broadcast_arrays(
            left_idx[:, :, None], right_idx[:, None, :]
        )
        is_valid = (left_idx < len(next_left.bitmaps)) & (
            right_idx < len(next_right.bitmaps)
        )
        if left is right:
            is_valid &= left_idx <= right_idx
        yield from _traverse(
            next_left, next_right, left_idx[is_valid], right_idx[is_valid], percent
        )


def _get_children(level: TreeLevel, nodes: np.ndarray) -> tuple[TreeLevel, np.ndarray]:
    """Return the child level and one row of child indices per node.

    A leaf is returned as its own child, so that traversal of a deeper tree on the other side can continue.
    """
    if level.below is None:
        return level, nodes[:, None]
    return level.below, nodes[:, None] * FANOUT + np.arange(FANOUT)


def _bits_in(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
