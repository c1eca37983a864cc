"""Estimate per-field match weights for record linkage without labelled data.

Implements the Fellegi-Sunter (1969) model, fitted by expectation maximisation with Winkler's third class for members
of the same household. Without that class, relatives who share a surname, email address and phone number would be too
similar to classify as unrelated and would be merged. Winkler's frequency adjustment also weights agreement by the
rarity of the value, so a common surname or a placeholder is weak evidence. The input is a pair count per pattern of
agreement and rarity, so its size is bounded regardless of the number of records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

MISSING, DIFFERENT, CLOSE, EQUAL = LEVELS = range(4)
SAME_PERSON, SAME_HOUSEHOLD, UNRELATED = CLASSES = range(3)

# Priors for each comparison level, as pseudo-counts of pairs.
_SHARED_PRIOR = np.array([0.0, 0.5, 0.5, 4.0])
_NOT_SHARED_PRIOR = np.array([0.0, 100.0, 0.5, 0.5])
_MAX_ITERATIONS = 10_000

# Keys hold each field's comparison level, then the rarity in bits of the equal personal and equal household values.
PatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class MatchWeights:
    """Log2 class priors, and log2 comparison level likelihoods indexed by ``[class, field, level]``.

    Where exact agreement would be coincidental, the level has zero weight here and the value's rarity is subtracted.
    """

    prior: np.ndarray
    evidence: np.ndarray


# Per class: whether exact agreement on personal values, and on household values, would be coincidental.
COINCIDENCES = np.array([[0, 0], [1, 0], [1, 1]])


def fit_weights(
    candidate_counts: PatternCounts,
    random_pair_counts: PatternCounts,
    is_household_field: Sequence[bool],
    num_records: int,
) -> MatchWeights:
    """Fit the match weights by expectation maximisation.

    Args:
        candidate_counts: Candidate pair counts per pattern, expected to cover nearly all related pairs.
        random_pair_counts: Pair counts per pattern for randomly paired records. Their rarities are ignored.
        is_household_field: For each field, whether the members of a household tend to share it.
        num_records: The record count, used to derive the number of possible pairs.
    """
    levels, pair_counts = _one_hot_encode(candidate_counts, len(is_household_field))
    u_probs = _compute_level_probabilities(
        np.einsum(
            "pfl,p->fl", *_one_hot_encode(random_pair_counts, len(is_household_field))
        )
        + _NOT_SHARED_PRIOR
    )
    u_probs[:, EQUAL] = 1.0
    rarity_penalty = (
        np.array([pattern[-2:] for pattern in sorted(candidate_counts)]).reshape(-1, 2)
        @ COINCIDENCES.T
    )
    is_trainable = np.array(
        [
            [True] * len(is_household_field),
            is_household_field,
            [False] * len(is_household_field),
        ]
    )[:, :, None]
    possible_pairs = max(num_records * (num_records - 1) / 2, 1)

    def estimate_weights(expected_counts: np.ndarray) -> MatchWeights:
        class_sizes = np.append(
            expected_counts.sum(axis=0)[:UNRELATED] + 1, possible_pairs
        )
        level_probs = np.where(
            is_trainable,
            _compute_level_probabilities(
                np.einsum("pfl,pc->cfl", levels, expected_counts) + _SHARED_PRIOR
            ),
            u_probs,
        )
        return MatchWeights(
            np.log2(class_sizes / class_sizes.sum()), np.log2(level_probs)
        )

    weights = estimate_weights(np.zeros((len(pair_counts), len(CLASSES))))
    for _ in range(_MAX_ITERATIONS):
        joint_probs = np.exp2(
            weights.prior
            + np.einsum("pfl,cfl->pc", levels, weights.evidence)
            - rarity_penalty
        )
        previous_weights = weights
        weights = estimate_weights(
            pair_counts[:, None] * joint_probs / joint_probs.sum(axis=1, keepdims=True)
        )
        if np.allclose(previous_weights.evidence, weights.evidence, atol=1e-6):
            return weights
    raise RuntimeError(
        f"the match weights did not converge in {_MAX_ITERATIONS} iterations"
    )


def _one_hot_encode(
    pattern_counts: PatternCounts, num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-hot indicators indexed by ``[pattern, field, level]`` and the pair count of each pattern."""
    patterns = sorted(pattern_counts)
    levels = np.array(
        [pattern[:num_fields] for pattern in patterns], dtype=int
    ).reshape(len(patterns), num_fields)
    return np.eye(len(LEVELS))[levels], np.array(
        [pattern_counts[pattern] for pattern in patterns], dtype=float
    )


def _compute_level_probabilities(counts: np.ndarray) -> np.ndarray:
    """Normalise counts over the non-missing levels. The missing level is set to 1 so it contributes no evidence."""
    probs = counts / counts[..., DIFFERENT:].sum(axis=-1, keepdims=True)
    probs[..., MISSING] = 1.0
    return probs
