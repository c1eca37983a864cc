"""Score text quality with a weighted k-nearest-neighbours classifier.

Texts are encoded as TF-IDF weights over hashed terms and reduced to low-dimensional embeddings by latent semantic
analysis (LSA). The embeddings of a bounded labelled sample are broadcast, so scoring needs no shuffle. Documents are
compared with the whole sample in blocks, and neighbours with higher cosine similarity get more weight in the vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm import arrays
from wardhouse.llm.corpus import bounded_sample, expand_struct
from wardhouse.llm.shingles import hash_shingles
from wardhouse.llm.tasks import per_text

# Terms fall into three equally weighted fields: words, word shapes (case and punctuation), and repetition counts.
WORD_TERMS = 1024
FORM_TERMS = 253
REPETITION_TERMS = 3
_FIELD_OFFSETS = [0, WORD_TERMS, WORD_TERMS + FORM_TERMS]
_NUM_TERMS = WORD_TERMS + FORM_TERMS + REPETITION_TERMS
_NGRAM_SIZE = 4
# Embeddings are quantized to multiples of 1 / _GRID. This makes dot products exact in float32, so a document's score
# does not depend on which block it is in.
_GRID = 2048
_BLOCK_ROWS = 256
# Neighbour weights are proportional to exp(similarity / temperature) (Wu et al., 2018), so a few close examples of a
# rare kind of text are not outvoted by distant ones.
_TEMPERATURE = 0.07


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency within its field."""
    words = arrays.TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    text_indices = arrays.lengths_to_run_ids(words.counts)
    shape_hashes = arrays.stable_hashes(
        pc.replace_substring_regex(vocabulary, r"[\pL\pN]+", "w")
    )
    for predicate in (pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_digit):
        shape_hashes = 3 * shape_hashes + predicate(vocabulary).to_numpy(
            zero_copy_only=False
        )

    def count_terms(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = (
            text_indices * num_buckets
            + (hashes % num_buckets).astype(np.int64)[words.ids]
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            len(texts), num_buckets
        )

    word_hashes = arrays.stable_hashes(pc.utf8_lower(vocabulary))
    fields = (
        count_terms(word_hashes, WORD_TERMS),
        count_terms(shape_hashes, FORM_TERMS),
        _count_repetitions(words, text_indices),
    )
    return np.hstack(
        [np.sqrt(field / field.sum(axis=1, keepdims=True).clip(1)) for field in fields],
        dtype=np.float32,
    )


def _count_repetitions(
    words: arrays.TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    """Count distinct n-grams, repeated n-grams and consecutive duplicate words in each text."""
    hashes, ngram_text_indices = hash_shingles(words, _NGRAM_SIZE)
    is_new_ngram = arrays.run_start_mask(
        np.sort(ngram_text_indices << 44 | hashes & (2**44 - 1))
    )
    is_repeated_word = ~arrays.run_start_mask(text_indices << 32 | words.ids)
    indices_by_kind = (
        ngram_text_indices[is_new_ngram],
        ngram_text_indices[~is_new_ngram],
        text_indices[is_repeated_word],
    )
    return np.column_stack(
        [
            np.bincount(indices, minlength=len(words.counts))
            for indices in indices_by_kind
        ]
    )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA projection: the IDF of each term, and the top right singular vectors as columns."""

    idf: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(cls, frequencies: np.ndarray, dimensions: int) -> LatentSpace:
        idf = 1 + np.log(
            (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))
        )
        gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
        for block in _split_into_blocks(frequencies, 8 * _BLOCK_ROWS):
            weights = _tf_idf(block, idf)
            gram += weights.T @ weights
        return cls(idf, np.linalg.eigh(gram).eigenvectors[:, -dimensions:].copy())

    def embed(self, frequencies: np.ndarray) -> np.ndarray:
        """Project term frequencies to quantized unit vectors. A text with no words maps to the zero vector."""
        latent = np.vstack(
            [
                _tf_idf(block, self.idf) @ self.basis
                for block in _split_into_blocks(frequencies, _BLOCK_ROWS)
            ]
        )
        return (np.round(_normalize_rows(latent) * _GRID) / _GRID).astype(np.float32)


def _tf_idf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            _normalize_rows(field)
            for field in np.hsplit(frequencies * idf, _FIELD_OFFSETS[1:])
        ]
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-12)


def _split_into_blocks(rows: np.ndarray, block_size: int) -> list[np.ndarray]:
    return np.split(rows, range(block_size, len(rows), block_size))


@dataclass(frozen=True)
class QualityModel:
    """A k-NN quality classifier over labelled LSA embeddings, where k is ``neighbours``."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 12_000,
        dimensions: int = 48,
        neighbours: int = 25,
    ) -> QualityModel:
        """Train on ``labels``, which has the columns ``doc_id`` and ``label`` (1 for high quality, 0 for low).

        At most ``max_examples`` labelled documents are sampled by id hash, which bounds the data collected to the
        driver (5 kB each) and the broadcast size. Null labels and labels with no matching document are ignored. For
        duplicate ids, the labels are averaged and the lexicographically smallest text is used.
        """
        texts = documents.select("doc_id", "text")
        valid_labels = (
            labels.select("doc_id", F.col("label").cast("double"))
            .dropna()
            .join(texts, "doc_id", "semi")
        )
        sampled_labels = bounded_sample(
            valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")),
            max_examples,
            "doc_id",
        )
        examples = (
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )

        def encode_term_frequencies(batch: pa.Array) -> pa.Array:
            return arrays.make_binary_array(
                compute_term_frequencies(batch).ravel(),
                _NUM_TERMS * np.arange(len(batch) + 1),
            )

        terms = per_text(
            documents.sparkSession, encode_term_frequencies, "binary"
        ).alias("terms")
        table = examples.select("doc_id", "label", terms).toArrow().sort_by("doc_id")
        frequencies = (
            arrays.flatten_bytes(table["terms"].combine_chunks())[0]
            .view(np.float32)
            .reshape(-1, _NUM_TERMS)
        )
        space = LatentSpace.fit(frequencies, dimensions)
        return cls(
            space, space.embed(frequencies), table["label"].to_numpy(), neighbours
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1]: the weighted mean label of the nearest neighbours of the full ``text``.

        The score depends only on the text. All neighbours tied at rank k vote. Null or blank texts have no neighbours
        and get the prior: the smoothed positive rate, or 0.5 if there were no labels. Duplicate rows are preserved,
        empty input gives empty output, and an existing ``score`` column is overwritten.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        score = per_text(
            documents.sparkSession,
            lambda texts: pa.array(broadcast_model.value.vote(texts)),
            "double",
        )
        return expand_struct(documents, F.struct(score.alias("score")))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts. The prior counts as one extra vote with the weight of the k-th neighbour."""
        prior = (self.labels.sum() + 1) / (len(self.labels) + 2)
        k = min(self.neighbours, len(self.labels))
        if not k:
            return np.full(len(texts), prior)
        scores = []
        for block in _split_into_blocks(
            self.space.embed(compute_term_frequencies(texts)), _BLOCK_ROWS
        ):
            similarities = block @ self.vectors.T
            cutoffs = np.partition(similarities, -k, axis=1)[:, [-k]].clip(1 / _GRID**2)
            rows, neighbour_indices = np.divmod(
                np.flatnonzero(similarities >= cutoffs), len(self.labels)
            )
            weights = np.exp(
                (
                    similarities[rows, neighbour_indices].astype(np.float64)
                    - cutoffs[rows, 0]
                )
                / _TEMPERATURE
            )
            positive_weight, total_weight = (
                np.bincount(rows, votes, len(block))
                for votes in (weights * self.labels[neighbour_indices], weights)
            )
            scores.append((positive_weight + prior) / (total_weight + 1))
        return np.concatenate(scores)
