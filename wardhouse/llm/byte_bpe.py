r"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The tokenizers library applies the merges. It maps each byte to one printable character and merges within each match
of the pre-tokenization regex that byte-level vocabularies share::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Most words in a batch are duplicates, so the batch is first split into chunks at guaranteed match boundaries and
dictionary-encoded with Arrow. Each distinct chunk is tokenized once, and its ids are gathered back into input order.
"""

from __future__ import annotations

import base64
import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from wardhouse.llm.arrays import (
    make_binary_array,
    flatten_bytes,
    flatten_lists,
    make_list_array,
    lengths_to_offsets,
    iter_batch_slices,
    make_struct_array,
)
from wardhouse.llm.corpus import expand_struct
from wardhouse.llm.tasks import per_text, prepare_executors

# Ids in binary columns are little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")

# Printable Latin-1 bytes map to themselves. The other bytes map to consecutive code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHARACTER = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Character class of each UTF-8 byte. Outside ASCII, only four lead bytes can start a whitespace character.
_LETTER, _DIGIT, _MARK, _BLANK_OR_CONTROL, _WIDE_VISIBLE, _WIDE_UNSURE = range(6)
_CLASS_OF_BYTE = np.full(256, _WIDE_VISIBLE, np.uint8)
_CLASS_OF_BYTE[:0x80] = _BLANK_OR_CONTROL
_CLASS_OF_BYTE[list(string.ascii_letters.encode())] = _LETTER
_CLASS_OF_BYTE[list(string.digits.encode())] = _DIGIT
_CLASS_OF_BYTE[list(string.punctuation.encode())] = _MARK
_CLASS_OF_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = _WIDE_UNSURE

# Per-process size limit of the chunk cache. Exceeding it evicts everything except the current batch's chunks.
_MEMO_BYTES = 32 * 2**20
# Limit the input per call, as the tokenizer needs on the order of a hundred bytes of memory per input byte.
_BYTES_PER_CALL = 2**13


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, stored as a JSON ``definition`` in the tokenizers library's format."""

    definition: str

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> Vocabulary:
        """Load a ``.json`` definition or ``.tiktoken`` ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

        The file only needs to exist on the driver.
        """
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        content = path.read_text(encoding="utf-8")
        if path.suffix == ".tiktoken":
            return cls.from_ranks(content)
        config = json.loads(content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_supported = pre_tokenizer.get("use_regex", True) and not (
            pre_tokenizer.get("add_prefix_space") or config["normalizer"]
        )
        if pre_tokenizer.get("type") != "ByteLevel" or not is_supported:
            raise ValueError(
                f"{name} is not a byte-level tokenizer that keeps text as it is"
            )
        return cls(content)

    @classmethod
    def from_ranks(cls, content: str) -> Vocabulary:
        """Build a vocabulary from ``<base64 token> <rank>`` lines. Merges are ordered by the merged token's rank."""
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(_BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(str.split, content.splitlines())
        }
        candidates = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in candidates
            if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def per_text(
        self,
        spark: SparkSession,
        function: Callable[[Codec, pa.Array], pa.Array],
        returns: str,
    ) -> Column:
        """Return a column that applies ``function`` to ``text`` using this vocabulary's codec."""
        definition = spark.sparkContext.broadcast(self.definition)
        return per_text(
            spark,
            lambda texts: function(_get_cached_codec(definition.value), texts),
            returns,
        )


class Codec:
    """Encodes and decodes Arrow arrays. Special token strings in the input are treated as ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        # Reserve an empty entry after the last id for out-of-vocabulary ids.
        token_bytes = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(_CHARACTER_TO_BYTE).encode(
                "latin-1"
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._widths = pc.binary_length(self._spellings).to_numpy()
        self._known_chunks = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        chunks = make_binary_array(data, split_points).dictionary_encode()
        packed_ids, id_offsets = flatten_bytes(
            self._encode_chunks(chunks.dictionary).take(chunks.indices)
        )
        return make_list_array(
            packed_ids.view(ID_TYPE),
            np.diff(id_offsets[np.searchsorted(split_points, offsets)])
            // ID_TYPE.itemsize,
        )

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._spellings) - 1
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        flat_ids = pc.list_flatten(ids).fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        data, token_offsets = flatten_bytes(self._spellings.take(flat_ids))
        return make_binary_array(data, token_offsets[lengths_to_offsets(counts)])

    def offsets(
        self, texts: pa.Array, ids: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return token start and end offsets in code points. Tokens that share a character each span all of it."""
        (data, text_offsets), (flat_ids, counts) = flatten_bytes(texts), flatten_lists(
            ids
        )
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        token_bounds = lengths_to_offsets(self._widths[flat_ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], counts)
        return make_list_array(
            char_offsets[token_bounds[:-1] + 1] - 1 - text_starts, counts
        ), make_list_array(char_offsets[token_bounds[1:]] - text_starts, counts)

    def _encode_chunks(self, chunks: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of distinct chunks, tokenizing only cache misses."""
        matches = pc.index_in(self._known_chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_chunks) + np.arange(
            len(misses)
        )
        new_ids = [
            self._merge(misses[batch_slice])
            for batch_slice in iter_batch_slices(misses, _BYTES_PER_CALL, len(misses))
        ]
        self._known_chunks = pa.concat_arrays([self._known_chunks, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known_chunks.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            self._known_chunks, self._known_ids = chunks, ids
        return ids

    def _merge(self, chunks: pa.Array) -> pa.BinaryArray:
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        flat_ids = np.array(
            self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            ).ids,
            ID_TYPE,
        )
        return make_binary_array(
            flat_ids,
            np.searchsorted(
                lengths_to_offsets(self._widths[flat_ids]), flatten_bytes(chunks)[1]
            ),
        )


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> Codec:
    """Return a per-process codec, so that consecutive tasks reuse it and its chunk cache."""
    return Codec(definition)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte positions where a match of the pre-tokenization regex ends regardless of context.

    These are text boundaries, the end of a run of ASCII letters or digits followed by other ASCII, and the position
    before a space that is followed by a visible character in the same text.
    """
    classes = np.frombuffer(
        data.tobytes().translate(_CLASS_OF_BYTE.tobytes()), np.uint8
    )
    current_class = classes[:-1]
    next_class = classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current_class)] = (data[:-1] == ord(" ")) & (
        (next_class <= _MARK) | (next_class == _WIDE_VISIBLE)
    )
    is_boundary[offsets - 1] = False
    is_boundary[1 : len(data)] |= (
        (current_class <= _DIGIT)
        & (next_class <= _BLANK_OR_CONTROL)
        & (current_class != next_class)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the token ``ids`` and their offsets as ``starts`` and ``ends``.

    Offsets are in code points and end-exclusive. Null or empty text yields no tokens. Rows are encoded independently
    without a shuffle, so duplicates are preserved and empty input gives empty output. Existing columns with the output
    names are replaced.
    """

    def encode_with_offsets(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        starts, ends = codec.offsets(texts, ids)
        return make_struct_array(ids=ids, starts=starts, ends=ends)

    schema = "ids array<int>, starts array<int>, ends array<int>"
    return expand_struct(
        documents,
        vocabulary.per_text(documents.sparkSession, encode_with_offsets, schema),
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` array, adding the raw ``bytes`` and their UTF-8 ``text``.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored. A truncated character,
    e.g. at the boundary of a training sequence, becomes U+FFFD. Null ids, unknown ids and null arrays decode to empty
    bytes. Existing columns with the output names are replaced.
    """
    definition = rows.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_cached_codec(definition.value).decode, batches)

    prepare_executors(rows.sparkSession)
    decoded = F.arrow_udf(decode_batches, "binary")(F.col("ids"))
    return expand_struct(
        rows,
        F.struct(
            decoded.alias("bytes"),
            F.make_valid_utf8(decoded.cast("string")).alias("text"),
        ),
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each ``text`` in one pass, for verifying that a vocabulary is lossless on a corpus.

    Adds ``n_tokens``, ``ids`` packed as binary, the ``decoded`` bytes, and ``n_splits``: the number of tokens that
    start mid-character, a measure of how poorly the vocabulary covers a script. Edge cases are handled as in
    ``encode``.
    """

    def encode_and_decode(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        flat_ids, counts = flatten_lists(ids)
        packed_ids = make_binary_array(flat_ids, lengths_to_offsets(counts))
        starts, ends = (
            flatten_lists(offsets)[0] for offsets in codec.offsets(texts, ids)
        )
        # Each split makes one more token span the same character, so splits = total span length - text length.
        n_splits = (
            np.diff(lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)])
            - pc.utf8_length(texts).to_numpy()
        )
        return make_struct_array(
            n_tokens=counts.astype(np.int64),
            ids=packed_ids,
            decoded=codec.decode(ids),
            n_splits=n_splits,
        )

    schema = "n_tokens long, ids binary, decoded binary, n_splits long"
    return expand_struct(
        documents,
        vocabulary.per_text(documents.sparkSession, encode_and_decode, schema),
    )
