"""Find the word shingles that each document shares with at least one other document.

Nearly all shingles occur in only one document. They count towards its set size but never towards an intersection, so
they are filtered out first. Shingles are shuffled as 64-bit hashes, packed into one message per shard instead of one
row each. They are partitioned by hash to find the shared ones, which are then repartitioned by document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wardhouse.llm import arrays
from wardhouse.llm.tasks import (
    SLICE_BYTES,
    prepare_executors,
    sanitize_text,
    release_memory,
)
from wardhouse.session import get_shuffle_partitions

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A message pairs document ids (owners) with values: potentially shared shingles, known shared shingles, or set sizes.
_MESSAGE_SCHEMA = "shard int, kind int, owners binary, values binary"
_UNDECIDED, _SHARED, _SIZE = range(3)
_TASKS_PER_PARTITION = 4


def hash_shingles(
    words: arrays.TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index, with duplicates. A text under ``shingle_size`` words is one shingle."""
    padded_lengths = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    starts = arrays.lengths_to_offsets(padded_lengths)[:-1]
    total_length = padded_lengths.sum()
    padded = np.zeros(total_length + shingle_size, np.uint64)
    hashes = np.zeros(total_length, np.uint64)
    padded[arrays.concat_ranges(starts, words.counts)] = arrays.stable_hashes(
        words.vocabulary
    )[words.ids]
    for offset in range(shingle_size):
        hashes += padded[offset : offset + total_length]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    return hashes[arrays.concat_ranges(starts, counts)].view(
        np.int64
    ), arrays.lengths_to_run_ids(counts)


def find_shared_shingles(
    documents: DataFrame, shingle_size: int, shard_bytes: int
) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and sorted ``shared`` hashes. Ids must be unique.

    Only ASCII letters are lowercased. Each shard receives the shingles of about ``shard_bytes`` of text. A shingle that
    occurs in several documents of one slice is already known to be shared and is sent to its shard only once. This
    prevents skew from a passage that appears in, say, a third of all documents.

    The shard count grows with the corpus, but the task count is capped at a multiple of
    ``spark.sql.shuffle.partitions``. Each task processes its shards sequentially and holds only one in memory, so
    millions of shards do not need millions of partitions.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(get_shuffle_partitions(spark), math.ceil(text_bytes / shard_bytes))

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # With fewer, larger shards, more slices are buffered into each message.
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row_slice in arrays.iter_batch_slices(
                batch["text"], SLICE_BYTES, len(batch)
            ):
                buffer.append(
                    _summarize_slice(
                        batch["doc_id"][row_slice].to_numpy(),
                        batch["text"][row_slice],
                        shingle_size,
                    )
                )
                buffered_bytes += sum(pairs.nbytes for pairs in buffer[-1].values())
                if buffered_bytes >= shard_bytes // 2:
                    yield from _pack_all_messages(buffer, num_shards)
                    buffer, buffered_bytes = [], 0
        yield from _pack_all_messages(buffer, num_shards)

    def match_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_shard_shingles(batches, num_shards)

    def group_by_shard(df: DataFrame) -> GroupedData:
        num_partitions = min(
            num_shards, _TASKS_PER_PARTITION * get_shuffle_partitions(spark)
        )
        return df.repartitionById(num_partitions, "shard").groupBy("shard")

    prepare_executors(spark)
    # Sort so that a retried task produces the same slices, keeping its messages consistent with those already read.
    messages = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_messages, _MESSAGE_SCHEMA
    )
    resolved_messages = group_by_shard(messages).applyInArrow(
        match_shingles, _MESSAGE_SCHEMA
    )
    return group_by_shard(resolved_messages).applyInArrow(
        _aggregate_by_document, "doc_id long, size long, shared array<long>"
    )


def _summarize_slice(
    doc_ids: np.ndarray, texts: pa.Array, shingle_size: int
) -> dict[int, np.ndarray]:
    """Return a slice's set sizes, the shingles shared within it, and each distinct shingle with one document id."""
    hashes, text_indices = hash_shingles(
        arrays.TokenizedTexts.of(pc.ascii_lower(texts)), shingle_size
    )
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    packed_pairs = np.sort(text_indices << 32 | hash_indices)
    packed_pairs = packed_pairs[arrays.run_start_mask(packed_pairs)]
    text_indices = packed_pairs >> 32
    hash_indices = packed_pairs & 0xFFFFFFFF
    is_shared = np.bincount(hash_indices)[hash_indices] > 1
    representatives = np.zeros(len(unique_hashes), np.int64)
    np.maximum.at(representatives, hash_indices, text_indices)
    # Keep the pairs in document order, since runs of the same id compress very well in the shuffle.
    is_representative = representatives[hash_indices] == text_indices
    return {
        _SIZE: np.stack([doc_ids, np.bincount(text_indices, minlength=len(doc_ids))]),
        _SHARED: np.stack(
            [doc_ids[text_indices[is_shared]], unique_hashes[hash_indices[is_shared]]]
        ),
        _UNDECIDED: np.stack(
            [
                doc_ids[text_indices[is_representative]],
                unique_hashes[hash_indices[is_representative]],
            ]
        ),
    }


def _match_shard_shingles(
    messages: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit ``_SHARED`` messages for undecided shingles that occur more than once in a shard. Pass other kinds through."""
    undecided = _MessageBuffer(_UNDECIDED)
    for batch in messages:
        undecided.receive(batch)
        yield batch.filter(pc.not_equal(batch["kind"], _UNDECIDED))
    doc_ids, hashes = undecided.contents()
    order = np.argsort(hashes)
    is_first = arrays.run_start_mask(hashes[order])
    shared_indices = np.sort(order[~(is_first & np.roll(is_first, -1))])
    yield _pack_messages(
        _SHARED, doc_ids[shared_indices], hashes[shared_indices], num_shards
    )


def _aggregate_by_document(
    messages: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's messages into one row per document."""
    buffers = _MessageBuffer(_SIZE), _MessageBuffer(_SHARED)
    for batch in messages:
        for buffer in buffers:
            buffer.receive(batch)
    (doc_ids, sizes), (hash_doc_ids, hashes) = (buffer.contents() for buffer in buffers)
    doc_order = np.argsort(doc_ids)
    hash_order = np.lexsort((hashes, hash_doc_ids))
    hash_order = hash_order[
        arrays.run_start_mask(hash_doc_ids[hash_order])
        | arrays.run_start_mask(hashes[hash_order])
    ]
    shared = arrays.make_list_array(
        hashes[hash_order],
        np.diff(
            np.searchsorted(hash_doc_ids[hash_order], doc_ids[doc_order]),
            append=len(hash_order),
        ),
    )
    yield pa.record_batch(
        {"doc_id": doc_ids[doc_order], "size": sizes[doc_order], "shared": shared}
    )
    release_memory()


def _pack_all_messages(
    summaries: list[dict[int, np.ndarray]], num_shards: int
) -> Iterator[pa.RecordBatch]:
    for kind in summaries[0] if summaries else ():
        yield _pack_messages(
            kind, *np.hstack([summary[kind] for summary in summaries]), num_shards
        )


def _pack_messages(
    kind: int, doc_ids: np.ndarray, values: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    key_hashes = (values if kind == _UNDECIDED else doc_ids).view(
        np.uint64
    ) * _HASH_MULTIPLIER >> np.uint64(32)
    shard_ids = (key_hashes % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(shard_ids[order])), len(order)
    )
    target_shards = shard_ids[order[offsets[:-1]]].astype(np.int32)
    blobs = [
        arrays.make_binary_array(column[order], offsets) for column in (doc_ids, values)
    ]
    return pa.record_batch(
        [target_shards, np.full_like(target_shards, kind), *blobs],
        ["shard", "kind", "owners", "values"],
    )


class _MessageBuffer:
    """Buffers the document ids and values from messages of one kind."""

    def __init__(self, kind: int):
        self._kind = kind
        self._received = {"owners": bytearray(), "values": bytearray()}

    def receive(self, messages: pa.RecordBatch) -> None:
        matching = messages.filter(pc.equal(messages["kind"], self._kind))
        for column, buffer in self._received.items():
            buffer.extend(arrays.flatten_bytes(matching[column])[0].data)

    def contents(self) -> list[np.ndarray]:
        return [np.frombuffer(buffer, np.int64) for buffer in self._received.values()]
