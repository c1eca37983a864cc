"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows. Bin packing runs on the global
histogram, so no space is wasted at partition boundaries. Spark then ranks the pieces within each length and joins them
to the slots planned for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    make_binary_array,
    flatten_lists,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from wardhouse.llm.bin_patterns import plan_bins
from wardhouse.llm.byte_bpe import Codec, Vocabulary
from wardhouse.llm.corpus import deduplicate_by_id
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

_PIECE_SCHEMA = "struct<piece: int, start: long, length: long, ids: binary>"
_SLOTS_SCHEMA = "length long, first_rank long, pieces long, per_bin int, first_sequence long, first_offset int, fixed boolean"
_LANE = ["length", "lane"]
_LANES_PER_PARTITION = 4


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, and ``ids`` as
    little-endian 32-bit integers. The remainder goes in the first piece to avoid a short trailing fragment. A null or
    empty text yields one piece containing only ``end_id``. Rows are deduplicated by ``doc_id``, each row with a null
    id is a separate document, and other columns are ignored. Empty input produces empty output.
    """

    def encode_and_split(codec: Codec, texts: pa.Array) -> pa.Array:
        token_ids, token_counts = flatten_lists(codec.encode(texts))
        terminated_ids = np.insert(
            token_ids, lengths_to_offsets(token_counts)[1:], end_id
        )
        piece_counts = token_counts // capacity + 1
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            np.repeat(token_counts % capacity + 1, piece_counts)
            + piece_indices * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        packed = make_binary_array(terminated_ids, lengths_to_offsets(ends - starts))
        rows = make_struct_array(
            piece=piece_indices.astype(np.int32),
            start=starts,
            length=ends - starts,
            ids=packed,
        )
        return make_list_array(rows, piece_counts)

    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id")
    return documents.select(
        "doc_id",
        F.inline(
            vocabulary.per_text(
                documents.sparkSession, encode_and_split, f"array<{_PIECE_SCHEMA}>"
            )
        ),
    )


def pack_pieces(pieces: DataFrame, *, capacity: int) -> DataFrame:
    """Assign each piece ``(doc_id, piece, length, ...)`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously. ``fixed_by_dominance`` marks sequences that are provably
    part of an optimal packing. Equal-length pieces are assigned by a hash of their id, so the result is deterministic.
    Columns with the added names are overwritten and the rest are preserved. A length outside 1 to ``capacity`` raises
    an error.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    )
    histogram = dict(
        materialized.groupBy(F.zeroifnull("length")).count().take(capacity + 1)
    )
    slots = spark.createDataFrame(list(_plan_slots(histogram, capacity)), _SLOTS_SCHEMA)
    assigned = (
        _rank_within_length(materialized)
        .join(F.broadcast(slots), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter(F.col("place").between(0, F.col("pieces") - 1))
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("first_sequence") + F.expr("place div per_bin"))
        .withField(
            "offset",
            F.col("first_offset") + F.col("place") % F.col("per_bin") * F.col("length"),
        )
        .withField("fixed_by_dominance", F.col("fixed"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign each piece a 0-based ``rank`` among pieces of the same length.

    Lengths are skewed towards full pieces, so each length is salted into buckets (``lane``). Ranks within a bucket are
    offset by the number of pieces in the preceding buckets.
    """
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn(
        "lane",
        F.pmod(F.xxhash64("doc_id", "piece"), _LANES_PER_PARTITION * num_partitions),
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        salted.groupBy(_LANE)
        .count()
        .select(*_LANE, (running_count - F.col("count")).alias("preceding"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(_LANE).orderBy("doc_id", "piece")
    )
    return salted.join(offsets, _LANE).withColumn(
        "rank", F.col("preceding") + local_rank - 1
    )


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one row per run of equal lengths in each bin pattern. The row count is bounded by the capacity alone."""
    assigned_counts, num_sequences = Counter(), 0
    for is_fixed, patterns in zip([True, False], plan_bins(histogram, capacity)):
        for sizes, num_bins in patterns:
            offset = 0
            for length, run in groupby(sizes):
                per_bin = len(list(run))
                yield length, assigned_counts[
                    length
                ], per_bin * num_bins, per_bin, num_sequences, offset, is_fixed
                assigned_counts[length] += per_bin * num_bins
                offset += per_bin * length
            num_sequences += num_bins


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, its ``ids``, and the ``segments`` for an attention mask."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )
