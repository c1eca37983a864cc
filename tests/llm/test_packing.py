from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text
from wardhouse.llm.bin_patterns import best_fit_decreasing, plan_bins
from wardhouse.llm.byte_bpe import Vocabulary
from wardhouse.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces

CAPACITY = 30


@cache
def fewest_bins(sizes):
    if not sizes:
        return 0
    other_indices = range(1, len(sizes))
    return 1 + min(
        fewest_bins(tuple(sizes[n] for n in other_indices if n not in same_bin_indices))
        for count in range(len(sizes))
        for same_bin_indices in combinations(other_indices, count)
        if sizes[0] + sum(sizes[n] for n in same_bin_indices) <= CAPACITY
    )


def bins_of(patterns):
    return [pattern.sizes for pattern in patterns for _ in range(pattern.bins)]


@settings(max_examples=400)
@given(st.lists(st.integers(3, 20), max_size=10))
def test_fixed_bins_are_part_of_an_optimal_packing(sizes):
    fixed, remaining = map(bins_of, plan_bins(Counter(sizes), CAPACITY))
    assert sorted(sum(fixed + remaining, ())) == sorted(sizes) and all(
        sum(items) <= CAPACITY for items in fixed + remaining
    )
    assert len(fixed) + fewest_bins(tuple(sorted(sum(remaining, ())))) == fewest_bins(
        tuple(sorted(sizes))
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= CAPACITY), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    assert sorted(
        map(sum, bins_of(best_fit_decreasing(Counter(sizes), CAPACITY)))
    ) == sorted(loads)


def test_reduction_fixes_singles_pairs_and_triples_for_any_number_of_items():
    fixed, remaining = plan_bins({99: 10**12, 60: 3, 40: 3, 30: 6}, 100)
    assert (
        fixed == [((99,), 10**12), ((60, 40), 3), ((30, 30, 30), 2)] and not remaining
    )


def test_packs_every_token_exactly_once_including_edge_case_rows(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    texts = dict(
        enumerate(
            [
                None,
                "",
                " a" * 63,
                " a" * 64,
                random_text(0, 20_000),
                *[random_text(n, n % 40) for n in range(200)],
            ]
        )
    )
    texts[None] = "no id"
    docs = documents(spark, [*texts.items(), (2, texts[2])])
    pieces = tokenize_and_split(docs, vocabulary, capacity=64, end_id=2).withColumns(
        {"offset": F.lit(""), "rank": F.lit("")}
    )
    sequences = assemble_sequences(pack_pieces(pieces, capacity=64)).collect()

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for segment in sequence.segments:
            assert segment.offset == offset and (
                segment.piece == 0 or segment.length == 64
            )
            pieces_by_doc[segment.doc_id][segment.piece] = ids[
                offset : (offset := offset + segment.length)
            ]
        assert offset == len(ids) == sequence.length <= 64
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for n, text in texts.items()
    }
    assert {
        doc_id: [n for _, ids in sorted(doc_pieces.items()) for n in ids]
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == expected
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.01 * sum(map(len, expected.values())) / 64


def test_empty_input_produces_no_sequences(spark):
    pieces = tokenize_and_split(
        documents(spark, []),
        Vocabulary.load("byte_bpe_50k.json"),
        capacity=64,
        end_id=2,
    )
    assert assemble_sequences(pack_pieces(pieces, capacity=64)).isEmpty()
