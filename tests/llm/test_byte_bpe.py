import base64
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import documents, create_test_df, random_text
from tests.support import collect_sorted_rows
from wardhouse.llm import byte_bpe
from wardhouse.llm.byte_bpe import Codec, Vocabulary, decode, encode

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
TEXT_FRAGMENTS = [
    *"   \n\t\r\xa0 　\x85\x1c\x00as'1.é中😀́٣",
    "ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@cache
def codec():
    return Codec(Vocabulary.load(RANKS_FILE).definition)


@cache
def rank_encoder():
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300)
@given(TEXTS)
def test_token_ids_match_tiktoken_and_round_trip(texts):
    ids = codec().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [rank_encoder().encode_ordinary(text) for text in texts]
    assert codec().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_offsets_match_hugging_face_when_tokens_split_characters():
    texts = ["", "naïve 😀  text\n", "中文 and é"]
    starts, ends = codec().offsets(pa.array(texts), codec().encode(pa.array(texts)))
    tokenizer = Tokenizer.from_str(Vocabulary.load(RANKS_FILE).definition)
    actual = [
        list(zip(*offsets)) for offsets in zip(starts.to_pylist(), ends.to_pylist())
    ]
    assert actual == [tokenizer.encode(text).offsets for text in texts]


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 0)
    for text in (random_text(1, 50), random_text(1, 60)):
        assert codec().encode(pa.array([text])).to_pylist() == [
            rank_encoder().encode_ordinary(text)
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark):
    vocabulary = Vocabulary.load(RANKS_FILE)
    long_text = f"{random_text(1, 1000)} " * 900 + "z" * 100_000
    rows = [(1, None), (2, ""), (3, long_text), (4, "😀"), (4, "😀"), (None, "é")]
    decoded = decode(encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_sorted_rows(decoded.select("doc_id", "text", "row")) == [
        (n, text or "", "extra") for n, text in rows
    ]
    assert encode(documents(spark, []), vocabulary).isEmpty()
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert encode(
        invalid_utf8_df, vocabulary
    ).first().ids == rank_encoder().encode_ordinary("a�")


def test_decode_tolerates_truncated_characters_and_unknown_ids(spark):
    first, *rest = rank_encoder().encode_ordinary("😀")
    df = create_test_df(
        spark,
        enumerate([[first], [first, -1, None, 10**6, *rest], None]),
        "n int, ids array<int>",
    )
    assert collect_sorted_rows(
        decode(df, Vocabulary.load(RANKS_FILE)).select("n", "text")
    ) == [(0, "�"), (1, "😀"), (2, "")]
