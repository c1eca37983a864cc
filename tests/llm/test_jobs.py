"""Check job outputs on the sample tables against reference SQL or library implementations."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.test_byte_bpe import rank_encoder
from tests.llm.test_pii import REFERENCE_RULES, find_reference_spans
from tests.support import assert_results_equal, collect_sorted_rows, run_sql
from wardhouse.catalog import load_sql_spec
from wardhouse.llm import jobs


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("job", [jobs.jaccard_components, jobs.nearest_vectors])
def test_job_matches_sql_spec(spark, sample_dir, job):
    assert_results_equal(
        job(spark, sample_dir), run_sql(load_sql_spec(job), sample_dir)
    )


def test_token_digests(spark, sample_dir, texts):
    def compute_expected_summary(text):
        ids = rank_encoder().encode_ordinary(text)
        mid_char_splits = sum(
            token[0] & 0xC0 == 0x80 for token in rank_encoder().decode_tokens_bytes(ids)
        )
        return (
            len(ids),
            sha256(serialize_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
            mid_char_splits,
        )

    assert collect_sorted_rows(jobs.token_round_trip(spark, sample_dir)) == [
        (n, *compute_expected_summary(text)) for n, text in texts.items()
    ]


def test_sequence_packing_is_near_optimal(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = [*rank_encoder().encode_ordinary(text), 2]
        ends = range(len(ids), 0, -1024)[::-1]
        bounds = enumerate(zip([0, *ends], ends))
        expected += [
            (
                doc_id,
                piece,
                start,
                end - start,
                crc32(serialize_token_ids(ids[start:end])),
            )
            for piece, (start, end) in bounds
        ]
    plan = jobs.sequence_packing(spark, sample_dir)
    assert [dtype for _, dtype in plan.dtypes[:7]] == ["bigint", "int", *["bigint"] * 5]
    rows = collect_sorted_rows(plan)
    assert [row[:5] for row in rows] == expected
    assert len({row[5] for row in rows}) <= 1.01 * sum(row[3] for row in rows) / 1024


def test_personal_data_digests(spark, sample_dir, texts):
    for doc_id, *counts, digest, reported_spans in collect_sorted_rows(
        jobs.personal_data(spark, sample_dir)
    ):
        spans = sorted(find_reference_spans(texts[doc_id]), key=lambda span: span[1])
        span_keys = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(span_keys).encode()).hexdigest() and set(
            span_keys
        ) <= set(reported_spans.split(","))
        assert not reported_spans or any(map(str.isdigit, texts[doc_id]))
