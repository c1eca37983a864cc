import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_test_df
from tests.support import collect_sorted_rows
from wardhouse.llm.maxscore import IndexShard, quantize, top_k

VECTORS = st.dictionaries(st.integers(0, 12), st.integers(-4, 9))


def best(query, candidates, k):
    scores = {
        n: sum(weight * vector.get(term, 0) for term, weight in query.items())
        for n, vector in candidates.items()
    }
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def postings(vectors):
    entries = np.array(
        [entry for vector in vectors for entry in vector.items()], np.int64
    ).reshape(-1, 2)
    return *entries.T, np.array([len(vector) for vector in vectors])


@settings(max_examples=300)
@given(VECTORS, st.lists(VECTORS, min_size=1, max_size=50), st.integers(1, 4))
def test_search_matches_brute_force(query, candidates, k):
    actual = IndexShard(*postings(candidates)).search(*postings([query])[:2], k)
    assert list(zip(*actual)) == best(query, dict(enumerate(candidates)), k)


def test_skips_posting_lists_of_non_essential_terms(monkeypatch):
    candidates = [
        {0: 1, 1: 1, 2: 1, **({3: 50} if n % 100 == 0 else {})} for n in range(1000)
    ]
    shard = IndexShard(*postings(candidates))
    traversed = []
    traverse = shard._traverse
    monkeypatch.setattr(
        shard,
        "_traverse",
        lambda lists, *args: traversed.extend(lists) or traverse(lists, *args),
    )
    assert list(zip(*shard.search(np.arange(4), np.ones(4, np.int64), 2))) == [
        (0, 53),
        (100, 53),
    ]
    assert traversed == [3]


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rng = random.Random(1)
    vectors = {
        n: {rng.randrange(20): rng.randint(-2, 3) for _ in range(rng.randrange(6))}
        for n in range(300)
    }
    df = create_test_df(spark, vectors.items(), "vec_id long, terms map<int, long>")
    assert collect_sorted_rows(
        top_k(df.filter("vec_id % 2 = 0"), df, 3, postings_per_task=200)
    ) == [
        (n, rank, *match)
        for n in range(0, 300, 2)
        for rank, match in enumerate(
            best(vectors[n], {m: vector for m, vector in vectors.items() if m != n}, 3),
            1,
        )
    ]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [-math.inf], [1e30], [1e12]]
    valid_rows = [(1, [1.0, -0.001]), (2, [0.5]), (2, [0.5]), (3, []), (4, [0.0, 1.0])]
    rows = [*enumerate(invalid_embeddings, 10), *valid_rows, (None, [1.0])]
    df = create_test_df(spark, rows, "vec_id long, embedding array<float>").withColumn(
        "terms", quantize("embedding", 256)
    )
    result = top_k(df.filter("vec_id = 1 OR vec_id >= 10"), df, 5)
    assert collect_sorted_rows(result) == [
        (1, 1, 2, 32768),
        (1, 2, 3, 0),
        (1, 3, 4, -256),
    ]
    assert top_k(df, df.limit(0), 5).isEmpty() and top_k(df.limit(0), df, 5).isEmpty()
