import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import components, documents, random_text, words
from tests.support import assert_survives_shuffle_loss, collect_sorted_rows
from wardhouse.llm import signature_tree, tiles
from wardhouse.llm.jaccard import JaccardJoin
from wardhouse.llm.shingles import find_shared_shingles


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def links(sets, percent=80):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [pair for pair in pairs if pair[2] and 100 * pair[2] >= percent * pair[3]]


def find_pairs_with_tree(sets, left, right, percent):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.array([token for token_set in sets for token in token_set])
    return signature_tree.find_similar_sets(
        tokens, sizes, sizes, left, right, percent
    ).T.tolist()


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
    st.data(),
)
def test_traversal_matches_brute_force(sets, percent, data):
    expected = [list(edge[:3]) for edge in links(dict(enumerate(sets)), percent)]
    indices = np.arange(len(sets))
    actual = find_pairs_with_tree(sets, indices, indices, percent)
    assert sorted([*sorted(pair[:2]), pair[2]] for pair in actual) == expected
    split_index = data.draw(st.integers(0, len(sets)))
    cross_pairs = find_pairs_with_tree(
        sets, indices[:split_index], indices[split_index:], percent
    )
    assert sorted(cross_pairs) == [
        pair for pair in expected if pair[0] < split_index <= pair[1]
    ]


def test_traversal_prunes_most_pairs(monkeypatch):
    comparison_counts = []
    popcount = signature_tree._bits_in
    monkeypatch.setattr(
        signature_tree,
        "_bits_in",
        lambda bitmaps: comparison_counts.append(len(bitmaps)) or popcount(bitmaps),
    )
    indices = np.arange(1024)
    assert (
        len(
            find_pairs_with_tree(
                [range(n % 512 * 20, n % 512 * 20 + 20) for n in indices],
                indices,
                indices,
                80,
            )
        )
        == 512
    )
    assert sum(comparison_counts) < 0.02 * 1024**2 / 2


def test_join_matches_brute_force_when_clusters_span_many_blocks(spark):
    rng, texts = random.Random(1), []
    for length, num_copies, max_edits in [
        (60, 70, 2),
        (120, 25, 4),
        (30, 6, 1),
        (300, 2, 6),
    ]:
        original = words(rng, length)
        for _ in range(num_copies):
            copy = list(original)
            for position in rng.sample(range(length), rng.randint(0, max_edits)):
                copy[position] = rng.choice(["x", "y"])
            texts.append(" ".join(copy))
    source_words = words(rng, 200)
    texts += [" ".join(source_words[start : start + 49]) for start in range(0, 100, 5)]
    texts += [
        f"{random_text(0, 50)} {random_text(seed, seed)}" for seed in range(1, 30)
    ]
    rng.shuffle(texts)
    sets = dict(enumerate(map(shingles, texts)))
    expected = links(sets)
    assert any(5 * overlap == 4 * union for _, _, overlap, union in expected)

    join = JaccardJoin.of(
        documents(spark, enumerate(texts)), shard_bytes=4000, block_shingles=600
    )
    roots = components(sets, [edge[:2] for edge in expected])
    assert collect_sorted_rows(join.components()) == [
        (n, len(sets[n]), roots[n]) for n in sets
    ]
    canonical_ids = {
        n: min(other for other in sets if sets[other] == sets[n]) for n in sets
    }
    assert collect_sorted_rows(join.copies) == [
        (n, canonical_id)
        for n, canonical_id in canonical_ids.items()
        if n != canonical_id
    ]
    assert collect_sorted_rows(join.pairs()) == [
        edge for edge in expected if {*edge[:2]} <= {*canonical_ids.values()}
    ]


def test_star_shaped_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original = random_text(1, 64).split()
    remaining_tiles = []
    covering_tiles = tiles.covering_tiles
    texts = [
        " ".join([*original[: 5 + n % 50], f"edit{n}", *original[6 + n % 50 :]])
        for n in range(300)
    ]
    monkeypatch.setattr(
        tiles,
        "covering_tiles",
        lambda *args: remaining_tiles.append(covering_tiles(*args))
        or remaining_tiles[-1],
    )
    result = JaccardJoin.of(
        documents(spark, enumerate([*texts, " ".join(original)])), block_shingles=600
    ).components()
    assert collect_sorted_rows(result.select("component_id").distinct()) == [(0,)]
    assert remaining_tiles[0].isEmpty()


def test_find_shared_shingles_recovers_from_lost_shuffle_output(spark):
    docs = documents(
        spark,
        [(n, f"{random_text(n % 40, 20)} {random_text(-n, 5)}") for n in range(100)],
    ).repartition(4, "doc_id")
    assert_survives_shuffle_loss(find_shared_shingles(docs, 5, 2000), shuffles=3)


def test_partition_count_is_bounded_with_hundreds_of_shards(spark):
    texts = [
        f"{random_text(n % 150, 30)} {random_text(1000 + n, 10)}" for n in range(200)
    ]
    doc_freq = Counter(shingle for text in texts for shingle in shingles(text))
    shared_shingles = find_shared_shingles(documents(spark, enumerate(texts)), 5, 100)
    actual = collect_sorted_rows(
        shared_shingles.select(
            "doc_id", "size", F.size("shared"), F.spark_partition_id()
        )
    )
    assert [row[:3] for row in actual] == [
        (n, len(shingle_set), sum(doc_freq[shingle] > 1 for shingle in shingle_set))
        for n, shingle_set in enumerate(map(shingles, texts))
    ]
    assert 8 <= len({row[3] for row in actual}) <= 32


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 900_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One  two",
        "one\vTWO ",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
        long_text,
        f"{long_text} end",
    ]
    rows = [*enumerate(texts), (4, "One  two"), (None, "one two"), (-(2**63), "é")]
    assert collect_sorted_rows(JaccardJoin.of(documents(spark, rows)).components()) == [
        (-(2**63), 1, -(2**63)),
        *[(n, 0, n) for n in range(4)],
        *[
            (n, 1, root)
            for n, root in {4: 4, 5: 4, 6: 6, 7: -(2**63), 8: 8, 9: 9}.items()
        ],
        (10, 899_996, 10),
        (11, 899_997, 10),
    ]
    assert JaccardJoin.of(documents(spark, [])).components().isEmpty()
