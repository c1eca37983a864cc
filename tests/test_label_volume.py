"""Test the shuffle volume of label propagation when only a small part of the graph has yet to converge."""

import random
from itertools import combinations

from tests.support import collect_sorted_rows, settings, sum_stage_metric
from wardhouse.operators.graphs import detect_communities
from wardhouse.sources.scratch import materialize


def test_converged_cliques_are_not_reprocessed_while_a_chain_converges(spark):
    nodes = random.Random(3).sample(range(100, 10**9), 1500)
    cliques = [nodes[start : start + 30] for start in range(0, len(nodes), 30)]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)] + [
        (n, n + 1, 20 - n) for n in range(8)
    ]
    edges_df = materialize(spark.createDataFrame(edges, "src int, dst int, weight int"))
    labels = {}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        records_shuffled = sum_stage_metric(
            spark,
            "shuffleWriteRecords",
            lambda: labels.update(collect_sorted_rows(detect_communities(edges_df))),
        )
    assert labels == {
        node: min(community) for community in [*cliques, range(9)] for node in community
    }
    assert records_shuffled < 10 * len(edges)
