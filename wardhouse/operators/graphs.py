"""Iterative graph algorithms built from joins and aggregations.

Each pass is materialized to truncate lineage and tolerate executor loss, and convergence metrics are collected during
that write. Neighbours are always aggregated rather than collected into a list, and hubs are salted in every join.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.scratch import Snapshot

_EXTRAPOLATED_PASSES = 4
# If more than this fraction of nodes changed label, nearly every node has a changed neighbour, so recount all votes.
_FULL_RECOUNT_THRESHOLD = 0.05


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edges ``(src, dst)`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never increases, and the number of passes is logarithmic in the length of a chain.
    """
    oriented = edges.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    )
    current = Snapshot(
        oriented.filter(F.col("node") != F.col("root")).distinct(), moved=F.count("*")
    )
    while current.metrics["moved"]:
        updated = Snapshot(
            _small_star(_large_star(current.rows), current.rows),
            moved=F.count_if("moved"),
        )
        current.release()
        current = updated
    return current.rows.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Set each edge's ``target`` to the minimum of its root and that root's neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(
        edges, min_neighbours, "root", "left", hot=HotKeys.of(edges, "root", "node")
    ).select(
        "node",
        "root",
        F.coalesce("least", "root").alias("target"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Make each node's smallest target the root of both the node and its other targets."""
    min_targets = edges.groupBy("node").agg(F.min("target").alias("least"))
    is_non_min = F.col("target") != F.col("least")
    return (
        lookup_join(
            edges,
            min_targets,
            "node",
            hot=HotKeys.of(materialized_edges, "node", "root"),
        )
        .groupBy(
            F.when(is_non_min, F.col("target")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("root"),
        )
        .agg(F.bool_or(F.col("moved") | is_non_min).alias("moved"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    steps_per_pass: int = 5,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the edges ``(src, dst, weight)`` to a relative ``tolerance``.

    Teleportation and the scores of dangling nodes are distributed uniformly. At convergence, every node therefore has
    the same surplus: its score minus the contributions from its neighbours. The ratio of the largest to the smallest
    surplus bounds the error of every score and is used as the stopping criterion.

    ``edges`` is read several times and should be materialized.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    hubs = HotKeys.of(edges, "src", ["src", "dst"]).stored()
    normalized = lookup_join(edges, out_weights, "src", hot=hubs)
    normalized = normalized.select(
        "src", "dst", (F.col("weight") / F.col("outflow")).alias("weight")
    )
    transitions = Snapshot(normalized.unionByName(_zero_weight_self_loops(edges)))
    is_self_loop = F.col("src") == F.col("dst")
    delta = F.col("change")

    def update_scores(scores: DataFrame, teleport: float) -> DataFrame:
        joined = lookup_join(
            transitions.rows,
            scores.select(F.col("node").alias("src"), "score", "change"),
            "src",
            hot=hubs,
        )
        score = teleport + damping * F.sum(F.col("weight") * F.col("score"))
        return joined.groupBy(F.col("dst").alias("node")).agg(
            score.alias("score"),
            (score - F.max(F.when(is_self_loop, F.col("score")))).alias("change"),
            F.max(F.when(is_self_loop, delta)).alias("change_before"),
        )

    scores = _distinct_nodes(transitions.rows).withColumns(
        {"score": F.lit(1.0), "change": F.lit(0.0)}
    )
    teleport, previous = 1 - damping, None
    for pass_number in count(1):
        for _ in range(steps_per_pass):
            scores = update_scores(scores, teleport)
        surplus = teleport - delta
        previous_score = F.col("score") - delta
        latest = Snapshot(
            scores,
            low=F.min(surplus),
            high=F.max(surplus),
            mean=F.avg(surplus),
            mass=F.sum(previous_score),
            decay=F.regr_slope("change", "change_before"),
        )
        if previous:
            previous.release()
        previous, scores, metrics = latest, latest.rows, latest.metrics
        if metrics["mass"] is None or metrics["high"] <= metrics["low"] * (
            1 + tolerance
        ):
            transitions.release()
            return scores.select(
                "node", (previous_score / F.lit(metrics["mass"])).alias("score")
            )
        # Deltas decay at a steady rate, so extrapolate by adding the rest of the geometric series. This is limited to
        # the early passes because plain power iteration is guaranteed to converge.
        if pass_number <= _EXTRAPOLATED_PASSES and 0 < (metrics["decay"] or 0) < 1:
            tail_factor = min(metrics["decay"], damping) / (
                1 - min(metrics["decay"], damping)
            )
            extrapolated = F.col("score") + (metrics["mean"] - surplus) * tail_factor
            scores = scores.withColumn("score", F.greatest(extrapolated, F.lit(0.0)))
        teleport = metrics["mean"]


def detect_communities(
    edges: DataFrame, steps_per_pass: int = 4, max_passes: int = 200
) -> DataFrame:
    """Assign a community ``label`` to each ``node`` in the undirected edges ``(src, dst, weight)``.

    Uses label propagation (Raghavan et al., 2007): each node repeatedly adopts the label with the highest total weight
    among its neighbours. Ties go to its current label, then to the smallest. Runs until every node is stable, and
    raises if that takes more than ``max_passes``. The alternating update rule is used while it reduces the number of
    unstable nodes, and the randomized rule from then on.

    Each step materializes every node's best label, so the next only recounts votes around nodes whose label changed.
    The many steps needed for the last few nodes of a large graph therefore shuffle very little data.
    """
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    links = edges.select(F.inline(both_directions), "weight").unionByName(
        _zero_weight_self_loops(edges)
    )
    # Co-locate each node's incoming edges so that votes are partially aggregated before the shuffle.
    adjacency = Snapshot(
        links.repartitionByRange("dst", "src")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    hubs = HotKeys.of(adjacency.rows, "src", ["src", "dst"]).stored()
    dst_hubs = replace(hubs, parts=hubs.parts.withColumnRenamed("src", "dst"))
    current_label = F.col("label")
    best_label = F.col("best")

    def recount_votes(labels: DataFrame, affected_nodes: DataFrame) -> DataFrame:
        incoming_edges = lookup_join(
            adjacency.rows, affected_nodes.toDF("dst"), "dst", "semi", hot=dst_hubs
        )
        unchanged = labels.join(affected_nodes, "node", "anti").select(
            "node", current_label, best_label
        )
        return _find_best_labels(incoming_edges, labels, hubs).union(unchanged)

    snapshots = [Snapshot(_distinct_nodes(edges).withColumn("label", F.col("node")))]
    candidates = _find_best_labels(adjacency.rows, snapshots[0].rows, hubs)
    update_rule = _allow_alternating_move
    unstable_count = math.inf
    for step in range(max_passes * steps_per_pass):
        new_label = update_rule(current_label, best_label, step)
        latest = Snapshot(
            candidates.withColumns(
                {
                    "label": new_label,
                    "moved": new_label != current_label,
                    "restless": current_label != best_label,
                }
            ),
            nodes=F.count("*"),
            moved=F.count_if("moved"),
            restless=F.count_if("restless"),
        )
        for snapshot in snapshots:
            snapshot.release()
        snapshots, labels, metrics = [latest], latest.rows, latest.metrics
        if not metrics["restless"]:
            adjacency.release()
            return labels.select("node", "label")
        if (step + 1) % steps_per_pass == 0:
            if metrics["restless"] >= unstable_count:
                update_rule = _allow_randomized_move
            unstable_count = metrics["restless"]
        if not metrics["moved"]:
            candidates = labels
        elif metrics["moved"] > metrics["nodes"] * _FULL_RECOUNT_THRESHOLD:
            candidates = _find_best_labels(adjacency.rows, labels, hubs)
        else:
            changed = labels.filter("moved").select(F.col("node").alias("src"))
            neighbours = lookup_join(
                adjacency.rows, changed, "src", "semi", hot=hubs
            ).select(F.col("dst").alias("node"))
            snapshots.append(Snapshot(neighbours.distinct()))
            candidates = recount_votes(labels, snapshots[-1].rows)
    raise RuntimeError(
        f"{unstable_count} nodes have not settled after {max_passes} passes"
    )


def _find_best_labels(edges: DataFrame, labels: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return each destination ``node`` with its current ``label`` and the ``best`` label by weighted vote."""
    votes = (
        lookup_join(
            edges, labels.select(F.col("node").alias("src"), "label"), "src", hot=hubs
        )
        .groupBy(F.col("dst").alias("node"), "label")
        .agg(
            F.sum("weight").alias("votes"),
            F.bool_or(F.col("src") == F.col("dst")).alias("is_own"),
        )
    )
    current_label = F.max(F.when(F.col("is_own"), F.col("label")))
    best_label = F.min(F.struct(-F.col("votes"), ~F.col("is_own"), "label"))["label"]
    return votes.groupBy("node").agg(
        current_label.alias("label"), best_label.alias("best")
    )


def _allow_alternating_move(own: Column, best: Column, step: int) -> Column:
    """Allow moves to smaller labels on even steps and larger ones on odd steps. Fast, but a few nodes may oscillate."""
    return F.greatest(own, best) if step % 2 else F.least(own, best)


def _allow_randomized_move(own: Column, best: Column, step: int) -> Column:
    """Pseudo-randomly restrict each label to either losing or gaining nodes in this step.

    The neighbours whose label a node adopts cannot move in the same step. Every move therefore increases the total
    intra-community weight, which guarantees termination.
    """
    own_hash, best_hash = (F.xxhash64(label, F.lit(step)) for label in (own, best))
    return F.when((own_hash < 0) & (best_hash >= 0), best).otherwise(own)


def _zero_weight_self_loops(edges: DataFrame) -> DataFrame:
    """Build a zero-weight self-loop per node, which carries the node and its current value through every step."""
    return _distinct_nodes(edges).select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0).alias("weight")
    )


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
