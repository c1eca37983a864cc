import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.support import encounter, patient, collect_sorted_rows, write_tables
from wardhouse.layers.records import CleanedRecords
from wardhouse.networks.doctors import doctor_communities, doctor_referral_rank
from wardhouse.networks.exposure import exposure_chains
from wardhouse.operators.graphs import (
    connected_components,
    detect_communities,
    pagerank,
)
from wardhouse.sources.scratch import materialize


def solve_exact_pagerank(weights, damping=0.85):
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transitions[nodes.index(src), nodes.index(dst)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(1).sample(range(1000, 2000), 200)
    groups = [chain, [500, *range(300, 400)], [7, 8, 9]]
    edges = [
        *pairwise(chain),
        *[(500, leaf) for leaf in range(300, 400)],
        (7, 8),
        (8, 9),
        (9, 7),
        (8, 7),
        (5, 5),
    ]
    result = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert collect_sorted_rows(result) == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_pagerank_handles_dangling_nodes_sources_self_loops_and_cycles(spark):
    weights = {
        ("a", "b"): 5,
        ("b", "a"): 1,
        ("c", "a"): 1,
        ("c", "d"): 9,
        ("e", "e"): 2,
        ("e", "d"): 1,
        ("f", "c"): 1,
    }
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], ["src", "dst", "weight"]
    )
    scores = dict(collect_sorted_rows(pagerank(edges_df)))
    assert scores == pytest.approx(solve_exact_pagerank(weights), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_referral_rank_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = [
        "patient_id",
        "encounter_timestamp",
        "encounter_id",
        "doctor_id",
        "status",
    ]
    encounters = collect_sorted_rows(
        CleanedRecords.open(spark, data_dir).encounters(*columns)
    )
    visits = sorted(
        row for row in encounters if None not in row and row[4] == "COMPLETED"
    )
    handoffs = Counter(
        (earlier[3], later[3])
        for _, patient_visits in groupby(visits, key=lambda visit: visit[0])
        for earlier, later in pairwise(patient_visits)
        if earlier[3] != later[3]
    )
    expected = [
        (
            doctor,
            sum(count for (_, dst), count in handoffs.items() if dst == doctor),
            sum(count for (src, _), count in handoffs.items() if src == doctor),
            pytest.approx(score, rel=1e-3),
        )
        for doctor, score in solve_exact_pagerank(handoffs).items()
    ]
    assert collect_sorted_rows(doctor_referral_rank(spark, data_dir)) == expected


def test_doctor_communities_recovers_care_teams_despite_hub_patient(spark, tmp_path):
    rng = random.Random(2)
    teams = [
        [f"DR{team}{member}" for member in range(size)]
        for team, size in enumerate([8, 8, 5, 2])
    ]
    doctors = [doctor for team in teams for doctor in team]
    visits = [(0, doctor) for doctor in doctors for _ in range(40)] + [
        (1, "LONER"),
        (2, None),
        (None, "GHOST"),
    ]
    for patient_id in range(2, 400):
        team_doctors = rng.choices(teams[patient_id % len(teams)], k=4)
        visits += [
            (patient_id, doctor)
            for doctor in team_doctors + rng.choices(doctors, k=patient_id % 5 == 0)
        ]
    data_dir = write_tables(
        tmp_path,
        patients=[patient(patient_id) for patient_id in range(400)],
        encounters=[
            encounter(f"E{n}", patient_id, doctor_id=doctor)
            for n, (patient_id, doctor) in enumerate(visits)
        ],
    )
    result = doctor_communities(spark, data_dir).collect()
    communities = defaultdict(set)
    for row in result:
        communities[row.community_id].add(row.doctor_id)
    assert communities == {min(team): set(team) for team in [*teams, ["LONER"]]}
    for row in result:
        assert row.community_size == len(communities[row.community_id])
        assert row.patients == len(
            {patient_id for patient_id, doctor in visits if doctor == row.doctor_id}
        )
        assert (
            row.team_share is None if row.doctor_id == "LONER" else row.team_share > 0.6
        )


def test_label_propagation_converges_or_raises(spark):
    rng = random.Random(6)
    edges = [(*rng.sample(range(60), 2), rng.randint(1, 9)) for _ in range(150)]
    edges_df = materialize(spark.createDataFrame(edges, "src int, dst int, weight int"))
    labels = dict(collect_sorted_rows(detect_communities(edges_df)))
    votes = defaultdict(Counter)
    for src, dst, weight in edges:
        votes[src][labels[dst]] += weight
        votes[dst][labels[src]] += weight
    assert all(
        votes[node][label] == max(votes[node].values())
        for node, label in labels.items()
    )
    with pytest.raises(RuntimeError, match="not settled"):
        detect_communities(edges_df, steps_per_pass=1, max_passes=1)


def test_exposure_requires_gap_of_one_to_fourteen_days(spark, tmp_path):
    visits = [(1, "A", 1), (2, "A", 1), (2, "B", 1), (3, "B", 1)]
    visits += [(2, "C", 15), (4, "C", 15), (1, "D", 16), (5, "D", 16)]
    encounters = [
        encounter(
            f"E{n}",
            patient_id,
            f"2025-01-{day:02} 09:00:00",
            doctor_id=doctor,
            diagnosis="Flu" if n else "COVID-19",
        )
        for n, (patient_id, doctor, day) in enumerate(visits)
    ]
    data_dir = write_tables(
        tmp_path,
        patients=[patient(patient_id) for patient_id in range(1, 6)],
        encounters=encounters,
    )
    assert [
        row[:2] for row in collect_sorted_rows(exposure_chains(spark, data_dir))
    ] == [(1, 0), (2, 0), (4, 1)]
