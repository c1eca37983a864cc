"""Evaluate the models on held-out data against simple baselines and synthetic ground truth."""

import random
from datetime import date, timedelta
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import EdgeCaseData
from tests.support import (
    assert_results_equal,
    encounter,
    patient,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardhouse.analytics.pathways import readmissions_30_day
from wardhouse.catalog import load_sql_spec
from wardhouse.concurrency import map_concurrently
from wardhouse.layers import gold
from wardhouse.models.demand import unit_demand_forecast
from wardhouse.models.linear import BINOMIAL, LinearModel
from wardhouse.models.matching import (
    FIELDS,
    MAX_BLOCK_RECORDS,
    generate_candidate_pairs,
    probabilistic_patient_matching,
)
from wardhouse.models.predictions import (
    cancellation_risk_model,
    readmission_risk_model,
    treatment_cost_model,
)
from wardhouse.models.segments import patient_segments, assign_segments
from wardhouse.operators.frames import create_literal_df


def run_reference_query(job, data_dir):
    return run_sql(load_sql_spec(job), data_dir).to_pandas(date_as_object=False)


def to_indexed_pandas(df, key):
    return df.toArrow().to_pandas(date_as_object=False).set_index(key).sort_index()


def log_loss(y_true, y_prob):
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def smoothed_rate(train_df, test_df, label_col):
    cell_stats = train_df.groupby("cell")[label_col].agg(["sum", "count"])
    return test_df.cell.map((cell_stats["sum"] + 1) / (cell_stats["count"] + 2)).fillna(
        0.5
    )


@pytest.fixture(scope="module")
def encounters(sample_dir):
    joined = run_reference_query(gold.fact_encounters, sample_dir).merge(
        run_reference_query(gold.dim_patient, sample_dir), on="patient_id"
    )
    return joined.set_index("encounter_id").sort_index()


def test_cancellation_risk_beats_type_and_insurance_baseline(
    spark, sample_dir, encounters, tmp_path
):
    labeled_df = encounters[encounters.status.isin(["COMPLETED", "CANCELLED"])].assign(
        cancelled=lambda df: df.status == "CANCELLED",
        cell=lambda df: df.encounter_type.astype(str) + "|" + df.insurance_type,
    )
    train_df, test_df = (
        labeled_df.query(f"encounter_timestamp {op} '2025-10-01'") for op in ("<", ">=")
    )
    result = to_indexed_pandas(
        cancellation_risk_model(spark, sample_dir, output=str(tmp_path)), "encounter_id"
    )
    assert (
        result.cancelled.equals(test_df.cancelled)
        and result.risk.between(0, 1, inclusive="neither").all()
    )
    baseline = smoothed_rate(train_df, test_df, "cancelled")
    assert log_loss(test_df.cancelled, result.risk) < log_loss(
        test_df.cancelled, baseline
    )
    assert len(list(tmp_path.glob("models/cancellation_risk/*/stages"))) == 1


def test_readmission_risk_beats_diagnosis_baseline(spark, sample_dir, encounters):
    labels = (
        run_reference_query(readmissions_30_day, sample_dir)
        .set_index("encounter_id")
        .readmitted
    )
    stays = (
        encounters.join(labels, how="inner")
        .assign(cell=lambda df: df.diagnosis.astype(str))
        .sort_index()
    )
    train_df = stays[stays.encounter_timestamp < "2025-09-01"]
    test_df = stays[stays.encounter_timestamp >= "2025-10-01"]
    result = to_indexed_pandas(
        readmission_risk_model(spark, sample_dir), "encounter_id"
    )
    assert (
        result.readmitted.equals(test_df.readmitted)
        and result.risk.between(0, 1, inclusive="neither").all()
    )
    uncensored = test_df[
        test_df.encounter_timestamp
        <= stays.encounter_timestamp.max() - timedelta(days=30)
    ]
    baseline = smoothed_rate(train_df, uncensored, "readmitted")
    assert log_loss(uncensored.readmitted, result.risk[uncensored.index]) < log_loss(
        uncensored.readmitted, baseline
    )


def test_cost_model_beats_geometric_mean_baseline(spark, sample_dir, encounters):
    treatments = run_reference_query(gold.fact_treatments, sample_dir).join(
        encounters.encounter_type, on="encounter_id"
    )
    treatments = treatments.set_index("treatment_id").sort_index()
    cost = treatments.cost.where(np.isfinite(treatments.cost) & (treatments.cost > 0))
    group_key = (
        treatments.procedure_name.astype(str)
        + "|"
        + treatments.encounter_type.astype(str)
    )
    train_mask = cost.notna() & (treatments.procedure_date < "2025-10-01")
    result = to_indexed_pandas(treatment_cost_model(spark, sample_dir), "treatment_id")
    assert result.actual_cost.equals(cost[~train_mask])
    assert (np.isfinite(result.predicted_cost) & (result.predicted_cost > 0)).all()
    y_train = np.log(cost[train_mask])
    y_test = np.log(cost[~train_mask])
    baseline = (
        group_key[~train_mask]
        .map(y_train.groupby(group_key[train_mask]).mean())
        .fillna(y_train.mean())
    )
    assert (np.log(result.predicted_cost) - y_test).abs().mean() < (
        baseline - y_test
    ).abs().mean()


def test_forecast_beats_four_week_same_weekday_baseline(spark, sample_dir, encounters):
    series_cols = ["hospital_unit", "encounter_type"]
    dated_df = encounters.dropna(subset="encounter_timestamp").fillna(
        dict.fromkeys(series_cols, "none")
    )
    counts = (
        dated_df.groupby([*series_cols, dated_df.encounter_timestamp.dt.date])
        .size()
        .to_dict()
    )
    start = date(2025, 12, 1)
    result = unit_demand_forecast(spark, sample_dir).fillna("none").collect()
    days = [start + timedelta(days=offset) for offset in range(28)]
    train_series = {key[:2] for key in counts if key[2] < start}
    assert sorted(row[:3] for row in result) == sorted(
        (*series_key, day) for series_key in train_series for day in days
    )
    errors = np.zeros(2)
    for *series_key, day, actual, forecast in result:
        assert actual == counts.get((*series_key, day), 0) and 0 <= forecast < np.inf
        same_weekdays = [
            start + timedelta(days=(day - start).days % 7 - 7 * weeks)
            for weeks in (1, 2, 3, 4)
        ]
        baseline = np.mean(
            [counts.get((*series_key, past_day), 0) for past_day in same_weekdays]
        )
        errors += [abs(forecast - actual), abs(baseline - actual)]
    assert errors[0] < errors[1]


def test_linear_model_recovers_true_rates_and_scores_unseen_category_as_average(
    spark, tmp_path
):
    positives = {"a": 100, " B ": 800, None: 500}
    rows = [(kind, i < count) for kind, count in positives.items() for i in range(1000)]
    model = LinearModel(BINOMIAL, {"kind": F.col("kind")})
    model.train(
        spark.createDataFrame(rows, "kind string, hit boolean"),
        F.col("hit"),
        str(tmp_path / "model"),
    )
    test_df = create_literal_df(spark, [("A",), ("b",), ("c",), (None,)], "kind string")
    predictions = dict(
        collect_sorted_rows(model.score(test_df, str(tmp_path / "model")))
    )
    assert predictions == pytest.approx(
        {"A": 0.1, "b": 0.8, "c": 0.44, None: 0.5}, abs=0.02
    )


def test_linear_model_fits_high_cardinality_feature(spark, tmp_path):
    row_id = F.col("id")
    diagnosis = F.when(row_id < 200_000, -1).otherwise(row_id % 1000)
    positives_per_ten = (
        F.when(diagnosis == -1, 7).when(diagnosis % 2 == 0, 1).otherwise(4)
    )
    model = LinearModel(BINOMIAL, {"diagnosis": diagnosis})
    path = str(tmp_path / "model")
    model.train(
        spark.range(400_000), F.floor(row_id / 1000) % 10 < positives_per_ten, path
    )
    predictions = [
        prob
        for _, prob in collect_sorted_rows(
            model.score(spark.range(199_999, 201_000), path)
        )
    ]
    assert predictions[0] == pytest.approx(0.7, abs=0.01)
    assert np.mean(np.abs(np.array(predictions[1:]) - [0.1, 0.4] * 500) < 0.05) > 0.97


def test_risk_stays_below_one_when_all_labels_are_positive(spark, tmp_path):
    model = LinearModel(BINOMIAL, {"kind": F.col("id") % 2})
    df = spark.range(100_000)
    model.train(df, F.lit(True), str(tmp_path / "model"))
    assert 0.99 < model.score(df, str(tmp_path / "model")).first().prediction < 1


def test_forecast_captures_weekly_seasonality_and_keeps_inactive_series(
    spark, tmp_path
):
    days = [date(2025, 12, 1) - timedelta(days=offset) for offset in range(1, 71)]
    timestamps = [
        f"{day} 23:30:00"
        for day in days
        for _ in range(40 if day.weekday() < 5 else 10)
    ]
    rows = [
        encounter(f"E{i}", 1, timestamp, "INPATIENT")
        for i, timestamp in enumerate(timestamps)
    ]
    rows += [
        encounter("old", 1, "1970-01-01 00:00:00"),
        encounter("untimed", 1, "soon", "EMERGENCY"),
    ]
    result = collect_sorted_rows(
        unit_demand_forecast(
            spark, write_tables(tmp_path, patients=[patient(1)], encounters=rows)
        )
    )
    assert len(result) == 2 * 28
    for _, encounter_type, day, _, forecast in result:
        assert forecast == pytest.approx(
            (40 if day.weekday() < 5 else 10) if encounter_type else 0, rel=0.01
        )


def swap_later_statuses(tables):
    swapped = {"COMPLETED": "CANCELLED", "CANCELLED": "COMPLETED"}
    tables["encounters"] = [
        (*row[:7], swapped.get(row[7], row[7])) if (row[2] or "") >= "2025-10" else row
        for row in tables["encounters"]
    ]


def double_later_costs(tables):
    tables["treatments"] = [
        (
            (*row[:4], row[4] * 2, row[5])
            if row[4] and (row[3] or date.max) >= date(2025, 10, 1)
            else row
        )
        for row in tables["treatments"]
    ]


def drop_december(tables):
    tables["encounters"] = [
        row for row in tables["encounters"] if (row[2] or "") < "2025-12"
    ]


@pytest.mark.parametrize(
    ("job", "columns", "change"),
    [
        (cancellation_risk_model, ["encounter_id", "risk"], swap_later_statuses),
        (readmission_risk_model, ["encounter_id", "risk"], drop_december),
        (treatment_cost_model, ["treatment_id", "predicted_cost"], double_later_costs),
        (
            unit_demand_forecast,
            ["hospital_unit", "encounter_type", "forecast_date", "forecast"],
            drop_december,
        ),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job, columns, change):
    tables = EdgeCaseData(seed=2).tables()
    for name in ("encounters", "treatments"):
        tables[name] = list({row[0]: row for row in tables[name]}.values())
    original_dir = write_tables(tmp_path / "original", **tables)
    change(tables)
    data_dirs = [original_dir, write_tables(tmp_path / "changed", **tables)]
    original, changed = map_concurrently(
        spark,
        lambda data_dir: job(spark, data_dir).select(columns).fillna("none"),
        data_dirs,
    )
    assert changed.count() > 20
    assert_results_equal(
        original.join(changed.select(columns[:-1]), columns[:-1], "semi"), changed
    )


def best_inertia(points, num_clusters, restarts=30):
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    unique_points = np.unique(points, axis=0)
    for _ in range(restarts):
        centroids = rng.choice(unique_points, num_clusters, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        min_inertia = min(min_inertia, distances.min(axis=1).sum())
    return min_inertia


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_converge_with_near_optimal_inertia(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    visits = run_reference_query(gold.fact_encounters, data_dir)
    treatments = run_reference_query(gold.fact_treatments, data_dir)
    billed = treatments[
        (treatments.status == "COMPLETED")
        & np.isfinite(treatments.cost)
        & (treatments.cost > 0)
    ]
    features = {
        "encounters": visits.groupby("patient_id").size(),
        "emergencies": visits[visits.encounter_type == "EMERGENCY"]
        .groupby("patient_id")
        .size(),
        "billed": billed.groupby("patient_id").cost.sum(),
    }
    expected = (
        pd.DataFrame(features)
        .reindex(sorted(run_reference_query(gold.dim_patient, data_dir).patient_id))
        .fillna(0)
    )
    result = to_indexed_pandas(patient_segments(spark, data_dir), "patient_id")
    assert list(result.index) == list(expected.index) and np.allclose(
        result[list(features)], expected
    )

    points = (np.log1p(expected) / np.log1p(expected).std(ddof=0)).to_numpy()
    segments = result.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert distances[np.arange(len(points)), segments].sum() <= 1.2 * best_inertia(
        points, 5
    )


@pytest.mark.parametrize(
    "bills", [[1000, 1001, 1002], [1000, 1001, 1002, 1003, 1003.001]]
)
def test_nearby_points_get_distinct_segments_up_to_segment_limit(spark, bills):
    df = create_literal_df(
        spark, [(float(bill),) for bill in [0] * 5 + bills], "billed double"
    )
    segments = [
        segment
        for _, segment in sorted(
            collect_sorted_rows(assign_segments(df, ["billed"], 5, seed=1))
        )
    ]
    assert segments == [0] * 5 + [1, 2, 3, 4, 4][: len(bills)]


def test_matching_finds_injected_duplicates_without_merging_household_members(
    spark, tmp_path
):
    # All names, birth dates and contact details are synthetic.
    rng = random.Random(4)

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=8))

    first_names = [random_word() for _ in range(150)]
    last_names = [random_word() for _ in range(400)]

    def make_person():
        return {
            "first_name": rng.choice(first_names),
            "last_name": rng.choice(last_names),
            "date_of_birth": str(
                date(1940, 1, 1) + timedelta(days=rng.randrange(28_000))
            ),
            "email": f"{random_word()}@example.org",
            "phone_number": f"555{rng.randrange(10**7):07}",
        }

    def make_noisy_duplicate(original):
        typo_field, changed_field, missing_field = rng.choice(
            ["first_name", "last_name"]
        ), *rng.sample(["email", "phone_number"], 2)
        duplicate = {
            **original,
            typo_field: original[typo_field][1:].upper(),
            changed_field: make_person()[changed_field],
        }
        return {**duplicate, missing_field: None} if rng.random() < 0.3 else duplicate

    people = [make_person() for _ in range(3000)]
    true_pairs = {(i, len(people) + i) for i in range(200)}
    people += [make_noisy_duplicate(original) for original in people[:200]]
    shared_fields = ["last_name", "email", "phone_number"]
    people += [
        {**make_person(), **{field: relative[field] for field in shared_fields}}
        for relative in people[200:600]
    ]
    people += [
        {**make_person(), "date_of_birth": "1900-01-01", "phone_number": "555-000-0100"}
        for _ in range(300)
    ]
    # A relative sorts between two records of the same person, each of which also has an exact duplicate.
    household, first_id = make_person(), len(people)
    people += [
        {**household, "first_name": "karin"},
        {**household, "first_name": "katrin"},
    ] * 2
    people += [{**household, "first_name": "kasimir", "date_of_birth": "2020-02-02"}]
    true_pairs |= {
        (first_id, first_id + 1),
        (first_id, first_id + 2),
        (first_id + 1, first_id + 3),
    }
    rows = [patient(i, **details) for i, details in enumerate(people)] + [
        patient(),
        patient(-1),
        patient(-2),
    ]

    result = probabilistic_patient_matching(
        spark, write_tables(tmp_path, patients=rows + rows[:50])
    ).collect()
    matched_pairs = {
        (row.patient_id_a, row.patient_id_b) for row in result if row.is_match
    }
    assert len(matched_pairs & true_pairs) >= 0.97 * max(
        len(true_pairs), len(matched_pairs)
    )
    assert [
        row.person_id for row in result if row.is_match and row.patient_id_b >= first_id
    ] == [first_id] * 3
    assert len({row[:2] for row in result}) == len(result) < len(people)
    assert all(0 <= row.match_probability <= 1 for row in result)


def test_oversized_block_pairs_near_duplicates_without_generating_all_pairs(spark):
    # All names, birth dates and contact details are synthetic.
    rng = random.Random(5)

    def make_non_match(index):
        return (
            f"{1950 + index % 30}-06-15",
            "".join(rng.choices(ascii_lowercase, k=9)) + "@example.org",
            None,
        )

    long_email = f"{ascii_lowercase * 3}@example.org"
    duplicate_pairs = [
        [
            ("1941-02-03", "jsmith@example.org", None),
            ("1991-02-03", "jsmiht@example.org", None),
        ],
        [("1942-03-04", None, None), ("1992-03-04", None, None)],
        [
            ("1930-04-05", "johnny@example.org", None),
            ("2001-11-22", "bohnny@example.ork", None),
        ],
        [("1931-05-06", long_email, None), ("2002-12-23", f"zz{long_email}", None)],
        [("1932-07-08", None, "5550001234"), ("2003-10-24", None, "555001234")],
    ]
    details = [record for pair in duplicate_pairs for record in pair] + [
        make_non_match(n) for n in range(3 * MAX_BLOCK_RECORDS)
    ]
    rows = [
        (n, "john", birth_date, "smith", email, phone)
        for n, (birth_date, email, phone) in enumerate(details)
    ]
    schema = ", ".join(["patient_id long", *[f"{field} string" for field in FIELDS]])
    candidate_pairs = set(
        collect_sorted_rows(
            generate_candidate_pairs(create_literal_df(spark, rows, schema))
        )
    )
    assert {(2 * n, 2 * n + 1) for n in range(len(duplicate_pairs))} <= candidate_pairs
    assert len(candidate_pairs) < len(rows) * (len(rows) - 1) / 4
