"""Compare each job with its SQL specification on sample, edge-case and empty tables."""

import inspect
import re
from functools import partial

import pytest

from tests.support import (
    assert_results_equal,
    get_physical_plan,
    submit_checks,
    run_sql,
    settings,
)
from wardhouse.catalog import get_all_jobs, load_sql_spec
from wardhouse.concurrency import map_concurrently

JOBS = get_all_jobs()
JOBS_WITH_SQL_SPEC = [name for name, job in JOBS.items() if load_sql_spec(job)]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    def check_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        assert_results_equal(result_df, run_sql(load_sql_spec(JOBS[name]), data_dir))
        assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))

    data_dirs = [sample_dir, awkward_dir, empty_dir]
    return submit_checks(
        request,
        lambda name: map_concurrently(spark, partial(check_job, name), data_dirs),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()


def test_salted_shuffle_joins_preserve_results(spark, awkward_dir):
    job_names = [
        "billing_exceptions",
        "duplicate_key_conflicts",
        "emergency_after_surgery",
        "incremental_fact_treatments",
        "insurance_at_encounter",
        "late_parent_recovery",
        "orphan_treatments",
        "patient_identity_clusters",
        "quarantine_run",
        "revenue_cube",
        "silver_encounters",
        "stream_enrich_encounters",
        "stream_overdue_encounters",
        "unit_peak_census",
    ]

    def check_job(name):
        assert_results_equal(
            JOBS[name](spark, awkward_dir),
            run_sql(load_sql_spec(JOBS[name]), awkward_dir),
        )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        map_concurrently(spark, check_job, job_names)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL_SPEC))
def test_job_without_sql_spec_handles_empty_tables(spark, name, empty_dir):
    assert len(JOBS[name](spark, empty_dir).collect()) == (
        23 if name == "column_profile" else 0
    )


def test_every_job_has_docstring_and_requires_only_spark_and_data_dir():
    for job in JOBS.values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("spark", "folder")
