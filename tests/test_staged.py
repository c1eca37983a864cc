from datetime import date

import pytest

from tests.small_delivery import write_delivery
from tests.support import assert_results_equal, list_data_files
from wardhouse.layers import kpis
from wardhouse.layers.bronze import Batch
from wardhouse.layers.gates import QualityGateError
from wardhouse.plans import one_shot
from wardhouse.plans.staged import STAGES, StagedRun, StageNotReadyError

BATCH = Batch.of_day(date(2026, 1, 10))


def finished(run):
    return [stage for stage in STAGES if run.is_done(stage)]


@pytest.fixture(scope="module")
def one_shot_layers(spark, tmp_path_factory):
    return one_shot.run(
        spark, write_delivery(tmp_path_factory.mktemp("one_shot")), BATCH
    ).layers


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_resuming_after_each_stage_matches_one_shot_run(
    spark, tmp_path, one_shot_layers, file_format
):
    environment = write_delivery(tmp_path, file_format)
    written_files = set()
    for stage in STAGES:
        run = StagedRun(spark, environment, BATCH)
        run.resume(stop_after=stage)
        assert finished(run)[-1] == stage and run.row_count(stage) == 13
        assert written_files < list_data_files(
            environment.output
        ), "finished stages are not run again"
        written_files = list_data_files(environment.output)
        (tmp_path / "patients.csv").write_text("later stages do not read the files")
    for layer, tables in one_shot_layers.items():
        for table, expected_df in tables.items():
            assert_results_equal(
                environment.lake(spark).read(layer, table, expected_df.schema),
                expected_df,
            )


def test_rerunning_stage_does_not_duplicate_rows(spark, tmp_path):
    run = StagedRun(spark, write_delivery(tmp_path), BATCH)
    for stage in STAGES:
        run.run_stage(stage)
        run.run_stage(stage)
    assert [run.row_count(stage) for stage in STAGES] == [13] * 4


def test_stage_requires_completed_upstream_stage_for_same_batch(spark, tmp_path):
    environment = write_delivery(tmp_path)
    with pytest.raises(StageNotReadyError):
        StagedRun(spark, environment, BATCH).silver()
    StagedRun(spark, environment, BATCH).extract()
    with pytest.raises(StageNotReadyError):
        StagedRun(spark, environment, Batch.of_day(date(2026, 1, 11))).validate()


def test_reextracting_corrected_files_invalidates_downstream_stages(spark, tmp_path):
    run = StagedRun(spark, write_delivery(tmp_path, encounters="ENC9,9999"), BATCH)
    with pytest.raises(QualityGateError, match="encounters.orphan"):
        run.resume()
    assert finished(run) == ["extract", "validate"]
    write_delivery(tmp_path)
    run.extract()
    assert finished(run) == ["extract"]
    run.resume()
    assert run.row_count("gold") == 13


def test_stage_is_incomplete_after_partial_failure(spark, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    run = StagedRun(spark, write_delivery(tmp_path), BATCH)
    run.resume()
    monkeypatch.setattr(kpis, "from_facts", raise_storage_error)
    with pytest.raises(OSError):
        run.gold()
    assert finished(run) == ["extract", "validate", "silver"]
