import json

import pytest

from tests.small_delivery import write_delivery
from tests.support import collect_sorted_rows
from wardhouse import cli
from wardhouse.catalog import get_all_jobs
from wardhouse.datasets import DATASETS
from wardhouse.plans.steps import scan_location
from wardhouse.sources.lake import Lake


def write_config(folder, suffix=""):
    config = {
        f"local_raw_{dataset.name}": f"{folder}/{dataset.name}{suffix}"
        for dataset in DATASETS
    }
    (folder / "config.json").write_text(
        json.dumps({**config, "local_output_path": f"{folder}/lake"})
    )
    return str(folder / "config.json")


def test_generate_run_and_report(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(cli.CONFIG_ENV_VAR, write_config(tmp_path))
    lake = Lake(spark, str(tmp_path / "lake"))
    assert cli.main(["generate", str(tmp_path), "--encounters", "200"], spark) == cli.OK
    assert (
        cli.main(
            ["generate", str(tmp_path), "--encounters", "300", "--overwrite"], spark
        )
        == cli.OK
    )
    assert (
        cli.main(["generate", str(tmp_path), "--encounters", "400"], spark)
        == cli.BAD_SETUP
    )
    assert cli.main(["run"], spark) == cli.OK
    assert (
        cli.main(
            ["job", "encounters_per_department", lake.root, "--output", lake.root],
            spark,
        )
        == cli.OK
    )
    assert (
        sum(
            count
            for _, count in collect_sorted_rows(
                lake.read("results", "encounters_per_department")
            )
        )
        == 300
    )


def test_exit_code_distinguishes_data_errors_from_setup_errors(spark, tmp_path):
    write_delivery(tmp_path, patients="1001,Di")
    batch_args = ["--config", write_config(tmp_path, ".csv"), "--day", "2026-01-10"]
    assert (
        cli.main(["run", "--config", str(tmp_path / "absent.json")], spark)
        == cli.BAD_SETUP
    )
    assert cli.main(["run", *batch_args, "--env", "cloud"], spark) == cli.BAD_SETUP
    assert cli.main(["stage", "validate", *batch_args], spark) == cli.BAD_SETUP
    assert cli.main(["stage", "extract", *batch_args], spark) == cli.OK
    assert cli.main(["resume", *batch_args], spark) == cli.BAD_DATA
    write_config(tmp_path, ".absent")
    assert cli.main(["run", *batch_args], spark) == cli.BAD_SETUP
    (tmp_path / "config.json").write_text("{oops")
    assert cli.main(["run", *batch_args], spark) == cli.BAD_SETUP


@pytest.mark.parametrize(
    ("arguments", "hint"),
    [
        (["run"], "--config"),
        (["generate", "anywhere", "--patients", "0"], "at least one row"),
        (["job", "revenue_qube", "anywhere"], "the closest is revenue_cube"),
    ],
)
def test_invalid_arguments_exit_with_hint(monkeypatch, capsys, arguments, hint):
    monkeypatch.delenv(cli.CONFIG_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=str(cli.BAD_SETUP)):
        cli.main(arguments)
    assert hint in capsys.readouterr().err


def test_jobs_are_listed(capsys):
    assert cli.main(["jobs"]) == cli.OK
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_scan_location_reports_row_counts_for_configured_files(
    spark, tmp_path, empty_dir
):
    write_delivery(tmp_path)
    assert collect_sorted_rows(
        scan_location(spark, empty_dir, config=write_config(tmp_path, ".csv"))
    ) == [
        ("encounters", "encounters.csv", 4),
        ("patients", "patients.csv", 3),
        ("treatments", "treatments.csv", 6),
    ]
