from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    list_data_files,
    encounter,
    collect_sorted_rows,
    settings,
    write_tables,
)
from wardhouse.config import Environment, MissingSettingError
from wardhouse.datasets import DATASETS, ENCOUNTERS, PATIENTS, TREATMENTS
from wardhouse.layers import bronze
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.plans.export import export_raw_csv
from wardhouse.sources import csv_files
from wardhouse.sources.deliveries import LandingZone, read_archive
from wardhouse.sources.extracts import split_by_arrival_time, read_extract, read_feed
from wardhouse.sources.lake import Lake
from wardhouse.sources.scratch import Snapshot, new_scratch_path


def test_read_csv_maps_fields_by_position_and_nulls_invalid_values(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "a,b",
        'T1,"E,1",MRI,2025-01-05,1.5,DONE,extra',
        "",
        'T2, E2 ,"",5 Jan,$3',
        "T3",
    ]
    (tmp_path / "t.csv").write_text("\r\n".join(lines), newline="")
    assert collect_sorted_rows(
        csv_files.read_csv(spark, TREATMENTS, str(tmp_path)).drop(csv_files.SOURCE_PATH)
    ) == [
        ("T1", "E,1", "MRI", date(2025, 1, 5), 1.5, "DONE"),
        ("T2", " E2 ", None, None, None, None),
        ("T3", None, None, None, None, None),
    ]
    with pytest.raises(Exception, match="CSV header"):
        csv_files.read_csv(
            spark, TREATMENTS, str(tmp_path), enforceSchema="false"
        ).collect()


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        "\ta",
        "a\\",
        '\\"',
        '"',
        '""',
        ' "a"',
        "#a",
        "a,b",
        "\ufeffé",
        "null",
    ]
    rows = [encounter(text, -(2**63), status=text) for text in texts] + [encounter()]
    df = spark.createDataFrame(rows, ENCOUNTERS.raw_schema)
    csv_files.write_export(df, str(tmp_path / "export"))
    assert_results_equal(
        csv_files.read_export(spark, ENCOUNTERS, str(tmp_path / "export")), df
    )


def test_all_exports_have_headers_and_round_trip(spark, awkward_dir, tmp_path):
    export_raw_csv(spark, awkward_dir, output=str(tmp_path))
    for dataset in DATASETS:
        export_dir = tmp_path / dataset.name
        assert {
            path.read_text().partition("\n")[0] for path in list_data_files(export_dir)
        } == {",".join(dataset.columns)}
        expected_df = read_extract(spark, awkward_dir, dataset).replace("", None)
        assert_results_equal(
            csv_files.read_export(spark, dataset, str(export_dir)), expected_df
        )


def test_chunked_restore_preserves_all_records(spark, awkward_dir, tmp_path):
    lines_df = read_archive(spark, awkward_dir).filter(
        F.col("dataset") == PATIENTS.name
    )
    landing = LandingZone(spark, str(tmp_path)).restore(lines_df, lines_per_piece=5)
    restored_df = bronze.from_landing(
        csv_files.read_csv(spark, PATIENTS, landing.folder(PATIENTS)), PATIENTS
    )
    assert_results_equal(restored_df, bronze.ingest_patients(spark, awkward_dir))
    assert (
        max(len(path.read_text().splitlines()) for path in list_data_files(tmp_path))
        <= 6
    )


def test_ingest_preserves_max_length_file_names_and_logs_record_count(
    spark, tmp_path, caplog
):
    file_names = ["a.csv", "n" * 251 + ".csv", "é" * 255]
    lines = [
        (date(2026, 1, 3), "patients", name, n, f"{n},Ana")
        for name in file_names
        for n in (1, 2)
    ]
    with caplog.at_level("INFO", "wardhouse"):
        ingested_df = bronze.ingest_patients(
            spark, write_tables(tmp_path, csv_lines=lines)
        )
    assert collect_sorted_rows(ingested_df.select("source_file", "patient_id")) == [
        (name, 2) for name in file_names
    ]
    assert "read 3 patients" in caplog.text


def test_plain_file_in_a_landing_folder_keeps_its_name(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    Path(landing.folder(PATIENTS, date(2026, 1, 3)), "a b+c%.csv").write_text(
        "header\n1,Ana\n"
    )
    df = bronze.from_landing(
        csv_files.read_csv(spark, PATIENTS, landing.folder(PATIENTS)), PATIENTS
    )
    assert collect_sorted_rows(df.select("source_file", "batch_id")) == [
        ("a b+c%.csv", "patient_2026-01-03")
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_lake_honours_format_partitioning_and_mode(spark, tmp_path, file_format):
    rows = [
        (1, "x", 'a,"b"\n', datetime(2026, 1, 1, 0, 0, 0, 1, tzinfo=UTC)),
        (2, None, None, None),
    ]
    df = create_literal_df(
        spark, rows, "id int, part string, note string, at timestamp"
    )
    assert_results_equal(
        Lake(spark, str(tmp_path), file_format).write("gold", "t", df, ["part"]), df
    )
    assert all(
        path.name.endswith(file_format)
        for path in list_data_files(tmp_path / "gold/t/part=x")
    )
    assert (
        Lake(spark, str(tmp_path), file_format, "append")
        .write("gold", "t", df, ["part"])
        .count()
        == 4
    )
    with pytest.raises(AnalysisException, match="already exists"):
        Lake(spark, str(tmp_path), file_format, "error").write("gold", "t", df)


def test_snapshot_is_stored_in_checkpoint_dir_until_released(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            snapshot = Snapshot(spark.range(5), top=F.max("id"))
    assert (
        list_data_files(tmp_path)
        and snapshot.metrics == {"top": 4}
        and snapshot.rows.count() == 5
    )
    snapshot.release()
    assert tmp_path.exists() and not list_data_files(tmp_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(stub_session, "anything")


@pytest.mark.parametrize("count", [1, 2, 7])
def test_arrival_batches_contain_each_message_exactly_once(spark, awkward_dir, count):
    feed_df = read_feed(spark, awkward_dir, PATIENTS)
    batches = split_by_arrival_time(feed_df, count)
    assert len(batches) == count
    assert_results_equal(union_all(batches), feed_df)


def test_environment_requires_all_input_and_output_paths():
    config = {
        f"cloud_raw_{dataset.name}": f"s3a://example/{dataset.name}"
        for dataset in DATASETS
    }
    with pytest.raises(MissingSettingError, match="cloud_output_path"):
        Environment.from_config(config, "cloud")
    config["cloud_output_path"] = "s3a://example/lake"
    assert (
        Environment.from_config(config, "CLOUD").inputs["treatments"]
        == "s3a://example/treatments"
    )
    with pytest.raises(KeyError, match="local_raw_patients"):
        Environment.from_config(config, "local")
