import json

import pytest

from tests.llm.support import documents
from tests.support import collect_sorted_rows
from wardhouse.llm.stages import run_pending_stages


class FakeFilterStages:
    """Two filter stages that record their calls. The second fails in its Spark tasks while ``is_broken`` is set."""

    def __init__(self, spark, folder, ids):
        self.spark = spark
        self.folder = folder
        self.calls = []
        self.is_broken = False
        documents(spark, [(n, "text") for n in ids]).write.parquet(
            str(folder / "documents.parquet")
        )

    def even(self, spark, docs, data_dir):
        self.calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def small(self, spark, docs, data_dir):
        self.calls.append("small")
        return docs.filter(
            "doc_id < 5 OR raise_error('stopped') IS NULL"
            if self.is_broken
            else "doc_id < 5"
        )

    def run(self, output_dir):
        stages = [("even", self.even), ("small", self.small)]
        return collect_sorted_rows(
            run_pending_stages(
                self.spark, stages, str(self.folder), str(output_dir)
            ).select("doc_id")
        )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    stages = FakeFilterStages(spark, tmp_path, range(10))
    output_dir = tmp_path / "out"
    stages.is_broken = True
    with pytest.raises(Exception, match="stopped"):
        stages.run(output_dir)
    stages.is_broken = False
    assert stages.run(output_dir) == stages.run(output_dir) == [(0,), (2,), (4,)]
    assert stages.calls == ["even", "small", "small"]
    assert json.loads((output_dir / "even.json").read_text())["rows"] == 5


def test_different_input_reruns_all_stages(spark, tmp_path):
    assert FakeFilterStages(spark, tmp_path / "first", [2]).run(tmp_path / "out") == [
        (2,)
    ]
    stages = FakeFilterStages(spark, tmp_path / "second", [])
    assert stages.run(tmp_path / "out") == [] and stages.calls == ["even", "small"]


def test_truncated_stage_manifest_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "even.json").write_text('{"source": ')
    assert FakeFilterStages(spark, tmp_path, [2, 3]).run(tmp_path) == [(2,)]
