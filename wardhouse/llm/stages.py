"""Checkpoint every stage of a corpus pipeline so that an interrupted run can resume.

Each stage attempt writes to a new directory. The stage's commit marker, ``<output>/<stage>.json``, records the input
and result paths only after that write succeeds. Partial results are therefore never read, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources import files
from wardhouse.sources.extracts import table_path

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_pending_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named stages on the ``documents`` table in ``data_dir`` and return the last stage's persisted result.

    A stage is skipped if its commit marker shows that it completed on the same input. Rerunning a stage also reruns all
    downstream stages. Inputs are identified by path, so use a new ``output_dir`` after changing the tables or a stage's
    code.
    """
    input_path = table_path(data_dir, "documents")
    for name, stage in stages:
        marker_path = files.join(output_dir, f"{name}.json")
        marker = _read_commit_marker(spark, marker_path)
        if marker.get("source") != input_path:
            attempt_dir = files.join(output_dir, name, uuid4().hex)
            stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(
                attempt_dir
            )
            marker = {
                "source": input_path,
                "result": attempt_dir,
                "rows": spark.read.parquet(attempt_dir).count(),
            }
            files.write_text(spark, marker_path, json.dumps(marker))
        input_path = marker["result"]
        log.info("%s left %d rows in %s", name, marker["rows"], input_path)
    return spark.read.parquet(input_path)


def _read_commit_marker(spark: SparkSession, path: str) -> dict:
    """Return the commit marker, or an empty dict if it is missing or was only partially written."""
    try:
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except json.JSONDecodeError:
        return {}
