"""The batch job split into four tasks that an orchestrator can start, retry and resume individually."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.config import Environment
from wardhouse.datasets import Tables
from wardhouse.layers import bronze, gates, gold, silver
from wardhouse.layers.bronze import Batch
from wardhouse.layers.gates import QualityGateError
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.plans.backfill import restore_deliveries
from wardhouse.plans.receipts import CommitMarker, read_commit_marker, replacing
from wardhouse.sources.lake import BRONZE, GOLD, SILVER

log = logging.getLogger(__name__)

# Staging layer for typed records ahead of the quality gates, so that the CSV files are parsed only once.
EXTRACTED = "extracted"
# Stages in execution order, mapped to their output layers.
STAGES = {"extract": EXTRACTED, "validate": BRONZE, "silver": SILVER, "gold": GOLD}
DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"


class StageNotReadyError(RuntimeError):
    """Raised when a stage starts before its upstream stage has completed for the same batch."""


@dataclass(frozen=True)
class StageResult:
    """A stage's state (done, failed or skipped) and, if done, its output row count."""

    stage: str
    state: str
    row_count: int | None = None


class StagedRun:
    """A resumable, stage-by-stage run of one batch.

    All progress is persisted in the lake, so each stage can run in its own process. Stages are idempotent: each reads
    only the stored upstream layer and overwrites its own.
    """

    def __init__(self, spark: SparkSession, environment: Environment, batch: Batch):
        self.environment = environment
        self.batch = batch
        self.lake = environment.lake(spark)

    def extract(self) -> None:
        """Read the CSV files, cast types and add lineage columns. Invalidates all downstream stages."""
        ingested_tables = bronze.ingest(self.lake.spark, self.environment, self.batch)
        with replacing(self.lake, EXTRACTED, CommitMarker.for_new_load(self.batch)):
            self.lake.write_all(EXTRACTED, ingested_tables)

    def validate(self) -> None:
        """Apply the key, status and cost quality gates to the extracted records, then write them to Bronze."""
        commit_marker = self._require("extract")
        extracted_tables = self._stored(EXTRACTED)
        gates.evaluate_gates(extracted_tables).enforce()
        with replacing(self.lake, BRONZE, commit_marker):
            self.lake.write_all(BRONZE, extracted_tables)

    def silver(self) -> None:
        """Validate the foreign keys in the stored Bronze tables, then write Silver."""
        commit_marker = self._require("validate")
        silver_tables = silver.from_bronze(self._stored(BRONZE))
        with replacing(self.lake, SILVER, commit_marker):
            self.lake.write_all(SILVER, silver_tables)

    def gold(self) -> None:
        """Build and write the dimensions, facts and KPIs from the stored Silver tables."""
        with replacing(self.lake, GOLD, self._require("silver")):
            gold.publish(self.lake, self._stored(SILVER))

    def run_stage(self, stage: str) -> None:
        {
            "extract": self.extract,
            "validate": self.validate,
            "silver": self.silver,
            "gold": self.gold,
        }[stage]()

    def is_done(self, stage: str) -> bool:
        """Return whether the stage's layer is committed and was built from this batch's latest extract."""
        extract_marker = read_commit_marker(self.lake, EXTRACTED)
        if extract_marker is None or extract_marker.batch != self.batch.name:
            return False
        return read_commit_marker(self.lake, STAGES[stage]) == extract_marker

    def resume(self, stop_after: str = "gold") -> None:
        """Run the unfinished stages in order, raising ``QualityGateError`` at the first failed gate."""
        stages = list(STAGES)
        for stage in stages[: stages.index(stop_after) + 1]:
            if self.is_done(stage):
                log.info("stage %s of run %s is already done", stage, self.batch.name)
            else:
                self.run_stage(stage)

    def row_count(self, stage: str) -> int:
        """Count the rows that a completed stage wrote across the three datasets."""
        return union_all(
            df.select() for df in self._stored(STAGES[stage]).values()
        ).count()

    def _stored(self, layer: str) -> Tables:
        if layer == GOLD:
            return {
                name: gold.read_table(self.lake, table)
                for name, table in gold.TABLE_BY_DATASET.items()
            }
        return (
            silver.read_stored(self.lake)
            if layer == SILVER
            else bronze.read_tables(self.lake, layer)
        )

    def _require(self, stage: str) -> CommitMarker:
        if not self.is_done(stage):
            raise StageNotReadyError(
                f"stage {stage} of run {self.batch.name} has not finished"
            )
        return read_commit_marker(self.lake, STAGES[stage])


def try_resume(run: StagedRun, stop_after: str = "gold") -> bool:
    """Resume a run and return whether it passed its quality gates."""
    try:
        run.resume(stop_after)
    except QualityGateError as error:
        log.error("run %s stopped at %s", run.batch.name, error)
        return False
    return True


def get_stage_results(run: StagedRun) -> list[StageResult]:
    """Return the result of each stage for a run that has either completed or failed."""
    results = []
    for stage in STAGES:
        if run.is_done(stage):
            results.append(StageResult(stage, DONE, run.row_count(stage)))
        else:
            results.append(
                StageResult(
                    stage,
                    (
                        FAILED
                        if all(result.state == DONE for result in results)
                        else SKIPPED
                    ),
                )
            )
    return results


@job
def staged_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stop_after: str = "validate",
) -> DataFrame:
    """Run each delivery through the stages, stopping and restarting partway, and report each stage's result.

    A stage is ``done``, ``failed``, or ``skipped`` after a failure. ``stop_after`` sets the restart point and does not
    affect the results.
    """
    environments = restore_deliveries(spark, data_dir, output)

    def process_delivery(day: date) -> list[tuple]:
        initial_run, restarted_run = (
            StagedRun(spark, environments[day], Batch.of_day(day)) for _ in range(2)
        )
        if try_resume(initial_run, stop_after):
            try_resume(restarted_run)
        return [(day, *astuple(result)) for result in get_stage_results(restarted_run)]

    rows = [
        row
        for results in map_concurrently(spark, process_delivery, environments)
        for row in results
    ]
    return create_literal_df(
        spark, rows, "delivery_date date, stage string, state string, row_count bigint"
    )
