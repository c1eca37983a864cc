"""The full batch pipeline in a single run: CSV ingestion, quality gates, Bronze, Silver, Gold and KPIs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.config import Environment
from wardhouse.datasets import Tables
from wardhouse.layers import bronze, gates, gold, silver
from wardhouse.layers.bronze import Batch
from wardhouse.layers.gates import QualityGateError
from wardhouse.operators.frames import create_literal_df, count_table_rows, union_all
from wardhouse.plans.backfill import restore_deliveries
from wardhouse.plans.receipts import CommitMarker, read_commit_marker, replacing
from wardhouse.sources.lake import BRONZE, GOLD, SILVER, Lake

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "delivery_date date, failed_gate string, last_layer string, records_read bigint"
)
_GOLD_METRICS_SCHEMA = (
    "delivery_date date, dim_patient_rows bigint, fact_encounter_rows bigint, fact_treatment_rows bigint, "
    "total_cost double, revenue_lost double"
)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a pipeline run.

    Attributes:
        records: Number of records read per dataset.
        layers: The tables written by the run, keyed by layer in write order.
        failure: The quality gate error that stopped the run, if any.
    """

    records: Mapping[str, int]
    layers: Mapping[str, Tables]
    failure: QualityGateError | None = None

    @property
    def last_layer(self) -> str:
        return next(reversed(self.layers), "none")


def try_run(spark: SparkSession, environment: Environment, batch: Batch) -> RunOutcome:
    """Run the pipeline, stopping at the first quality gate failure and returning it in the outcome instead of raising.

    All of a layer's gates run before its first write, so bad data leaves that layer and downstream layers unchanged.
    Each layer is built from the previous layer's stored tables, so the CSV files are read only twice: once for the
    few columns that the gates need and once for Bronze.
    """
    lake = environment.lake(spark)
    commit_marker = CommitMarker.for_new_load(batch)
    ingested = bronze.ingest(spark, environment, batch)
    gate_results = gates.evaluate_gates(ingested)
    layers = {}
    try:
        gate_results.enforce()
        with replacing(lake, BRONZE, commit_marker):
            layers[BRONZE] = lake.write_all(BRONZE, ingested)
        silver_tables = silver.from_bronze(layers[BRONZE])
    except QualityGateError as error:
        log.error("run %s stopped at %s", batch.name, error)
        return RunOutcome(gate_results.records, layers, error)
    with replacing(lake, SILVER, commit_marker):
        layers[SILVER] = lake.write_all(SILVER, silver_tables)
    with replacing(lake, GOLD, commit_marker):
        layers[GOLD] = gold.publish(lake, layers[SILVER])
    return RunOutcome(gate_results.records, layers)


def run(
    spark: SparkSession, environment: Environment, batch: Batch | None = None
) -> RunOutcome:
    """Run the full pipeline, raising ``QualityGateError`` at the first failed gate."""
    outcome = try_run(spark, environment, batch or Batch())
    if outcome.failure:
        raise outcome.failure
    return outcome


@job
def full_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the full pipeline for each delivery in a separate lake, and return each run's outcome and Gold metrics.

    ``failed_gate`` is null for a successful run, and ``last_layer`` is ``none``, ``bronze`` or ``gold``. The Gold
    metrics are null unless the run wrote that layer.
    """
    environments = restore_deliveries(spark, data_dir, output)
    outcomes = map_concurrently(
        spark,
        lambda day: try_run(spark, environments[day], Batch.of_day(day)),
        environments,
    )
    summaries = []
    gold_metrics = [create_literal_df(spark, [], _GOLD_METRICS_SCHEMA)]
    for day, outcome in zip(environments, outcomes):
        failed_gate = str(outcome.failure.gate) if outcome.failure else None
        summaries.append(
            (day, failed_gate, outcome.last_layer, sum(outcome.records.values()))
        )
        if GOLD in outcome.layers:
            gold_metrics.append(
                _compute_gold_metrics(outcome.layers[GOLD]).withColumn(
                    "delivery_date", F.lit(day)
                )
            )
    return create_literal_df(spark, summaries, _OUTCOME_SCHEMA).join(
        union_all(gold_metrics), "delivery_date", "left"
    )


def _compute_gold_metrics(gold_tables: Tables) -> DataFrame:
    """Return a single row with the row counts of the main Gold tables and the totals of the two cost KPIs."""
    combined_df = union_all(
        [
            *[
                gold_tables[table].select(F.lit(table).alias("table_name"))
                for table in gold.TABLE_BY_DATASET.values()
            ],
            gold_tables["kpi_treatment_costs"].select("total_cost"),
            gold_tables["kpi_revenue_loss"].select("revenue_lost"),
        ]
    )
    return combined_df.agg(
        F.count_if(F.col("table_name") == "dim_patient").alias("dim_patient_rows"),
        F.count_if(F.col("table_name") == "fact_encounters").alias(
            "fact_encounter_rows"
        ),
        F.count_if(F.col("table_name") == "fact_treatments").alias(
            "fact_treatment_rows"
        ),
        F.sum("total_cost").alias("total_cost"),
        F.sum("revenue_lost").alias("revenue_lost"),
    )


@job
def successive_runs_overwrite(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the deliveries in order into one lake, and return each stored table's delivery date and row count.

    This is the final state that consumers would see. A delivery with orphan records updates Bronze but leaves Silver
    and Gold stale, and one that fails an earlier gate writes nothing.
    """
    lake = Lake.at(spark, output)
    layers = {}
    for day, environment in restore_deliveries(
        spark, data_dir, lake.root, lake_per_day=False
    ).items():
        layers.update(try_run(spark, environment, Batch.of_day(day)).layers)
    summaries = [
        create_literal_df(
            spark,
            [],
            "layer string, dataset string, delivery_date date, row_count bigint",
        )
    ]
    for layer, tables in layers.items():
        counts = count_table_rows(
            gold.get_tables_by_dataset(tables) if layer == GOLD else tables, "dataset"
        )
        delivery_date = date.fromisoformat(read_commit_marker(lake, layer).day)
        summaries.append(
            counts.withColumns(
                {"layer": F.lit(layer), "delivery_date": F.lit(delivery_date)}
            )
        )
    return union_all(summaries)
