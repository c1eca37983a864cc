"""A pipeline for dirty data that quarantines invalid rows and processes the rest instead of failing a quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import DATASETS, Dataset, Tables
from wardhouse.functions.clinical import sum_finite_costs
from wardhouse.layers import gates, gold, silver
from wardhouse.layers.bronze import Batch, conform_to_schema
from wardhouse.operators.dedup import flag_duplicates
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import HotKeys, flag_matches, find_unmatched_keys
from wardhouse.plans.receipts import CommitMarker, replacing
from wardhouse.sources.extracts import read_extracts
from wardhouse.sources.lake import GOLD, QUARANTINE, SILVER, Lake
from wardhouse.sources.scratch import Snapshot

KEPT = "kept"


def with_rejection_reason(
    raw_df: DataFrame, dataset: Dataset, parent_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column with the first rejection reason that applies to each raw row, or null if it is valid.

    Row-level rules run first, so an invalid duplicate never displaces a valid record. Deduplication keeps the first
    remaining row per key in ascending order, and that row is an orphan unless its parent key exists in ``parent_df``.
    """
    raw_aliases = {column: f"_raw_{column}" for column in dataset.unparsed}
    df = conform_to_schema(
        raw_df.withColumns(
            {alias: F.col(column) for column, alias in raw_aliases.items()}
        ),
        dataset,
    )
    df = df.withColumn("_broken", gates.first_failed_rule(dataset))
    order = [
        F.asc_nulls_last(column)
        for column in [*dataset.columns[1:], *raw_aliases.values()]
    ]
    df = flag_duplicates(df, [dataset.key, "_broken"], order, "_surplus")
    reasons = [F.col("_broken"), F.when(F.col("_surplus"), gates.DUPLICATE_KEY)]
    if dataset.parent:
        parent_key = dataset.parent.key
        hot_keys = HotKeys.of(raw_df, parent_key, dataset.key)
        unmatched_keys = find_unmatched_keys(
            conform_to_schema(raw_df, dataset), parent_df, parent_key
        )
        df = flag_matches(
            df, unmatched_keys, parent_key, "_unknown_parent", hot=hot_keys
        )
        reasons.append(
            F.when(F.col("_unknown_parent") | F.col(parent_key).isNull(), gates.ORPHAN)
        )
    original_cols = [
        F.col(raw_aliases.get(column, column)).alias(column)
        for column in raw_df.columns
    ]
    return df.select(*original_cols, F.coalesce(*reasons).alias("reason"))


def run(lake: Lake, raw_tables: Tables, batch: Batch | None = None) -> DataFrame:
    """Write Silver, Gold and a quarantine table per dataset, and return a reconciliation of the rows by outcome."""
    snapshots, valid, rejected = [], {}, {}
    for dataset in DATASETS:
        parent_df = valid[dataset.parent.name] if dataset.parent else None
        snapshots.append(
            Snapshot(
                with_rejection_reason(raw_tables[dataset.name], dataset, parent_df)
            )
        )
        df = snapshots[-1].rows
        is_valid = F.col("reason").isNull()
        valid[dataset.name] = silver.shape(
            conform_to_schema(df.filter(is_valid).drop("reason"), dataset), dataset
        )
        rejected[dataset.name] = df.filter(~is_valid)

    layers = {SILVER: valid, QUARANTINE: rejected}
    commit_marker = CommitMarker.for_new_load(batch or Batch())
    with replacing(lake, SILVER, commit_marker):
        valid, rejected = map_concurrently(
            lake.spark, lambda layer: lake.write_all(layer, layers[layer]), layers
        )
    for snapshot in snapshots:
        snapshot.release()
    with replacing(lake, GOLD, commit_marker):
        gold.publish(lake, valid)
    return reconcile(valid, rejected)


def reconcile(valid: Tables, rejected: Tables) -> DataFrame:
    """Return the row count and total cost per table and outcome. Each table's counts sum to its raw row count."""
    combined_df = union_all(
        tables[dataset.name].select(
            F.lit(dataset.name).alias("table_name"),
            outcome.alias("outcome"),
            (F.col(dataset.price) if dataset.price else F.lit(None)).alias("cost"),
        )
        for dataset in DATASETS
        for tables, outcome in [(valid, F.lit(KEPT)), (rejected, F.col("reason"))]
    )
    return combined_df.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count"), sum_finite_costs().alias("total_cost")
    )


@job
def quarantine_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build Silver and Gold from dirty extracts, quarantine invalid rows with a reason, and reconcile the row counts.

    A row's outcome is the first match among ``null_key``, ``invalid_status``, ``nonpositive_cost``,
    ``duplicate_key``, ``orphan`` and ``kept``. The cost per outcome shows the financial impact of the rejected rows.
    """
    return run(Lake.at(spark, output), read_extracts(spark, data_dir))
