"""Purge patients whose retention period has expired, and all their records, from the stored layers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently, run_concurrently
from wardhouse.datasets import (
    DATASETS,
    ENCOUNTERS,
    PATIENTS,
    TREATMENTS,
    Dataset,
    Tables,
)
from wardhouse.functions import utc
from wardhouse.incremental.merges import PatientMerge
from wardhouse.layers import bronze, gold, silver
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.frames import create_literal_df, count_table_rows, union_all
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources import files
from wardhouse.sources.extracts import read_extract
from wardhouse.sources.lake import BRONZE, GOLD, MONTH_COLUMN, SILVER, Lake

RETENTION = "retention"
# Maps each layer and dataset to its record-level table.
_TABLES = {
    layer: {
        dataset: gold.TABLE_BY_DATASET[dataset.name] if layer == GOLD else dataset.name
        for dataset in DATASETS
    }
    for layer in (BRONZE, SILVER, GOLD)
}
_STATE, _UNDER_WAY = "_state", "under way"


def find_expired_patients(tables: Tables, cutoff: date) -> DataFrame:
    """Return the ids of patients whose latest registration, encounter or procedure is before the cutoff.

    Patients without any dates never expire.
    """
    patients, encounters, treatments = (tables[dataset.name] for dataset in DATASETS)
    latest_procedures = treatments.groupBy(ENCOUNTERS.key).agg(
        F.max("procedure_date").alias("treated_on")
    )
    encounter_dates = encounters.select(
        ENCOUNTERS.key,
        PATIENTS.key,
        utc.date_of("encounter_timestamp").alias("seen_on"),
    )
    hot_keys = HotKeys.of(encounters, ENCOUNTERS.key, PATIENTS.key)
    encounter_dates = lookup_join(
        encounter_dates, latest_procedures, ENCOUNTERS.key, "left", hot=hot_keys
    )
    activity_dates = encounter_dates.select(
        PATIENTS.key, F.greatest("seen_on", "treated_on").alias("day")
    )
    activity_dates = activity_dates.union(
        patients.select(PATIENTS.key, "registration_date")
    ).dropna()
    return (
        activity_dates.groupBy(PATIENTS.key)
        .agg(F.max("day").alias("day"))
        .filter(F.col("day") < cutoff)
        .drop("day")
    )


@dataclass(frozen=True)
class RetentionPurge:
    """Purge expired patients from Bronze, Silver and Gold in a Parquet lake, excluding quarantines, feeds and exports.

    The ids to delete are computed once and persisted up front, since a partially purged Bronze would give a different
    result. Every later step is idempotent, so an interrupted purge is resumed by running it again.
    """

    lake: Lake

    def is_under_way(self) -> bool:
        state_path = self.lake.path(RETENTION, _STATE)
        return (
            self.lake.has(RETENTION, _STATE)
            and files.read_text(self.lake.spark, state_path) == _UNDER_WAY
        )

    def run(self, cutoff: date) -> DataFrame:
        """Run the purge and return each table's row counts before and after.

        An interrupted purge is resumed with its original cutoff.
        """
        lake = self.lake
        if not self.is_under_way():
            self._decide(cutoff)
            files.write_text(lake.spark, lake.path(RETENTION, _STATE), _UNDER_WAY)
        expired_ids = {
            dataset.name: lake.read(RETENTION, dataset.name)
            for dataset in (PATIENTS, ENCOUNTERS)
        }
        targets = [(layer, dataset) for layer in _TABLES for dataset in DATASETS]
        map_concurrently(
            lake.spark, lambda target: self._erase(*target, expired_ids), targets
        )
        gold.refresh_derived_tables(
            lake,
            *[
                lake.read(GOLD, _TABLES[GOLD][dataset])
                for dataset in (ENCOUNTERS, TREATMENTS)
            ],
        )
        files.write_text(lake.spark, lake.path(RETENTION, _STATE), "done")
        # Truncate the tables of purged ids, which are personal data too.
        lake.write_all(
            RETENTION,
            {
                name: create_literal_df(lake.spark, [], ids.schema)
                for name, ids in expired_ids.items()
            },
        )

        counts = lake.read(RETENTION, "rows_before").join(
            self._counts("rows_after"), ["layer", "dataset"]
        )
        rows_erased = (F.col("rows_before") - F.col("rows_after")).alias("rows_erased")
        return counts.select(
            "layer", "dataset", "rows_before", rows_erased, "rows_after"
        )

    def _decide(self, cutoff: date) -> None:
        PatientMerge(self.lake).table.compact()
        bronze_tables = {
            dataset.name: self.lake.read(BRONZE, dataset.name) for dataset in DATASETS
        }
        patient_ids = self.lake.write(
            RETENTION, PATIENTS.name, find_expired_patients(bronze_tables, cutoff)
        )
        encounters = bronze_tables[ENCOUNTERS.name]
        hot_keys = HotKeys.of(encounters, PATIENTS.key, ENCOUNTERS.key)
        encounter_ids = (
            lookup_join(encounters, patient_ids, PATIENTS.key, "semi", hot=hot_keys)
            .select(ENCOUNTERS.key)
            .distinct()
        )
        self.lake.write_all(
            RETENTION,
            {
                ENCOUNTERS.name: encounter_ids,
                "rows_before": self._counts("rows_before"),
            },
        )

    def _erase(self, layer: str, dataset: Dataset, expired_ids: Tables) -> None:
        lake, table = self.lake, _TABLES[layer][dataset]
        lake.recover(layer, table)
        retained_df = existing_df = lake.read(layer, table)
        for ids in expired_ids.values():
            if (key := ids.columns[0]) in existing_df.columns:
                retained_df = lookup_join(
                    retained_df,
                    ids,
                    key,
                    "anti",
                    hot=HotKeys.of(existing_df, key, dataset.key),
                )
        partition_column = "ingestion_date" if layer == BRONZE else MONTH_COLUMN
        partition_values = files.list_partition_values(
            lake.spark, lake.path(layer, table), partition_column
        )
        lake.rewrite(
            layer,
            table,
            retained_df,
            partition_column if partition_values else None,
            partition_values,
        )

    def _counts(self, count_column: str) -> DataFrame:
        def count_layer_rows(layer: str) -> DataFrame:
            tables = {
                dataset.name: self.lake.read(layer, table)
                for dataset, table in _TABLES[layer].items()
            }
            return count_table_rows(tables, "dataset").withColumn("layer", F.lit(layer))

        return union_all(map(count_layer_rows, _TABLES)).withColumnRenamed(
            "row_count", count_column
        )


@job
def retention_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = date(2025, 4, 1),
) -> DataFrame:
    """Write the three layers, purge patients last active before ``cutoff``, and report row counts per table.

    Each layer drops all rows for those patients and for any encounter id linked to them in Bronze. The other dimensions
    and the KPIs are then refreshed from the purged facts. An interrupted purge of ``output`` is resumed.
    """
    lake = Lake.at(spark, output)
    if not RetentionPurge(lake).is_under_way():
        typed_tables = {
            dataset.name: bronze.conform_to_schema(
                read_extract(spark, data_dir, dataset), dataset
            )
            for dataset in DATASETS
        }
        records = CleanedRecords.of(typed_tables).with_unknown_patients()
        run_concurrently(
            spark,
            lambda: lake.write_all(BRONZE, typed_tables),
            lambda: gold.publish(
                lake, lake.write_all(SILVER, silver.from_records(records))
            ),
        )
    return RetentionPurge(lake).run(cutoff)
