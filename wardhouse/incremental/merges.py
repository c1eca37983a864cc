"""Merge the patient and encounter feeds into existing tables without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import run_concurrently
from wardhouse.datasets import ENCOUNTERS, PATIENTS
from wardhouse.functions import utc
from wardhouse.incremental.tables import (
    COMPACTION_THRESHOLD,
    MergeOnReadTable,
    PartitionedTable,
    with_version_fields,
)
from wardhouse.layers.bronze import conform_to_schema
from wardhouse.layers.gates import first_failed_rule
from wardhouse.layers.records import CleanedRecords, with_defaults
from wardhouse.sources.batch_log import BatchLog
from wardhouse.sources.extracts import split_by_arrival_time, read_feed
from wardhouse.sources.lake import CURRENT, QUARANTINE, SILVER, Lake


class PatientMerge:
    """Incremental merge of the patient feed into the Silver patients table."""

    def __init__(self, lake: Lake, compact_at: float = COMPACTION_THRESHOLD):
        self.table = MergeOnReadTable(
            lake,
            SILVER,
            PATIENTS.name,
            with_version_fields(PATIENTS.schema),
            PATIENTS.key,
            compact_at,
        )

    def start_from(self, records: CleanedRecords) -> None:
        """Run the initial load, unless the source patients are read from the target table itself."""
        self.table.recover()
        if not self.table.lake.feeds(SILVER, PATIENTS.name, records.patients()):
            self.table.create(records.patients())

    def apply(self, updates: DataFrame) -> None:
        self.table.upsert(with_defaults(conform_to_schema(updates, PATIENTS), PATIENTS))

    def read(self) -> DataFrame:
        return self.table.read().select(
            *PATIENTS.columns, F.col("changed_at").alias("last_changed_at")
        )


class EncounterMerge:
    """Incremental merge of the encounter feed into a month-partitioned table. Patient references are not validated."""

    def __init__(self, lake: Lake):
        self.month_start = utc.month_of("encounter_timestamp")
        schema = with_version_fields(ENCOUNTERS.schema)
        partition_value = F.coalesce(self.month_start.cast("string"), F.lit("unknown"))
        self.table = PartitionedTable(
            lake,
            CURRENT,
            ENCOUNTERS.name,
            schema,
            ENCOUNTERS.key,
            "month",
            partition_value,
        )
        self.quarantine = BatchLog(lake, QUARANTINE, "encounter_updates")

    def start_from(self, records: CleanedRecords) -> None:
        self.table.create(records.unique(ENCOUNTERS))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Quarantine updates that fail validation and upsert the rest. A row moves partition if its month changes."""
        flagged_df = updates.withColumn("reason", first_failed_rule(ENCOUNTERS))
        run_concurrently(
            updates.sparkSession,
            lambda: self.quarantine.write(
                flagged_df.dropna(subset="reason").distinct(), batch_id
            ),
            lambda: self.table.upsert(
                conform_to_schema(
                    flagged_df.filter(F.col("reason").isNull()), ENCOUNTERS
                )
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *ENCOUNTERS.columns,
            self.month_start.alias("month_start"),
            F.col("changed_at").alias("last_changed_at"),
        )


@job
def merge_patient_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Load Silver patients from the extract, then upsert the feed in batches by arrival time.

    Each batch is immediately visible to this library's jobs. A final compaction exposes the changes to external tools.
    """
    merge = PatientMerge(Lake.at(spark, output))
    merge.start_from(CleanedRecords.open(spark, data_dir))
    for updates in split_by_arrival_time(read_feed(spark, data_dir, PATIENTS), batches):
        merge.apply(updates)
    merge.table.compact()
    return merge.read()


@job
def merge_encounter_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Load encounters by month, then upsert the feed in batches by arrival time, quarantining invalid updates."""
    merge = EncounterMerge(Lake.at(spark, output))
    merge.start_from(CleanedRecords.open(spark, data_dir))
    for batch_id, updates in enumerate(
        split_by_arrival_time(read_feed(spark, data_dir, ENCOUNTERS), batches)
    ):
        merge.apply(updates, batch_id)
    return merge.read()
