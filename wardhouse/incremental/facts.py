"""Incrementally update the treatment fact table from the encounter and treatment feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from wardhouse.catalog import job
from wardhouse.datasets import ENCOUNTERS, TREATMENTS
from wardhouse.incremental.tables import (
    COMPACTION_THRESHOLD,
    MergeOnReadTable,
    with_version_fields,
)
from wardhouse.layers import gold
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.joins import HotKeys, flag_matches
from wardhouse.sources.extracts import VERSION_COLUMNS, split_by_arrival_time, read_feed
from wardhouse.sources.lake import CURRENT, Lake
from wardhouse.sources.scratch import Snapshot

_ENCOUNTER_COLUMNS = (ENCOUNTERS.key, *gold.ENCOUNTER_LOOKUP_COLUMNS)


class TreatmentFact:
    """The treatment fact table and the encounter attributes used to rebuild its changed rows.

    Treatments with no matching encounter are stored, but excluded from ``read`` until the encounter arrives in a
    later batch.
    """

    def __init__(self, lake: Lake, compact_at: float = COMPACTION_THRESHOLD):
        types = {**ENCOUNTERS.types, **TREATMENTS.types, "has_encounter": BooleanType()}

        def make_table(name: str, columns: Sequence[str]) -> MergeOnReadTable:
            schema = with_version_fields(
                StructType([StructField(column, types[column]) for column in columns])
            )
            return MergeOnReadTable(lake, CURRENT, name, schema, columns[0], compact_at)

        self.encounters = make_table("encounter_attributes", _ENCOUNTER_COLUMNS)
        self.treatments = make_table(
            "fact_treatments", [*gold.FACT_TREATMENT_COLUMNS, "has_encounter"]
        )

    def start_from(self, records: CleanedRecords) -> None:
        self.encounters.create(records.unique(ENCOUNTERS, *_ENCOUNTER_COLUMNS))
        treatments = records.unique(TREATMENTS)
        source_df = records.source(TREATMENTS)
        self.treatments.create(
            _with_encounter(treatments, self.encounters.read(), source_df)
        )

    def apply(self, encounter_updates: DataFrame, treatment_updates: DataFrame) -> None:
        """Upsert the encounters, then rebuild the treatments affected by either batch of updates.

        Affected rows are determined from the input batches, not from what the encounter upsert changed, so replaying
        a batch after a failure still updates the fact table.
        """
        self.encounters.upsert(encounter_updates)
        columns = [*TREATMENTS.columns, *VERSION_COLUMNS]
        to_refresh_df = self.treatments.read_for(encounter_updates, ENCOUNTERS.key)
        affected = Snapshot(
            treatment_updates.select(columns).union(to_refresh_df.select(columns))
        )
        encounters = self.encounters.read_for(affected.rows, ENCOUNTERS.key)
        self.treatments.upsert(
            _with_encounter(affected.rows, encounters, affected.rows)
        )
        affected.release()

    def read(self) -> DataFrame:
        return gold.build_treatment_fact(self.treatments.read().filter("has_encounter"))

    def held(self) -> DataFrame:
        """Return the treatments that have no matching encounter yet."""
        return (
            self.treatments.read()
            .filter(~F.col("has_encounter"))
            .select(TREATMENTS.columns)
        )


def _with_encounter(
    treatments: DataFrame, encounters: DataFrame, stored_treatments: DataFrame
) -> DataFrame:
    lookup_df = encounters.select(*_ENCOUNTER_COLUMNS)
    hot_keys = HotKeys.of(stored_treatments, ENCOUNTERS.key, TREATMENTS.key)
    return flag_matches(
        treatments, lookup_df, ENCOUNTERS.key, "has_encounter", hot=hot_keys
    )


@job
def incremental_fact_treatments(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the treatment fact table from the extracts, then apply both feeds in batches by arrival time."""
    fact = TreatmentFact(Lake.at(spark, output))
    fact.start_from(CleanedRecords.open(spark, data_dir))
    feeds = [
        split_by_arrival_time(read_feed(spark, data_dir, dataset), batches)
        for dataset in (ENCOUNTERS, TREATMENTS)
    ]
    for encounter_updates, treatment_updates in zip(*feeds):
        fact.apply(encounter_updates, treatment_updates)
    return fact.read()
