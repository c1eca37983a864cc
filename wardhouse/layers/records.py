"""Cleaned view of the three datasets, used as the input to every table and report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.datasets import ENCOUNTERS, PATIENTS, TREATMENTS, Dataset, Tables
from wardhouse.incremental.tables import MergeOnReadTable
from wardhouse.layers.bronze import conform_to_schema
from wardhouse.operators.dedup import min_row_per_key
from wardhouse.operators.joins import (
    Columns,
    HotKeys,
    flag_matches,
    lookup_join,
    find_unmatched_keys,
)
from wardhouse.sources import files
from wardhouse.sources.extracts import read_extract, table_path
from wardhouse.sources.lake import SILVER, Lake


def with_defaults(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Fill nulls with the dataset's default values, skipping columns that are not in ``df``."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in dataset.defaults.items()
            if name in df.columns
        }
    )


@dataclass(frozen=True)
class CleanedRecords:
    """Patients, encounters and treatments deduplicated by id, with dates parsed, defaults filled and orphans dropped.

    Each method takes the columns to select, all by default. Passing them enables column pruning on raw input:
    deduplication keeps the lexicographically smallest row per id, so columns after the last requested one cannot
    affect the result and are neither read nor shuffled. Spark's optimiser cannot infer this.

    Attributes:
        source: Returns the source DataFrame for a dataset.
        is_clean: Whether the source is already clean, as in Silver, in which case all cleaning is skipped.
        unknown_patients: Patient ids referenced by encounters but missing from patients, if precomputed.
    """

    source: Callable[[Dataset], DataFrame]
    is_clean: bool = False
    unknown_patients: DataFrame | None = None

    @classmethod
    def of(cls, tables: Tables, *, is_clean: bool = False) -> CleanedRecords:
        return cls(lambda dataset: tables[dataset.name], is_clean)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> CleanedRecords:
        """Open the raw extracts in ``data_dir``, or the Silver layer if it is instead the root of a Parquet lake.

        Silver reads include all merged updates, and raise ``IncompleteWriteError`` if a write was interrupted.
        """
        has_silver = files.exists(spark, files.join(data_dir, SILVER))
        if not has_silver or files.exists(spark, table_path(data_dir, PATIENTS.name)):
            return cls(cache(lambda dataset: read_extract(spark, data_dir, dataset)))

        def read_silver_table(dataset: Dataset) -> DataFrame:
            return MergeOnReadTable(
                Lake(spark, data_dir), SILVER, dataset.name, dataset.schema, dataset.key
            ).read()

        return cls(cache(read_silver_table), is_clean=True)

    def with_unknown_patients(self) -> CleanedRecords:
        """Return the records with unknown patient ids precomputed, to avoid shuffling wide encounters by patient."""
        if self.is_clean:
            return self
        encounters, patients = (
            conform_to_schema(self.source(dataset), dataset)
            for dataset in (ENCOUNTERS, PATIENTS)
        )
        return replace(
            self,
            unknown_patients=find_unmatched_keys(encounters, patients, PATIENTS.key),
        )

    def patients(self, *columns: str) -> DataFrame:
        return self.unique(PATIENTS, *columns)

    def encounters(self, *columns: str, patient: Sequence[str] = ()) -> DataFrame:
        """Return encounters of known patients, with the ``patient`` columns appended."""
        columns = columns or ENCOUNTERS.columns
        df = self.of_known_patients(
            self.unique(ENCOUNTERS, *columns, "encounter_id", "patient_id"), *patient
        )
        return df.select(*columns, *patient)

    def treatments(
        self, *columns: str, encounter: Sequence[str] = (), patient: Sequence[str] = ()
    ) -> DataFrame:
        """Return treatments of valid encounters, with the ``encounter`` and ``patient`` columns appended.

        The encounter's ``status`` is renamed to ``encounter_status``.
        """
        columns = columns or TREATMENTS.columns
        df = self.unique(TREATMENTS, *columns, "treatment_id", "encounter_id")
        if self.is_clean and not (encounter or patient):
            return df.select(*columns)
        encounters = self.encounters("encounter_id", *encounter, patient=patient)
        encounters = encounters.withColumnRenamed("status", "encounter_status")
        return self.of_encounters(df, encounters).select(
            *columns, *encounters.columns[1:]
        )

    def of_encounters(self, treatments: DataFrame, encounters: DataFrame) -> DataFrame:
        """Join treatments to the given encounters, dropping unmatched treatments."""
        return lookup_join(
            treatments, encounters, "encounter_id", hot=self.busy_parents(TREATMENTS)
        )

    def unique(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return one row per non-null id, including orphans."""
        df = self.source(dataset)
        columns = columns or dataset.columns
        if not self.is_clean:
            sort_cols = dataset.columns[: max(map(dataset.columns.index, columns)) + 1]
            df = with_defaults(
                min_row_per_key(
                    conform_to_schema(df.select(sort_cols), dataset), dataset.key
                ),
                dataset,
            )
        return df.select(*dict.fromkeys(columns))

    def busy_parents(self, dataset: Dataset) -> HotKeys:
        """Return the hot foreign keys: parents that account for a large share of a dataset's records."""
        return HotKeys.of(self.source(dataset), dataset.parent.key, dataset.key)

    def of_known_patients(
        self, df: DataFrame, *patient: str, spread_by: Columns = "encounter_id"
    ) -> DataFrame:
        """Filter encounter-derived rows to those with a known ``patient_id``, and add the ``patient`` columns.

        ``spread_by`` distinguishes rows of the same patient and is used to salt hot keys.
        """
        if self.is_clean and not patient:
            return df
        hot_keys = replace(self.busy_parents(ENCOUNTERS), spread_by=spread_by)
        if self.unknown_patients is not None and not patient:
            return lookup_join(
                df.dropna(subset="patient_id"),
                self.unknown_patients,
                "patient_id",
                "anti",
                hot=hot_keys,
            )
        patients = self.patients("patient_id", *patient)
        join_type = "inner" if patient else "semi"
        return lookup_join(df, patients, "patient_id", join_type, hot=hot_keys)

    def with_treatment_totals(self, *columns: str, **totals: Column) -> DataFrame:
        """Return deduplicated encounters, including orphans, with treatment aggregates (null if no treatments).

        Treatments are pre-aggregated per encounter, so the join is one-to-one and reuses the shuffle that
        deduplicates the encounters.
        """
        aggregates = [total.alias(name) for name, total in totals.items()]
        treatment_totals = (
            self.unique(TREATMENTS).groupBy("encounter_id").agg(*aggregates)
        )
        encounters = self.unique(ENCOUNTERS, "encounter_id", *columns)
        return encounters.join(treatment_totals, "encounter_id", "left").select(
            *columns, *totals
        )

    def orphans(self, dataset: Dataset) -> DataFrame:
        """Return the records dropped because their foreign key is null or matches no valid parent."""
        parent_keys = self._parent_keys(dataset)
        hot_keys = self.busy_parents(dataset)
        return lookup_join(
            self.unique(dataset), parent_keys, dataset.parent.key, "anti", hot=hot_keys
        )

    def flag_parents(self, dataset: Dataset, flag_col: str) -> DataFrame:
        """Return all deduplicated records, with ``flag_col`` true for those with a valid parent."""
        parent_keys = self._parent_keys(dataset)
        hot_keys = self.busy_parents(dataset)
        return flag_matches(
            self.unique(dataset),
            parent_keys,
            dataset.parent.key,
            flag_col,
            hot=hot_keys,
        )

    def _parent_keys(self, dataset: Dataset) -> DataFrame:
        return (
            self.encounters("encounter_id")
            if dataset is TREATMENTS
            else self.patients("patient_id")
        )
