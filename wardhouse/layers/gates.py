"""Quality gates: key, status and cost checks that data must pass before anything is written."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import DATASETS, Dataset, Tables
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.extracts import read_extracts

log = logging.getLogger(__name__)

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
INVALID_STATUS = "invalid_status"
NONPOSITIVE_COST = "nonpositive_cost"
ORPHAN = "orphan"


@dataclass(frozen=True)
class QualityGate:
    """One rule on one dataset, written like ``patients.null_key``."""

    dataset: Dataset
    rule: str

    def __str__(self) -> str:
        return f"{self.dataset.name}.{self.rule}"


class QualityGateError(ValueError):
    """Raised when data fails a gate. ``sample`` holds a few violating rows if the gate collects them."""

    def __init__(self, gate: QualityGate, detail: str, sample: Sequence[Row] = ()):
        super().__init__(f"{gate}: {detail}")
        self.gate = gate
        self.sample = sample


def row_violation_conditions(dataset: Dataset) -> dict[str, Column]:
    """Return the violation condition for each row-level rule. Null statuses and null or NaN costs pass."""
    conditions = {NULL_KEY: F.col(dataset.key).isNull()}
    if dataset.statuses:
        conditions[INVALID_STATUS] = ~F.col("status").isin(*dataset.statuses)
    if dataset.price:
        conditions[NONPOSITIVE_COST] = F.col(dataset.price) <= 0
    return conditions


def first_failed_rule(dataset: Dataset) -> Column:
    """Return a column naming the first row-level rule that each row violates, or null for a valid row."""
    return F.coalesce(
        *[
            F.when(condition, rule)
            for rule, condition in row_violation_conditions(dataset).items()
        ]
    )


def get_ordered_gates() -> list[QualityGate]:
    """Return all gates, ordered by dataset and then by rule: null key, duplicate key, any status and cost rules."""
    return [
        QualityGate(dataset, rule)
        for dataset in DATASETS
        for rule in dict.fromkeys(
            [NULL_KEY, DUPLICATE_KEY, *row_violation_conditions(dataset)]
        )
    ]


def get_violating_rows(df: DataFrame, gate: QualityGate) -> DataFrame:
    """Return the rows that violate a gate. For uniqueness, this includes every row of each duplicated key."""
    if gate.rule != DUPLICATE_KEY:
        return df.filter(row_violation_conditions(gate.dataset)[gate.rule])
    key = gate.dataset.key
    key_counts = df.groupBy(key).count()
    hot_keys = HotKeys.from_counts(key_counts, key, "count", df.columns)
    return lookup_join(
        df, key_counts.filter(F.col("count") > 1), key, "semi", hot=hot_keys
    )


@dataclass(frozen=True)
class ValidationResult:
    """Record counts per dataset and violation counts per gate, in gate order."""

    records: Mapping[str, int]
    violations: Mapping[QualityGate, int]

    def enforce(self) -> None:
        """Raise ``QualityGateError`` for the first gate with violations."""
        for gate, count in self.violations.items():
            if count:
                raise QualityGateError(gate, f"{count} violations")


def evaluate_gates(tables: Tables) -> ValidationResult:
    """Count records and violations for all three datasets in a single action that scans each table once."""
    totals = _aggregate_totals(tables).first()
    record_counts = {dataset.name: totals[dataset.name] for dataset in DATASETS}
    for name, count in record_counts.items():
        log.info("read %d %s", count, name)
    return ValidationResult(
        record_counts,
        {gate: totals[_gate_column_name(gate)] for gate in get_ordered_gates()},
    )


def build_gate_report(tables: Tables) -> DataFrame:
    """Return one row per gate with its violation count, flagging the first gate that would fail a run."""
    numbered_gates = list(enumerate(get_ordered_gates(), start=1))
    first_failed = F.coalesce(
        *[
            F.when(F.col(_gate_column_name(gate)) > 0, order)
            for order, gate in numbered_gates
        ]
    )
    gate_structs = [
        F.struct(
            F.lit(order).alias("gate_order"),
            F.lit(gate.dataset.name).alias("table_name"),
            F.lit(gate.rule).alias("gate"),
            F.col(_gate_column_name(gate)).alias("violations"),
            first_failed.eqNullSafe(order).alias("stops_run"),
        )
        for order, gate in numbered_gates
    ]
    return _aggregate_totals(tables).select(F.inline(F.array(*gate_structs)))


def _aggregate_totals(tables: Tables) -> DataFrame:
    """Return a single row with a column for each dataset's record count and each gate's violation count."""
    per_key = union_all(
        _aggregate_by_key(tables[dataset.name], dataset) for dataset in DATASETS
    )
    return per_key.agg(
        *[
            F.coalesce(F.sum(column), F.lit(0)).alias(column)
            for column in per_key.columns
        ]
    )


def _aggregate_by_key(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count records and violations per key. Only keys and counters are shuffled, after map-side aggregation."""
    counters = {
        rule: F.count_if(condition)
        for rule, condition in row_violation_conditions(dataset).items()
    }
    counters[DUPLICATE_KEY] = F.when(F.col(dataset.key).isNotNull(), F.count("*") - 1)
    violations = [
        counter.alias(_gate_column_name(QualityGate(dataset, rule)))
        for rule, counter in counters.items()
    ]
    return (
        df.groupBy(dataset.key)
        .agg(F.count("*").alias(dataset.name), *violations)
        .drop(dataset.key)
    )


def _gate_column_name(gate: QualityGate) -> str:
    return f"{gate.dataset.name}_{gate.rule}"


@job
def quality_gate_report(
    spark: SparkSession, data_dir: str, *, enforce: bool = False
) -> DataFrame:
    """Report violations of each key, status and cost gate in the extracts, and the first gate that would fail a run.

    With ``enforce``, raise a ``QualityGateError`` for that gate instead.
    """
    tables = read_extracts(spark, data_dir)
    if enforce:
        evaluate_gates(tables).enforce()
    return build_gate_report(tables)
