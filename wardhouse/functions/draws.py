"""Pseudorandom values derived only from a seed, row number and label, stable across repartitioning and retries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class RandomDraws:
    """Uniform random values for each row. Different labels give independent values, and bounds are inclusive."""

    seed: int
    row: Column

    def integer(self, label: str, low: int, high: int) -> Column:
        return (
            F.pmod(
                F.xxhash64(F.lit(f"{self.seed}:{label}"), self.row),
                F.lit(high - low + 1),
            )
            + low
        )

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return F.lit(list(values))[self.integer(label, 0, len(values) - 1).cast("int")]

    def day(self, label: str, start_date: date, end_date: date) -> Column:
        return F.date_add(
            F.lit(start_date),
            self.integer(label, 0, (end_date - start_date).days).cast("int"),
        )
