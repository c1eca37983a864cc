"""Business rules for statuses and costs, shared by all tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.datasets import CANCELLED, COMPLETED


def has_status(status: str) -> Column:
    """Check whether a row has the given status. Returns null if its status is null."""
    return F.col("status") == status


def is_billable() -> Column:
    """Check whether a treatment is completed and therefore billable, regardless of its encounter's status."""
    return has_status(COMPLETED)


def is_visit() -> Column:
    """Check whether an encounter has a timestamp and is not cancelled. A null status counts as not cancelled."""
    return F.col("encounter_timestamp").isNotNull() & ~F.col("status").eqNullSafe(
        CANCELLED
    )


def has_finite_cost() -> Column:
    """Check whether the cost is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs("cost") < float("inf")


def has_billable_cost() -> Column:
    """Check whether the cost is finite and positive. Never returns null."""
    return F.coalesce(has_finite_cost() & (F.col("cost") > 0), F.lit(False))


def sum_finite_costs(status: str | None = None) -> Column:
    """Sum only finite costs so NaN cannot propagate, optionally filtering by status. Returns null if none match."""
    condition = has_finite_cost() & has_status(status) if status else has_finite_cost()
    return F.sum(F.when(condition, F.col("cost")))


def cancellation_metrics(total_alias: str) -> list[Column]:
    """Return aggregates for the row count (named ``total_alias``), cancelled count and cancellation rate."""
    cancelled_count = F.count_if(has_status(CANCELLED))
    return [
        F.count("*").alias(total_alias),
        cancelled_count.alias("cancelled_count"),
        (cancelled_count / F.count("*")).alias("cancellation_rate"),
    ]


def age_on(as_of: Column, birth_date: Column) -> Column:
    """Return the age in whole years on ``as_of``, or null if that is before the birth date."""
    before_birthday = F.month(as_of) * 100 + F.dayofmonth(as_of) < F.month(
        birth_date
    ) * 100 + F.dayofmonth(birth_date)
    return F.when(
        birth_date <= as_of,
        F.year(as_of) - F.year(birth_date) - before_birthday.cast("int"),
    )


def decade(years: Column) -> Column:
    return years - F.pmod(years, 10)
