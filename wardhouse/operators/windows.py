"""Ordered window functions for partitions that are too large for one task.

A standard window sorts all rows of a key in a single task. ``apply_split_window`` splits each key's ordered rows into
blocks and computes the same results in up to three balanced steps:

1. evaluate the function within each block;
2. co-locate only the first and last row of each block, to carry values across block boundaries;
3. for running aggregates, propagate the value carried into the first row to the rest of its block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCK = "_block"
_POSITION = "_position"
_FIRST = "_first"
_LAST = "_last"
_INTERIOR = "_interior"


@dataclass(frozen=True)
class SplitWindowFunction:
    """A window function defined by one expression per step.

    Attributes:
        inside: Computes the block-local value from the block window.
        across: Computes the value carried into a block's first or last row, from the local value and boundary window.
        result: Computes the final value from the local value, the carried value and the block window.
    """

    inside: Callable[[WindowSpec], Column]
    across: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, Column, WindowSpec], Column]


def apply_split_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None = None,
    **outputs: SplitWindowFunction,
) -> DataFrame:
    """Add one column per output, as if evaluated over ``Window.partitionBy(keys).orderBy(order)``. ``keys`` may be empty.

    ``block`` must be non-null and non-decreasing in ``order``, typically the date of a timestamp. If it is omitted, rows
    are range-partitioned into evenly sized blocks, which handles any distribution at the cost of an extra shuffle.
    """
    if block is None:
        rows = rows.repartitionByRange(*keys, *order)
        block = F.spark_partition_id()
    local_cols = {name: f"_inside_{name}" for name in outputs}
    carry_cols = {name: f"_across_{name}" for name in outputs}

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    rows = rows.withColumn(_BLOCK, block).withColumns(
        {
            _POSITION: F.row_number().over(block_window),
            _LAST: F.lead(_BLOCK).over(block_window).isNull(),
            **{
                local_cols[name]: function.inside(block_window)
                for name, function in outputs.items()
            },
        }
    )

    boundary_window = Window.partitionBy(*keys, _INTERIOR).orderBy(_BLOCK, _POSITION)
    rows = (
        rows.withColumn(_FIRST, F.col(_POSITION) == 1)
        .withColumn(_INTERIOR, F.when(~F.col(_FIRST) & ~F.col(_LAST), F.col(_BLOCK)))
        .withColumns(
            {
                carry_cols[name]: outputs[name].across(
                    F.col(local_cols[name]), boundary_window
                )
                for name in outputs
            }
        )
    )

    by_position = Window.partitionBy(*keys, _BLOCK).orderBy(_POSITION)
    results = {
        name: outputs[name].result(
            F.col(local_cols[name]), F.col(carry_cols[name]), by_position
        )
        for name in outputs
    }
    temp_cols = [
        _BLOCK,
        _POSITION,
        _FIRST,
        _LAST,
        _INTERIOR,
        *local_cols.values(),
        *carry_cols.values(),
    ]
    return rows.withColumns(results).drop(*temp_cols)


def lag(value: Column | str) -> SplitWindowFunction:
    """Return the value from the previous row."""
    return _make_offset_function(F.lag, value, _FIRST)


def lead(value: Column | str) -> SplitWindowFunction:
    """Return the value from the next row."""
    return _make_offset_function(F.lead, value, _LAST)


def running_sum(value: Column | str) -> SplitWindowFunction:
    """Return the cumulative sum up to and including the current row. Nulls count as zero."""
    return SplitWindowFunction(
        inside=lambda block: F.sum(value).over(_so_far(block)),
        across=lambda local, boundaries: F.sum(F.when(F.col(_LAST), local)).over(
            _preceding_frame(boundaries)
        ),
        result=lambda local, carry, block: F.zeroifnull(local)
        + F.zeroifnull(_first_value(carry, block)),
    )


def total(value: Column | str) -> SplitWindowFunction:
    """Return the sum over all rows with the same key."""
    return SplitWindowFunction(
        inside=lambda block: F.sum(value).over(_so_far(block)),
        across=lambda local, boundaries: F.sum(F.when(F.col(_LAST), local)).over(
            _unbounded_frame(boundaries)
        ),
        result=lambda local, carry, block: _first_value(carry, block),
    )


def forward_fill(value: Column | str) -> SplitWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return SplitWindowFunction(
        inside=lambda block: F.last(value, ignorenulls=True).over(_so_far(block)),
        across=lambda local, boundaries: F.last(local, ignorenulls=True).over(
            _preceding_frame(boundaries)
        ),
        result=lambda local, carry, block: F.coalesce(
            local, _first_value(carry, block)
        ),
    )


def _make_offset_function(
    shift: Callable[[Column], Column], value: Column | str, boundary_col: str
) -> SplitWindowFunction:
    column = F.col(value) if isinstance(value, str) else value
    return SplitWindowFunction(
        inside=lambda block: shift(column).over(block),
        across=lambda local, boundaries: shift(column).over(boundaries),
        result=lambda local, carry, block: F.when(F.col(boundary_col), carry).otherwise(
            local
        ),
    )


def _first_value(value: Column, block: WindowSpec) -> Column:
    return F.first(value).over(_so_far(block))


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
