"""Point-in-time (as-of) joins against versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_all
from wardhouse.operators.windows import forward_fill, apply_split_window


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    version_cols: Sequence[str],
    into: str,
) -> DataFrame:
    """Add a struct column ``into`` with the key's latest row of ``versions`` at or before ``time_col``.

    ``version_cols`` lists the effective-from column, followed by any tie-breakers. The struct is null if no version
    matches, or if the row's key or time is null.

    Both inputs are unioned into one timeline and the versions are forward-filled, so the cost is that of a sort.
    A range join would pair every row of a hot key with all of its earlier versions.
    """
    valid_from = F.col(version_cols[0])
    changes = versions.filter(F.col(key).isNotNull() & valid_from.isNotNull()).select(
        key,
        valid_from.alias("_time"),
        F.struct(*version_cols).alias("_version"),
        F.struct(*versions.columns).alias("_change"),
    )
    probes = df.select(
        key, F.col(time_col).alias("_time"), F.struct(*df.columns).alias("_row")
    )
    # Rows sort after versions with the same timestamp. The hash lets rows with the same key and timestamp span blocks.
    order_by = ["_time", F.asc_nulls_last("_version"), F.xxhash64("_row")]
    timeline = apply_split_window(
        union_all([changes, probes]), [key], order_by, **{into: forward_fill("_change")}
    )
    return timeline.filter(F.col("_row").isNotNull()).select("_row.*", into)
