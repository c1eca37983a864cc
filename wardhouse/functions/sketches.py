"""Fixed-size sketches that can be persisted and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A HyperLogLog sketch of 2**14 buckets takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values. Hashing first supports any type and counts empty strings."""
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS)
