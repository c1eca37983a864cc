"""Run NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from importlib import resources
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.arrays import iter_batch_slices
from wardhouse.session import apply_defaults
from wardhouse.sources import files
from wardhouse.sources.scratch import create_temp_folder

# Limits on how much text a task processes at a time. A document above the byte limit is still processed whole.
SLICE_BYTES, SLICE_ROWS = 5 * 2**20, 2048
# Sending a batch to Python holds several off-heap copies of it. Most batches of this size fit in one slice.
_ARROW_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_shipping, _shipped_to = Lock(), set()


def prepare_executors(spark: SparkSession) -> None:
    """Add this library to every executor's Python path, and use small Arrow batches unless a size is configured."""
    apply_defaults(spark, _ARROW_BATCH_DEFAULTS)
    sc = spark.sparkContext
    with _shipping:
        if sc.applicationId in _shipped_to:
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files("wardhouse"), "wardhouse")
        uri = files.join(
            create_temp_folder(spark, "library"), f"wardhouse-{uuid4().hex}.zip"
        )
        files.write_bytes(spark, uri, buffer.getvalue())
        sc.addPyFile(uri)
        _shipped_to.add(sc.applicationId)


def _add_modules(
    archive: ZipFile, package_dir: resources.abc.Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Call at the end of a task, as a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def per_text(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the sanitized ``text`` column as an Arrow UDF of ``return_type``, one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts, SLICE_BYTES, SLICE_ROWS):
                yield func(texts[batch_slice])
        release_memory()

    prepare_executors(spark)
    return F.arrow_udf(apply_to_slices, return_type)(sanitize_text())
