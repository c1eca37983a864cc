"""Commit markers that record which run wrote each layer.

A layer's tables are overwritten one at a time, so a run that fails midway leaves a mix of old and new tables. The marker
is cleared before the first write and populated after the last, so a non-empty marker means the layer is complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from wardhouse.layers.bronze import Batch
from wardhouse.sources import files
from wardhouse.sources.lake import COMMIT_MARKER_FILE, Lake


@dataclass(frozen=True)
class CommitMarker:
    """A batch's name and date, with a unique id for each load of its files."""

    batch: str
    day: str
    load_id: str

    @classmethod
    def for_new_load(cls, batch: Batch) -> CommitMarker:
        return cls(batch.name, batch.day.isoformat(), uuid4().hex)


def read_commit_marker(lake: Lake, layer: str) -> CommitMarker | None:
    """Return the layer's commit marker, or None if the layer is missing or partially written."""
    text = (
        files.read_text(lake.spark, lake.path(layer, COMMIT_MARKER_FILE))
        if lake.has(layer, COMMIT_MARKER_FILE)
        else ""
    )
    return CommitMarker(**json.loads(text)) if text else None


@contextmanager
def replacing(lake: Lake, layer: str, receipt: CommitMarker) -> Iterator[None]:
    """Clear the layer's commit marker on entry, and write the new one only if all the enclosed writes succeed."""
    # Fail early: Spark would also reject these writes, but only after the commit marker had been cleared.
    if lake.mode.startswith("error") and lake.has(layer, COMMIT_MARKER_FILE):
        raise FileExistsError(f"{files.join(lake.root, layer)} already exists")
    files.write_text(lake.spark, lake.path(layer, COMMIT_MARKER_FILE), "")
    yield
    files.write_text(
        lake.spark, lake.path(layer, COMMIT_MARKER_FILE), json.dumps(asdict(receipt))
    )
