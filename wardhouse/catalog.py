"""Registry of runnable jobs and loader for the SQL specifications of their results."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Packages scanned for jobs that run on the clinical tables.
_JOB_PACKAGES = (
    "analytics",
    "incremental",
    "layers",
    "models",
    "networks",
    "plans",
    "quality",
    "sources",
    "streaming",
)
_JOB_REGISTRY: dict[str, Job] = {}
_USES_DIRECTIVE = re.compile(r"^-- uses: (\w+)/(\w+)$", re.MULTILINE)


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` under its own name and return it unchanged."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"wardhouse.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))


def load_sql_spec(function: Job) -> str | None:
    """Return the DuckDB SQL that specifies a job's result, or None if the job has no spec.

    The SQL is read from the ``sql`` directory next to the job's module and queries views named after its input
    tables. A ``-- uses: package/name`` directive includes a file of shared common table expressions (CTEs).
    """
    job_package = function.__module__.rpartition(".")[0]
    if (
        not job_package
        or not (path := _sql_file(job_package, function.__name__)).is_file()
    ):
        return None
    query = path.read_text()
    ctes = [
        _sql_file(f"wardhouse.{package}", name).read_text()
        for package, name in _USES_DIRECTIVE.findall(query)
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM (\n{query}\n)" if ctes else query


def _sql_file(package: str, name: str) -> resources.abc.Traversable:
    return resources.files(package) / "sql" / f"{name}.sql"
