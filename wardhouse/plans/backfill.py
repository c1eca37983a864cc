"""Restore archived deliveries so that pipelines can process them like new ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from wardhouse.config import Environment
from wardhouse.datasets import DATASETS
from wardhouse.sources import files
from wardhouse.sources.deliveries import LandingZone, list_delivery_dates, read_archive
from wardhouse.sources.scratch import new_scratch_path


def restore_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    lake_per_day: bool = True,
) -> dict[date, Environment]:
    """Restore the archived files and return one environment per delivery, in date order.

    Each environment writes to ``<output>/<day>``, or directly to ``output`` if ``lake_per_day`` is false.
    """
    output = output or new_scratch_path(spark, "lake")
    archive_df = read_archive(spark, data_dir)
    landing_zone = LandingZone.temporary(spark).restore(archive_df)

    def build_environment(day: date) -> Environment:
        config = {
            f"{day}_raw_{dataset.name}": landing_zone.folder(dataset, day)
            for dataset in DATASETS
        }
        config[f"{day}_output_path"] = (
            files.join(output, str(day)) if lake_per_day else output
        )
        return Environment.from_config(config, str(day))

    return {day: build_environment(day) for day in list_delivery_dates(archive_df)}
