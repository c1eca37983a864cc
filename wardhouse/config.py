"""Input and output locations per environment."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardhouse.datasets import DATASETS
from wardhouse.sources import files
from wardhouse.sources.lake import Lake


class ConfigError(Exception):
    """The configuration is missing or invalid."""


class MissingSettingError(ConfigError, KeyError):
    """The configuration is missing a path required by the selected environment."""


@dataclass(frozen=True)
class Environment:
    """CSV input paths per dataset and the output path for the lake layers. Paths can be any Hadoop URI."""

    inputs: Mapping[str, str]
    output: str
    file_format: str = "parquet"
    by_month: bool = False

    @classmethod
    def from_config(cls, config: Mapping[str, str | bool], name: str) -> Environment:
        """Read the keys ``<name>_raw_<dataset>``, ``<name>_output_path`` and optional ``_format`` and ``_by_month``."""
        prefix = name.lower()
        input_keys = {
            dataset.name: f"{prefix}_raw_{dataset.name}" for dataset in DATASETS
        }
        output_key = f"{prefix}_output_path"
        missing_keys = [
            key for key in (*input_keys.values(), output_key) if not config.get(key)
        ]
        if missing_keys:
            raise MissingSettingError(
                f"environment {name!r} needs {', '.join(missing_keys)}"
            )
        inputs = {dataset: config[key] for dataset, key in input_keys.items()}
        storage_options = (
            config.get(f"{prefix}_format", cls.file_format),
            config.get(f"{prefix}_by_month") is True,
        )
        return cls(inputs, config[output_key], *storage_options)

    @classmethod
    def load(cls, spark: SparkSession, config_uri: str, name: str) -> Environment:
        """Read an environment from a JSON file."""
        if not files.exists(spark, config_uri):
            raise ConfigError(f"no configuration at {config_uri}")
        try:
            config = json.loads(files.read_text(spark, config_uri))
        except json.JSONDecodeError as error:
            raise ConfigError(f"{config_uri} is not valid JSON: {error}") from error
        return cls.from_config(config, name)

    def lake(self, spark: SparkSession) -> Lake:
        return Lake(spark, self.output, self.file_format, by_month=self.by_month)
