"""Command-line interface. Each command is one orchestrator task, and its exit code signals whether to continue."""

from __future__ import annotations

import argparse
import difflib
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardhouse.catalog import get_all_jobs
from wardhouse.config import ConfigError, Environment
from wardhouse.layers.bronze import SOURCE_SYSTEM, Batch
from wardhouse.layers.gates import QualityGateError
from wardhouse.plans import one_shot
from wardhouse.plans.export import export_tables
from wardhouse.plans.staged import STAGES, StagedRun, StageNotReadyError
from wardhouse.session import build_session
from wardhouse.sources import synthetic
from wardhouse.sources.lake import IncompleteWriteError, Lake

log = logging.getLogger(__name__)

CONFIG_ENV_VAR = "WARDHOUSE_CONFIG"
# Any other error exits with Python's default code of 1, which is the only retryable exit code.
OK, BAD_SETUP, BAD_DATA = 0, 2, 3
_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "no input at %(path)s",
    "PATH_ALREADY_EXISTS": "%(outputPath)s exists already",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Create a SparkSession if none is provided."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardhouse").setLevel(arguments.log_level)
    if arguments.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:33} {inspect.getdoc(job).splitlines()[0]}")
        return OK
    try:
        arguments.action(spark or build_session(arguments.master), arguments)
    except QualityGateError as error:
        log.error("stopped at gate %s", error)
        return BAD_DATA
    except (ConfigError, IncompleteWriteError, StageNotReadyError) as error:
        log.error("%s", error.args[0])
        return BAD_SETUP
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        log.error(
            _PATH_ERROR_MESSAGES[error.getCondition()], error.getMessageParameters()
        )
        return BAD_SETUP
    return OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardhouse", description="A clinical lakehouse on PySpark."
    )
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(dest="command", required=True)

    batch_parser = argparse.ArgumentParser(add_help=False)
    config_uri = os.environ.get(CONFIG_ENV_VAR)
    batch_parser.add_argument(
        "--config",
        default=config_uri,
        required=not config_uri,
        help=f"JSON file (default: ${CONFIG_ENV_VAR})",
    )
    batch_parser.add_argument(
        "--env",
        default="local",
        help="environment in the configuration (default: local)",
    )
    batch_parser.add_argument(
        "--day", type=date.fromisoformat, help="day of the batch (default: now)"
    )
    batch_parser.add_argument(
        "--label", help="name of the batch, if one day has several"
    )
    batch_parser.add_argument("--source-system", default=SOURCE_SYSTEM)

    commands.add_parser(
        "run", parents=[batch_parser], help="take CSV files to Gold in one go"
    ).set_defaults(action=_run)
    commands.add_parser(
        "resume", parents=[batch_parser], help="run a batch's unfinished stages"
    ).set_defaults(action=_resume)
    stage_parser = commands.add_parser(
        "stage", parents=[batch_parser], help="run one stage of a batch"
    )
    stage_parser.add_argument("stage", choices=STAGES)
    stage_parser.set_defaults(action=_run_stage)

    generate_parser = commands.add_parser(
        "generate", help="write invented CSV input of any size"
    )
    generate_parser.add_argument("output")
    for dataset, count in synthetic.DEFAULT_SIZES.items():
        generate_parser.add_argument(
            f"--{dataset}", type=_parse_row_count, default=count
        )
    generate_parser.add_argument("--seed", type=int, default=synthetic.SEED)
    generate_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=synthetic.AS_OF
    )
    generate_parser.add_argument(
        "--overwrite",
        dest="mode",
        action="store_const",
        const="overwrite",
        default="error",
    )
    generate_parser.set_defaults(action=_generate)

    commands.add_parser("jobs", help="list the jobs")
    job_parser = commands.add_parser(
        "job", help="run one job on a folder of tables or on a lake"
    )
    job_parser.add_argument("name", type=_parse_job_name)
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output",
        help="lake for the job's tables and its result (default: show the first rows)",
    )
    job_parser.set_defaults(action=_run_job)
    return parser


def _parse_row_count(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError("a table needs at least one row")
    return int(text)


def _parse_job_name(name: str) -> str:
    if name not in get_all_jobs():
        closest = difflib.get_close_matches(name, get_all_jobs(), n=1, cutoff=0)[0]
        raise argparse.ArgumentTypeError(f"no job {name}; the closest is {closest}")
    return name


def _setup(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[Environment, Batch]:
    batch = Batch.of_day(arguments.day) if arguments.day else Batch()
    batch = replace(batch, label=arguments.label, source_system=arguments.source_system)
    return Environment.load(spark, arguments.config, arguments.env), batch


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    one_shot.run(spark, *_setup(spark, arguments))


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    StagedRun(spark, *_setup(spark, arguments)).resume()


def _run_stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    StagedRun(spark, *_setup(spark, arguments)).run_stage(arguments.stage)


def _generate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    row_counts = {
        dataset: getattr(arguments, dataset) for dataset in synthetic.DEFAULT_SIZES
    }
    tables = synthetic.generate_all_tables(
        spark, row_counts, seed=arguments.seed, as_of=arguments.as_of
    )
    for dataset, output_dir in export_tables(
        spark, tables, arguments.output, arguments.mode
    ).items():
        log.info("wrote %d %s to %s", row_counts[dataset], dataset, output_dir)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = get_all_jobs()[arguments.name]
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(
        spark,
        arguments.data_dir,
        **({"output": arguments.output} if accepts_output else {}),
    )
    if arguments.output:
        Lake(spark, arguments.output).write("results", arguments.name, result)
    else:
        result.show()
