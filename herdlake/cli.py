"""Command-line interface: ``python -m herdlake NAME INPUT_DIR ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from herdlake.catalogue import ANALYSES, JOBS
from herdlake.jobs.export import COMPRESSION
from herdlake.jobs.load import load_star, query_warehouse
from herdlake.jobs.output_catalog import (
    attach_outputs,
    list_superseded_outputs,
    publish_outputs,
)
from herdlake.jobs.serve import (
    answer_questions,
    read_country_years,
    refresh_from_warehouse,
)
from herdlake.session import build_session, fallback_settings, partition_settings
from herdlake.sources import files
from herdlake.sources.versions import VersionedFolder, resolve_current_version
from herdlake.sources.workspace import stage
from herdlake.streaming.intake import snapshot_intake

# Commands outside the catalogue: additional jobs, and readers of a job's output.
_ADDITIONAL_JOBS = (
    load_star,
    answer_questions,
    refresh_from_warehouse,
    publish_outputs,
    snapshot_intake,
)
_READERS = (read_country_years, attach_outputs, list_superseded_outputs)

# A command exposes an option only if its function has a parameter of the same name.
_OPTIONS = {
    "database": {"help": "the catalog database in which to create the tables"},
    "strict": {"action": "store_true", "help": "fail if any row is refused"},
    "datasets": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "publish only these datasets",
    },
    "compression": {
        "choices": ["gzip", "none"],
        "default": COMPRESSION,
        "help": "of CSV files",
    },
    "releases": {
        "metavar": "DIR",
        "help": "first merge the coverage_updates table of this folder",
    },
    "countries": {"nargs": "+", "metavar": "CODE", "help": "read only these countries"},
    "years": {
        "nargs": "+",
        "metavar": "YEAR",
        "type": int,
        "help": "read only these years",
    },
    "questions": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "answer only these questions",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "herdlake", description="Immunization analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")

    def add_command(
        function: Callable[..., DataFrame], handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            function.__name__, help=summary, description=description
        )
        command.set_defaults(function=function, run=handler)
        command.add_argument(
            "input_dir", help="a folder of input, or the output folder of a job"
        )
        command.add_argument(
            "--show", type=int, default=40, help="how many result rows to print"
        )
        command.add_argument(
            "--save", metavar="DIR", help="publish the whole result here"
        )
        for option, settings in _OPTIONS.items():
            if option in inspect.signature(function).parameters:
                command.add_argument(f"--{option}", **settings)
        return command

    for job in (*JOBS, *_ADDITIONAL_JOBS):
        add_command(job, _run_job).add_argument(
            "output_dir", help="the folder to publish into"
        )
    add_command(query_warehouse, _run_statement).add_argument("statement")
    for analysis in (*_READERS, *ANALYSES):
        add_command(analysis, _run_analysis)
    return parser


def _get_options(args: argparse.Namespace) -> dict:
    return {name: value for name, value in vars(args).items() if name in _OPTIONS}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.function(
        spark,
        resolve_current_version(spark, args.input_dir),
        args.output_dir,
        **_get_options(args),
    )


def _run_statement(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return query_warehouse(spark, args.input_dir, args.statement)


def _run_analysis(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.function(
        spark, resolve_current_version(spark, args.input_dir), **_get_options(args)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("herdlake").setLevel(logging.INFO)
    name = args.function.__name__
    spark = build_session(f"herdlake {name}")
    if not files.exists(spark, args.input_dir):
        parser.error(f"the input folder {args.input_dir} does not exist")
    input_bytes = files.total_bytes(
        spark, resolve_current_version(spark, args.input_dir)
    )
    with fallback_settings(spark, partition_settings(spark, input_bytes)):
        result = args.run(spark, args)
        if args.save:
            with VersionedFolder(spark, args.save).publish() as folder:
                result = stage(result, folder, name)
        result.show(args.show, truncate=60)
