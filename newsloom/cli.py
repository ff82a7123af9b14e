"""Command-line interface. Each job is a subcommand, and its keyword-only arguments are that subcommand's options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException

from newsloom.jobs import Job, get_all_jobs
from newsloom.operators.validation import ValidationError
from newsloom.session import build_session
from newsloom.sinks.table import TableExistsError, UnknownColumnsError

_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}

# Help text for options shared across jobs. Job-specific options are documented in each job's docstring.
_COMMON_OPTIONS = {
    "output_dir": "warehouse or folder to write to; without it, a new folder under spark.checkpoint.dir",
    "preferred_dir": "warehouse of first choice",
    "fallback_dir": "warehouse for what does not go to the preferred one",
    "schema": "schema of the target table",
    "table": "name of the target table",
    "run_time": "time of the run, as ISO text; without it, now",
    "source": "path or glob of loose files to read instead of the landed table",
    "site_id": "site that the loose files belong to",
    "limit": "records to take from each file; without it, all",
    "minimum": "articles that a session aims for",
    "cap": "links per crawl whose own page is read",
    "inbox_dir": "folder in which Parquet files arrive; without it, the landed table is replayed",
    "disorder_seconds": "how far behind the newest row another may still land; results wait that much longer",
    "batches": "parts in which the landed table is replayed",
}

# Errors that describe a problem with the input or target, and are reported without a stack trace.
_USER_ERRORS = (
    AnalysisException,
    TableExistsError,
    UnknownColumnsError,
    ValidationError,
)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsloom", description="News-article ingestion on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the landed tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        save_group = subparser.add_mutually_exclusive_group()
        save_group.add_argument(
            "--save",
            metavar="PATH",
            help="write the result there as Parquet instead of showing it",
        )
        save_group.add_argument(
            "--save-table",
            metavar="NAME",
            help="append the result to that table of Spark's catalog",
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        value_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        is_simple_type = (
            isinstance(value_type, type)
            and typing.get_origin(parameter.annotation) is not Mapping
        )
        if parameter.kind is not parameter.KEYWORD_ONLY or not is_simple_type:
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        if value_type is bool:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            subparser.add_argument(
                option,
                type=_CONVERTERS[value_type],
                nargs=(
                    "+" if typing.get_origin(parameter.annotation) is Sequence else None
                ),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=_format_option_help(parameter),
            )


def _format_option_help(parameter: inspect.Parameter) -> str:
    help_text = _COMMON_OPTIONS.get(parameter.name, "see above")
    default = parameter.default
    if default in (None, parameter.empty):
        return help_text
    return f"{help_text} (default: {', '.join(map(str, default)) if isinstance(default, tuple) else default})"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, save_path, save_table = map(
        options.pop, ("job", "master", "save", "save_table")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **options)
    except _USER_ERRORS as error:
        sys.exit(f"newsloom: {error}")
    if save_path:
        result_df.write.parquet(save_path)
    elif save_table:
        result_df.write.saveAsTable(save_table, mode="append")
    else:
        result_df.show()
