"""Command-line interface that runs a single job and reports its status to the scheduler through the exit code."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from cleansheet.jobs import JOBS, JOBS_BY_TOPIC
from cleansheet.plans.restore import read_restored_extract
from cleansheet.session import build_session
from cleansheet.sinks.database import Database, Dialect
from cleansheet.sinks.target import Target
from cleansheet.sources.delivery import workbook_as_extract
from cleansheet.sources.extract import Source

_LOG_FORMAT = "%(asctime)s %(levelname)s %(message)s"

_FLAG_HELP = {
    "cascade": "also remove rows whose parent the reference check removes",
    "compact": "afterwards move quiet leagues out of batches that are mostly replaced",
    "live_ages": "let the view take ages whenever it is read, even with --as-of",
}

# Extra job parameters are exposed as CLI options if their default has one of these types.
_ARG_PARSERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified in ``argv``. Return 1 if it was aborted or any of its steps failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    with _job_logging(args.log_file) as error_counter:
        spark = spark or build_session(f"cleansheet {args.job}", dict(args.conf))
        result_df = JOBS[args.job](
            spark, _source(spark, args), **_build_job_arguments(spark, args)
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)
    return 1 if error_counter.count else 0


class _ErrorCount(logging.Handler):
    """Count logged errors so that non-fatal job failures are reflected in the exit code."""

    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


@contextmanager
def _job_logging(file: Path | None) -> Iterator[_ErrorCount]:
    """Send job logs to the console and optionally to ``file``, and yield an error counter."""
    logging.basicConfig(format=_LOG_FORMAT)
    logger = logging.getLogger("cleansheet")
    error_counter = _ErrorCount()
    logger.setLevel(logging.INFO)
    handlers = (
        [error_counter, logging.FileHandler(file, encoding="utf-8")]
        if file
        else [error_counter]
    )
    for handler in handlers:
        handler.setFormatter(logging.Formatter(_LOG_FORMAT))
        logger.addHandler(handler)
    try:
        yield error_counter
    except Exception as error:
        logger.error("The job stopped: %s", error)
        raise
    finally:
        for handler in handlers:
            logger.removeHandler(handler)
            handler.close()


def _build_parser() -> argparse.ArgumentParser:
    job_listing = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__:26}{_get_job_summary(job)}" for job in jobs),
            ]
        )
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "cleansheet", epilog=job_listing, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=raw_formatter
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="the folder of the input tables or xlsx files")
    source.add_argument(
        "--workbook",
        help="one xlsx file, for a batch job that reads the five tables of an extract",
    )
    source.add_argument(
        "--restored",
        help="a target of restore_integer_columns, for such a job likewise",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    parser.add_argument(
        "--log-file", type=Path, help="a local file to which the job's log is appended"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )

    for name, parameter in _get_extra_parameters(job).items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "target":
            parser.add_argument(
                option,
                required=True,
                help="the folder in which the job keeps its tables",
            )
            parser.add_argument(
                "--catalog-database",
                help="the database under which SQL clients see them",
            )
        elif name == "database":
            parser.add_argument(
                "--jdbc-url", required=True, help="the database to load"
            )
            parser.add_argument(
                "--jdbc-properties",
                type=Path,
                help="a JSON file with the user, password and so on",
            )
            parser.add_argument(
                "--connections",
                type=int,
                default=Database.connections,
                help="writers per table",
            )
        elif name == "as_of":
            parser.add_argument(
                option,
                type=datetime.fromisoformat,
                help="the time of the run (default: now)",
            )
        elif name == "run_id":
            parser.add_argument(
                option,
                help="a retry gives the same one (default: the run's time and input files)",
            )
        elif name in ("before", "after"):
            parser.add_argument(
                option,
                action="append",
                default=[],
                help=f"a statement to run {name} the load",
            )
        elif name in _FLAG_HELP:
            parser.add_argument(option, action="store_true", help=_FLAG_HELP[name])
        elif type(default) in _ARG_PARSERS:
            parser.add_argument(
                option,
                type=_ARG_PARSERS[type(default)],
                default=default,
                help=f"default: {default}",
            )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.workbook:
        return workbook_as_extract(spark, args.workbook)
    return (
        read_restored_extract(Target(spark, args.restored))
        if args.restored
        else args.source
    )


def _build_job_arguments(spark: SparkSession, args: argparse.Namespace) -> dict:
    job_kwargs = {
        name: getattr(args, name)
        for name in _get_extra_parameters(JOBS[args.job])
        if name in args
    }
    if "target" in args:
        job_kwargs["target"] = Target(spark, args.target, args.catalog_database)
    if "jdbc_url" in args:
        properties = (
            json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
        )
        url = args.jdbc_url
        job_kwargs["database"] = Database(
            spark, url, properties, args.connections, Dialect.of(url)
        )
    return job_kwargs


def _get_extra_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]
