"""Run any job from the command line: ``python -m shelfrank JOB --source DIR --output DIR``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    audits,
    datasets,
    evaluation,
    extracts,
    fallback,
    fits,
    holdouts,
    increments,
    parameters,
    runs,
    scores,
    serving,
)
from shelfrank.session import build_session
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import (
    FileSource,
    JdbcSource,
    MixedSource,
    Source,
    StoredTable,
    scratch_scope,
)
from shelfrank.streaming import feedback, service

_JOB_MODULES = (
    runs,
    extracts,
    datasets,
    holdouts,
    fits,
    parameters,
    scores,
    serving,
    fallback,
    evaluation,
    audits,
    increments,
    feedback,
    service,
)

# Maps the type annotation of a job-specific parameter to its argparse keyword arguments.
_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date | None: {"type": date.fromisoformat},
    Sequence[str] | None: {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the job module functions whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each accepting the shared settings and job-specific options."""
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--source",
        help="folder with one <table>.<format> per table that no database holds",
    )
    shared.add_argument(
        "--format", default="parquet", help="file format of the source tables"
    )
    shared.add_argument(
        "--database",
        type=Path,
        action="append",
        default=[],
        help="JSON file that names a JDBC source",
    )
    shared.add_argument(
        "--output", required=True, help="folder for everything that the job stores"
    )
    shared.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    shared.add_argument(
        "--master", help="Spark master, if spark-submit doesn't give one"
    )
    shared.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=DEFAULT_SETTINGS.now,
        help="default: %(default)s",
    )
    shared.add_argument(
        "--company",
        type=int,
        default=DEFAULT_SETTINGS.company,
        help="code of the selling company",
    )
    shared.add_argument(
        "--order-days",
        type=int,
        default=DEFAULT_SETTINGS.order_days,
        help="days that an order is recent",
    )
    shared.add_argument(
        "--list-length",
        type=int,
        default=DEFAULT_SETTINGS.list_length,
        help="items ranked per user",
    )
    shared.add_argument(
        "--answer-length",
        type=int,
        default=DEFAULT_SETTINGS.answer_length,
        help="items ranked per request",
    )
    shared.add_argument(
        "--test-fraction",
        type=float,
        default=DEFAULT_SETTINGS.test_fraction,
        help="share that is held out",
    )
    shared.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SETTINGS.seed,
        help="seed of splits, training and search",
    )
    shared.add_argument(
        "--model-dir",
        help="model folder to use instead of the source's saved factor tables",
    )
    shared.add_argument(
        "--snapshot-dir",
        help="output of refresh_snapshots, to read instead of the sources",
    )

    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Product recommendation jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[shared], help=summary, description=description
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            option_kwargs = _OPTION_TYPES[option.annotation]
            job_parser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **option_kwargs,
            )

    folders_parser = subparsers.add_parser(
        "folders", help="Print the subfolders that hold a stored table's current rows."
    )
    folders_parser.add_argument("table", help="folder of the stored table")
    folders_parser.add_argument(
        "--superseded",
        type=int,
        metavar="N",
        help="those that the last N versions don't need",
    )
    folders_parser.add_argument("--master", default="local", help="Spark master")
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.annotation in _OPTION_TYPES
    ]


def build_source(arguments: argparse.Namespace) -> Source:
    """Combine the databases, in order, then the file source. Each database config holds :class:`JdbcSource` fields."""
    sources: list[Source] = [
        JdbcSource(**json.loads(config_path.read_text()))
        for config_path in arguments.database
    ]
    if arguments.source:
        sources.append(FileSource(arguments.source, arguments.format))
    if not sources:
        raise SystemExit("give --source, --database or both")
    return sources[0] if len(sources) == 1 else MixedSource(tuple(sources))


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job. If it doesn't write its own output, write its result to ``results/<job>``."""
    if arguments.job == "folders":
        table = StoredTable(spark, arguments.table)
        for folder in (
            table.data_paths()
            if arguments.superseded is None
            else table.superseded(arguments.superseded)
        ):
            print(folder)
        return
    job = discover_jobs()[arguments.job]
    source = build_source(arguments)
    settings = Settings(
        **{
            setting.name: getattr(arguments, setting.name)
            for setting in fields(Settings)
        }
    )
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    with scratch_scope():
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, source, arguments.output, settings, **options)
        else:
            table = StoredTable(spark, f"{arguments.output}/results/{arguments.job}")
            result = table.overwrite(job(spark, source, settings, **options))
        if arguments.show:
            result.show(arguments.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = build_parser().parse_args(argv)
    run(build_session(arguments.master), arguments)
