"""Run a job on a corpus folder, and store its whole result as a new Parquet table."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.cli import setting
from playmart.llm import queries
from playmart.registry import Query, get_module_queries
from playmart.sources.files import Location
from playmart.sources.workspace import temporary_steps


def main(argv: Sequence[str] | None = None, job: Query | None = None) -> None:
    """Run `job`, or the corpus query named by the first argument. Intermediate tables are deleted afterwards."""
    args = _build_parser(job).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = SparkSession.builder.config(
        map={"spark.ui.enabled": "false", **dict(args.conf)}
    ).getOrCreate()
    # Fail fast if the target exists: most jobs run for hours before writing their result.
    if Location(spark, args.target).exists():
        raise SystemExit(f"Already there: {args.target}")
    job_kwargs = {name: getattr(args, name) for name in _get_job_defaults(args.job)}
    with temporary_steps():
        args.job(spark, args.corpus, **job_kwargs).write.parquet(args.target)


def _build_parser(job: Query | None) -> ArgumentParser:
    if job:
        return _add_job_arguments(ArgumentParser(description=job.__doc__), job)
    parser = ArgumentParser(prog="playmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_queries(queries).items():
        _add_job_arguments(
            subparsers.add_parser(name, help=query.__doc__, description=query.__doc__),
            query,
        )
    return parser


def _add_job_arguments(parser: ArgumentParser, job: Query) -> ArgumentParser:
    parser.set_defaults(job=job)
    parser.add_argument("corpus", help="folder or URI of the corpus tables")
    parser.add_argument(
        "target", help="folder or URI of the result, which must not exist yet"
    )
    for name, default in _get_job_defaults(job).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    return parser


def _get_job_defaults(job: Query) -> dict[str, object]:
    """Return the defaults of a job's optional parameters, which are exposed as CLI options."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
