"""Command-line interface: ``liftledger JOB FOLDER [options]``. Options are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from liftledger.catalog import BATCH_JOBS, STREAM_JOBS
from liftledger.model.tables import TABLES, Table
from liftledger.session import start_session
from liftledger.streaming.job import StreamJob


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    spark = start_session(f"liftledger {name}")
    result = (
        BATCH_JOBS[name](spark, **options)
        if name in BATCH_JOBS
        else _run_stream_job(spark, STREAM_JOBS[name], **options)
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=40)


def _run_stream_job(
    spark: SparkSession,
    kind: type[StreamJob],
    arrivals: str,
    files_per_batch: int | None,
    every: str | None,
    **job_kwargs: Any,
) -> DataFrame:
    job = kind(spark, **job_kwargs)
    stream = job.watch(arrivals, files_per_batch)
    if every is None:
        return job.catch_up(stream)
    job.start(stream, processingTime=every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liftledger", description="Run a job over the tables of a training log."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        if name in STREAM_JOBS:
            subparser.add_argument(
                "arrivals", help="the folder in which new Parquet files arrive"
            )
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, as in --every '1 minute'",
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="else print this many of its rows",
        )
    return parser


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., Any]
) -> None:
    """Add an argument for each job parameter except the SparkSession. Parameters without a default are positional."""
    for parameter in list(inspect.signature(job, eval_str=True).parameters.values())[
        1:
    ]:
        param_type = next(
            (arg for arg in get_args(parameter.annotation) if arg is not NoneType),
            parameter.annotation,
        )
        converter = {date: date.fromisoformat, Table: _get_table_by_name}.get(
            param_type, param_type
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is inspect.Parameter.empty:
            subparser.add_argument(parameter.name, type=converter)
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_table_by_name(name: str) -> Table:
    for table in TABLES:
        if table.name == name:
            return table
    raise argparse.ArgumentTypeError(f"there is no table {name}")
