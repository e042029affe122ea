"""CLI with one subcommand per job, plus ``follow`` and ``sql``. Options are derived from each job's parameters."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from postwharf.jobs import Job, discover_jobs, register_tables
from postwharf.operators.vocabulary import Vocabulary
from postwharf.session import build_session
from postwharf.sources import files
from postwharf.sources.inputs import INPUTS, stream_lines
from postwharf.sources.tables import Warehouse
from postwharf.streaming.refresh import land_and_refresh_mart

_MAX_DISPLAY_ROWS = 20


def follow(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    source: str = "text",
    source_options: Sequence[str] = (),
) -> DataFrame:
    """Ingest JSON lines from any streaming source, such as text, kafka or socket, into the hourly fact table.

    Pass source options as NAME=VALUE. A data directory is only needed for custom country names.
    """
    lines_df = stream_lines(
        spark, source, **dict(option.split("=", 1) for option in source_options)
    )
    countries = Vocabulary.of_countries(spark, data_dir)
    return land_and_refresh_mart(
        lines_df, warehouse or Warehouse.fresh(spark), countries, every
    ).report()


def sql(
    spark: SparkSession,
    statement: str,
    data_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run Spark SQL against the tables in a warehouse and a data directory, using unqualified table names."""
    if warehouse:
        register_tables(warehouse)
        spark.catalog.setCurrentDatabase(warehouse.database)
    for table in INPUTS:
        if data_dir and files.exists(spark, table.find(spark, data_dir)[0]):
            table.read(spark, data_dir).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and write or display its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    database = options.pop("database", None)
    spark = SparkSession.getActiveSession() or build_session()
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"], database)
    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="postwharf", description="Land, load and analyse social posts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {"follow": follow, "sql": sql, **discover_jobs()}.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        if parameter.default is parameter.empty:
            subparser.add_argument(name)
        elif name == "warehouse":
            subparser.add_argument(flag, help="the folder of the warehouse")
            subparser.add_argument(
                "--database",
                default="postwharf",
                help="its database (default: %(default)s)",
            )
        elif isinstance(parameter.default, tuple):
            subparser.add_argument(flag, nargs="*", default=parameter.default)
        else:
            param_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            converter = {date: date.fromisoformat, datetime: _parse_timestamp}.get(
                param_type, param_type
            )
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
