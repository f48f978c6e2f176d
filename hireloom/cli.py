"""The command line: ``python -m hireloom --help``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hireloom import catalog
from hireloom.operators.constraints import RejectedRecords
from hireloom.plans.ingest import (
    ALL_SOURCES,
    Load,
    register_raw_files,
    build_load_report,
    refile_events,
    resume_ingest,
)
from hireloom.plans.layout import Layout, register_views
from hireloom.plans.stages import STAGES, NightlyRun
from hireloom.schemas import FCT_APPLICATIONS
from hireloom.session import open_session, scratch_folder
from hireloom.sources.database import Database
from hireloom.sources.files import UnreadableSource
from hireloom.sources.table import Table
from hireloom.streaming.launch import STREAMS, Inbox, run_stream

log = logging.getLogger("hireloom")

# The environment variables that hold JDBC credentials, so that they stay out of process listings.
CREDENTIAL_VARIABLES = {"user": "HIRELOOM_DB_USER", "password": "HIRELOOM_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _print_queries()
        return 0
    if arguments.command == "query":
        try:
            arguments.query = catalog.configure_query(arguments.name, arguments.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or open_session(f"hireloom {arguments.command}")
    try:
        with scratch_folder(spark):
            arguments.action(spark, arguments)
    except (FileNotFoundError, RejectedRecords, UnreadableSource) as error:
        log.error("%s", error)
        return 1
    return 0


def _print_queries() -> None:
    for name in catalog.QUERIES:
        defaults = "".join(
            f" [{parameter}={value}]"
            for parameter, value in catalog.parameters(name).items()
        )
        print(f"{name}: {catalog.summary(name)}{defaults}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """load a delivery, answer the standing questions, build the warehouse and check quality"""
    load = Load(
        arguments.delivery,
        arguments.load_time or datetime.now(UTC),
        arguments.sources,
        arguments.strict,
    )
    NightlyRun(spark, load, arguments.root).run(arguments.stages)


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """finish a load that stopped"""
    if loaded := resume_ingest(spark, arguments.root):
        build_load_report(loaded).show(truncate=False)
    else:
        log.info("No load is unfinished")


def _adopt(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """start an installation from existing raw_*.parquet files, without copying them"""
    register_raw_files(spark, arguments.data, arguments.root)
    if arguments.refile_events:
        refile_events(spark, arguments.root)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """run a report, check, estimate or model"""
    _output_result(arguments.query(spark, arguments.data), arguments)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """run Spark SQL on the raw and warehouse tables"""
    register_views(spark, arguments.root)
    _output_result(spark.sql(arguments.statement), arguments)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """process the files that have arrived in a folder"""
    inbox = Inbox(arguments.inbox, arguments.source_files, arguments.batch_files)
    _output_result(
        run_stream(spark, arguments.name, inbox, arguments.root, arguments.every),
        arguments,
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """upsert the application fact into a relational database"""
    credentials = {
        name: os.environ[key]
        for name, key in CREDENTIAL_VARIABLES.items()
        if key in os.environ
    }
    database = Database(spark, arguments.url, credentials, arguments.connections)
    fact = Table.named(spark, arguments.root.warehouse, FCT_APPLICATIONS.name).read()
    database.upsert(
        fact.select(*FCT_APPLICATIONS.fields), FCT_APPLICATIONS.name, "application_id"
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.explain:
        result.explain("formatted")
    elif arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hireloom", description="Recruiting analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    root = argparse.ArgumentParser(add_help=False)
    root.add_argument(
        "--root", required=True, type=Layout.under, help="the installation's folder"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="a new folder for the whole result as Parquet")
    output.add_argument(
        "--explain",
        action="store_true",
        help="print the plan of the last step in place of rows",
    )
    output.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    def command(action, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=shared
        )
        added.set_defaults(action=action)
        return added

    run = command(_run, root)
    run.add_argument(
        "--delivery", required=True, help="the folder with the source files or tables"
    )
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument("--sources", nargs="+", choices=ALL_SOURCES, default=ALL_SOURCES)
    run.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="the time to stamp rows with (default: now)",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record before writing anything",
    )

    command(_resume, root)
    adopt = command(_adopt, root)
    adopt.add_argument("--data", required=True, help="the folder with the files")
    adopt.add_argument(
        "--refile-events",
        action="store_true",
        help="copy the events by date, so that loads read fewer",
    )

    commands.add_parser("list", help="list the queries")
    query = command(_query, output)
    query.add_argument(
        "name", choices=catalog.QUERIES, metavar="name", help="see the command 'list'"
    )
    query.add_argument(
        "--data", required=True, help="the folder with the raw tables or the delivery"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="may be repeated",
    )

    command(_sql, root, output).add_argument("statement")

    stream = command(_stream, root, output)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder that files arrive in"
    )
    stream.add_argument(
        "--source-files",
        action="store_true",
        help="they are JSON or JSON Lines, not Parquet",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--batch-files", type=int, help="the most files to take into one micro-batch"
    )

    publish = command(_publish, root)
    publish.add_argument("--url", required=True, help="the JDBC address")
    publish.add_argument("--connections", type=int, default=Database.connections)
    return parser
