"""Run the pipeline, incremental updates, streaming jobs and queries from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators.versions import snapshot_diff
from hydrospark.plans import intake, late_rain, medallion
from hydrospark.plans.network import Network
from hydrospark.queries import get_all_queries
from hydrospark.session import build_session
from hydrospark.sources.bulletins import read_bulletins
from hydrospark.sources.csv_files import SingleSite
from hydrospark.sources.warehouse import Warehouse
from hydrospark.streaming.jobs import JOBS, create_job


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result to Parquet or show the first rows."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig()
    logging.getLogger("hydrospark").setLevel(logging.INFO)
    result = arguments.run(build_session(arguments.master), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _run_pipeline_command(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load sample and gauge CSV files into bronze, silver and gold, then reconcile row counts."""
    warehouse = Warehouse(spark, arguments.warehouse, arguments.prefix)
    comments = spark.read.parquet(arguments.comments) if arguments.comments else None
    site = stations = None
    if arguments.station:
        site = SingleSite(arguments.site_id, arguments.station)
        stations = [arguments.station]
    sources = arguments.sheets, arguments.gauges
    medallion.run_pipeline(
        warehouse, *sources, comments, site, stations, arguments.all_columns
    )
    return medallion.row_account(warehouse)


def _run_versions_command(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """List the stored sample sheet versions, or diff one against the previous version."""
    store = medallion.sample_versions(
        Warehouse(spark, arguments.warehouse, arguments.prefix)
    )
    if arguments.changes_of is None:
        return store.log().orderBy("load_id")
    return snapshot_diff(
        store.read(arguments.changes_of - 1), store.read(arguments.changes_of)
    )


def _run_bulletins_command(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Upsert newly delivered gauge files into silver and gold, and list the changed samples."""
    warehouse = Warehouse(spark, arguments.warehouse, arguments.prefix)
    lines = intake.ingest_bulletins(
        warehouse, read_bulletins(spark, arguments.delivery)
    )
    return late_rain.refresh_gold(
        warehouse, late_rain.upsert_daily_rainfall(warehouse, lines)
    )


def _run_stream_command(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Resume a streaming job from its state directory."""
    job, sources = create_job(
        arguments.job, Network(spark, arguments.data), arguments.folder
    )
    job.start(*sources, every=arguments.every).awaitTermination()
    return job.result()


def _run_query_command(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a built-in query on a directory of source tables."""
    return get_all_queries()[arguments.name](spark, arguments.data)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hydrospark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        return subparser

    pipeline = add_command("pipeline", _run_pipeline_command)
    bulletins = add_command("bulletins", _run_bulletins_command)
    versions = add_command("versions", _run_versions_command)
    for warehouse_parser in (pipeline, bulletins, versions):
        warehouse_parser.add_argument(
            "--warehouse", required=True, help="root folder of the three layers"
        )
        warehouse_parser.add_argument(
            "--prefix", default="", help="prefix of the layers' schema names"
        )
    pipeline.add_argument("--sheets", required=True, help="sample CSV file or folder")
    pipeline.add_argument(
        "--gauges", required=True, help="folder of data_*.csv gauge files"
    )
    pipeline.add_argument("--comments", help="Parquet table of comment statements")
    pipeline.add_argument(
        "--station", help="the one gauge of a sheet without site and station"
    )
    pipeline.add_argument(
        "--site-id", type=int, default=1, help="the site of such a sheet"
    )
    pipeline.add_argument(
        "--all-columns", action="store_true", help="land every gauge file column"
    )
    versions.add_argument(
        "--changes-of", type=int, metavar="LOAD", help="the version to trace"
    )
    bulletins.add_argument(
        "--delivery", required=True, help="folder of delivered gauge files"
    )

    stream = add_command("stream", _run_stream_command)
    query = add_command("query", _run_query_command)
    for data_parser in (stream, query):
        data_parser.add_argument(
            "--data", required=True, help="folder of Parquet source tables"
        )
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--folder", required=True, help="where the job keeps tables and progress"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    return parser
