"""Run the marketplace jobs from a command line or a scheduler."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallwise.errors import InputError
from stallwise.plans.analysis import full_analysis_run
from stallwise.plans.catalogue import discover_table_jobs
from stallwise.plans.erasure import erase_buyers, audit_stored_orders, store_marketplace
from stallwise.plans.ingest import load_csv_tables
from stallwise.plans.refresh import INCREMENTAL_TABLES, SalesFactRefresh
from stallwise.schemas import EXPORT_SCHEMAS
from stallwise.session import build_session
from stallwise.sources.exports import CsvExports
from stallwise.sources.files import read_boundaries
from stallwise.sources.filesystem import FileSystem
from stallwise.sources.marketplace import Marketplace, get_table_path
from stallwise.sources.store import Warehouse
from stallwise.streaming import jobs
from stallwise.streaming.arrivals import stream_file_paths, read_raw_stream
from stallwise.streaming.sinks import StreamOutput

# Streaming job launchers by name. ``read`` returns the input stream for a table.
_STREAMING_JOBS = {
    "ingest_orders": lambda read, market, out: jobs.ingest_orders(
        read("market_orders"), out
    ),
    "order_lines": lambda read, market, out: jobs.stream_order_lines(
        read("market_orders"), read("order_items"), out
    ),
    "daily_items": lambda read, market, out: jobs.stream_daily_items(
        read("order_items"), out
    ),
    "daypart_orders": lambda read, market, out: jobs.stream_daypart_orders(
        read("market_orders"), out
    ),
    "order_heat": lambda read, market, out: jobs.order_heat(
        read("market_orders"), market, out
    ),
    "latest_review": lambda read, market, out: jobs.stream_latest_review(
        read("order_reviews"), out
    ),
    "word_counts": lambda read, market, out: jobs.stream_word_counts(
        read("order_reviews"), market.stop_words, out
    ),
    "category_scores": lambda read, market, out: jobs.stream_category_scores(
        read("order_reviews"), market, out
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 2 on invalid input."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_table_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        options.run(build_session(options.master), options).show(
            options.show, truncate=60
        )
    except InputError as error:
        print(f"stallwise: {error}", file=sys.stderr)
        return 2
    return 0


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run the whole analysis on CSV exports; running it again resumes it"""
    boundaries = read_boundaries(spark, options.boundaries, options.boundaries_key)
    stop_words = spark.read.parquet(options.stop_words) if options.stop_words else None
    return full_analysis_run(
        spark, _exports_from_options(options), options.output, boundaries, stop_words
    )


def _load_exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """store CSV exports as typed tables"""
    return load_csv_tables(
        spark, _exports_from_options(options), options.output, options.strict
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run one job on a folder of tables"""
    job = discover_table_jobs()[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, options.data, output_dir=options.output)
    result = job(spark, options.data)
    return (
        Warehouse(spark, options.output).store(options.job, result)
        if options.output
        else result
    )


def _refresh_sales_fact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """merge a delivery of new rows into the stored sales fact"""
    fs = FileSystem(spark, options.delivery)
    available_tables = [
        name
        for name in INCREMENTAL_TABLES
        if fs.glob(get_table_path(options.delivery, name))
    ]
    if not available_tables:
        raise InputError(
            f"{options.delivery} holds none of: {', '.join(INCREMENTAL_TABLES)}"
        )
    dimensions, batch = (
        Marketplace.from_folder(spark, folder, undeclared=True)
        for folder in (options.data, options.delivery)
    )
    refresh = SalesFactRefresh(spark, dimensions, options.output)
    refresh.apply(options.id, batch.raw_tables(available_tables))
    return refresh.fact.read()


def _apply_dimension_changes(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """bring the stored sales fact in line with changed sellers, products and translations"""
    old_dimensions, new_dimensions = (
        Marketplace.from_folder(spark, folder, undeclared=True)
        for folder in (options.before, options.data)
    )
    refresh = SalesFactRefresh(spark, old_dimensions, options.output)
    refresh.change_catalogue(options.id, new_dimensions)
    return refresh.fact.read()


def _store_tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """store copies of the raw tables together with both facts"""
    warehouse = Warehouse(spark, options.output)
    store_marketplace(Marketplace.from_folder(spark, options.data), warehouse)
    return audit_stored_orders(warehouse)


def _erase_buyers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """erase buyers from what 'store' wrote, and name the old folders that have to go"""
    warehouse = Warehouse(spark, options.output)
    erase_buyers(warehouse, spark.read.parquet(options.buyers))
    return audit_stored_orders(warehouse)


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """keep a table current while files arrive"""

    def read_stream(table: str) -> DataFrame:
        folder = f"{options.arrivals}/{table}"
        return read_raw_stream(
            spark,
            folder,
            table,
            options.format,
            options.files_per_batch,
            not options.single_line,
        )

    market = Marketplace.from_folder(spark, options.data or options.arrivals)
    return _STREAMING_JOBS[options.job](
        read_stream, market, StreamOutput(options.output, options.every)
    ).wait()


def _stream_csv_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """load the CSV files of one export as they arrive, and set broken records aside"""
    files = stream_file_paths(spark, options.arrivals, options.files_per_batch)
    output = StreamOutput(options.output, options.every)
    return jobs.ingest_exports(files, options.table, output).wait()


def _exports_from_options(options: argparse.Namespace) -> CsvExports:
    return CsvExports(options.input, dict(options.file), options.number_orders)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' knows")

    def add_command(name: str, handler, output_required: bool = True):
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=output_required, help="folder of stored tables"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        return subparser.add_argument

    add_analyse_arg = add_command("analyse", _run_analysis)
    add_load_arg = add_command("load", _load_exports)
    for add_arg in (add_analyse_arg, add_load_arg):
        add_arg("--input", required=True, help="folder of the nine CSV exports")
        add_arg(
            "--file",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "NAME"),
            help="file name or pattern of an export that isn't called <table>.csv",
        )
        add_arg(
            "--number-orders",
            action="store_true",
            help="derive file_row from the files",
        )
    add_analyse_arg(
        "--boundaries", required=True, help="Parquet table of state outlines"
    )
    add_analyse_arg(
        "--boundaries-key", default="sigla", help="its column with the state code"
    )
    add_analyse_arg(
        "--stop-words", help="Parquet table of words; default: Spark's Portuguese list"
    )
    add_load_arg(
        "--strict",
        action="store_true",
        help="fail on broken records or unreadable text",
    )

    add_run_arg = add_command("run", _run_job, output_required=False)
    add_run_arg(
        "job", choices=discover_table_jobs(), metavar="JOB", help="a name from 'list'"
    )
    add_run_arg("--data", required=True, help="folder of tables")

    add_refresh_arg = add_command("refresh", _refresh_sales_fact)
    add_refresh_arg(
        "--data",
        required=True,
        help="folder with the sellers, products and translations",
    )
    add_refresh_arg(
        "--delivery", required=True, help="folder with the new rows, as <table>.parquet"
    )
    add_refresh_arg(
        "--id", required=True, help="the delivery's name; each is applied once"
    )

    add_recatalogue_arg = add_command("recatalogue", _apply_dimension_changes)
    add_recatalogue_arg(
        "--before",
        required=True,
        help="folder with the catalogue that the fact shows now",
    )
    add_recatalogue_arg("--data", required=True, help="folder with the new catalogue")
    add_recatalogue_arg(
        "--id", required=True, help="the name of the change; each is applied once"
    )

    add_command("store", _store_tables)(
        "--data", required=True, help="folder of tables"
    )
    add_command("erase", _erase_buyers)(
        "--buyers", required=True, help="Parquet table of customer_unique_id"
    )

    add_stream_arg = add_command("stream", _run_streaming_job)
    add_stream_arg("job", choices=_STREAMING_JOBS)
    add_stream_arg(
        "--arrivals",
        required=True,
        help="folder in whose <table>/ subfolders files arrive",
    )
    add_stream_arg(
        "--data", help="folder of the tables that stand still; default: the same folder"
    )
    add_stream_arg("--format", choices=["parquet", "csv"], default="parquet")
    add_stream_arg(
        "--single-line",
        action="store_true",
        help="split CSV files; no value has a line break",
    )

    add_follow_arg = add_command("follow", _stream_csv_export)
    add_follow_arg("table", choices=EXPORT_SCHEMAS)
    add_follow_arg(
        "--arrivals", required=True, help="folder in which the CSV files arrive"
    )
    for add_arg in (add_stream_arg, add_follow_arg):
        add_arg("--files-per-batch", type=int, metavar="N")
        add_arg(
            "--every",
            help="such as '1 minute'; default: work off what is there and end",
        )
    return parser
