"""Load, warehouse and analyse epidemic case reports. A failed stage ends the command with an error."""

import argparse
import datetime as dt
import inspect
import logging
import os
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casemart.functions.keys import exact_location_key
from casemart.operators.star import StarSchemaBuilder
from casemart.plans.warehouse.daily import refresh_for_day
from casemart.plans.warehouse.integrity import check_integrity
from casemart.plans.warehouse.refresh import refresh, refresh_from_files
from casemart.plans.warehouse.reports import get_map_markers
from casemart.queries import all_queries
from casemart.schemas import FILE_SCHEMAS
from casemart.session import build_session
from casemart.sources.csv_files import read_lines, write_csv
from casemart.sources.database import Database
from casemart.sources.lake import Lake
from casemart.sources.warehouse import Warehouse
from casemart.streaming.files import FileLoader
from casemart.streaming.runner import Pace

PASSWORD_ENV_VAR = "CASEMART_SOURCE_PASSWORD"
_PARSERS = {int: int, float: float, str: str, dt.date: dt.date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to ``--output``."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    result = args.run(build_session(settings=dict(args.conf)), args)
    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.output_format == "csv":
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stages = (
        _source_database(spark, args),
        Lake(spark, args.lake),
        _warehouse(spark, args),
    )
    if args.day:
        return _format_table_counts(
            refresh_for_day(
                args.day, *stages, args.retries, args.retry_delay, _star(args)
            ),
            args,
        )
    return _format_table_counts(refresh(*stages, _star(args)), args)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_lines(spark, args.reports), read_lines(spark, args.countries)
    database = _source_database(spark, args) if args.source_url else None
    stages = args.staging, Lake(spark, args.lake), _warehouse(spark, args)
    return _format_table_counts(
        refresh_from_files(*lines, *stages, database, _star(args)), args
    )


def _spread_map(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return get_map_markers(Warehouse(spark, args.database, args.warehouse_dir))


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return check_integrity(Warehouse(spark, args.database, args.warehouse_dir))


def _import_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        Lake(spark, args.lake)
        .replace(args.table, read_lines(spark, args.files))
        .groupBy("file_name")
        .count()
    )


def _watch_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    loader = FileLoader(spark, args.out_dir)
    loader.load(args.landing, _trigger_config(args))
    return loader.ledger()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, args.database).sql(args.text, dict(args.arg))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query_kwargs = {
        p.name: _trigger_config(args) if p.annotation is Pace else getattr(args, p.name)
        for p in _query_parameters(args.query)
    }
    return args.query(spark, args.lake, **query_kwargs)


def _source_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    options = dict(args.source_option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(
        spark, args.source_url, options, dict(args.source_table), args.connections
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.database,
        args.warehouse_dir,
        args.table_format,
        args.files_per_table,
    )


def _star(args: argparse.Namespace) -> StarSchemaBuilder:
    return (
        StarSchemaBuilder(exact_location_key)
        if args.exact_locations
        else StarSchemaBuilder()
    )


def _format_table_counts(counts: DataFrame, args: argparse.Namespace) -> DataFrame:
    return counts.drop("key_count") if args.skip_key_counts else counts


def _trigger_config(args: argparse.Namespace) -> Pace:
    return Pace(args.files_per_batch, args.every)


def _query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    command = _add_command(
        subparsers,
        "refresh",
        _refresh,
        "Load a source database into the lake and the warehouse.",
    )
    _add_database_args(command, "JDBC URL of the source", required=True)
    command.add_argument(
        "--day",
        type=dt.date.fromisoformat,
        help="run as this day's refresh: logged and in order",
    )
    command.add_argument(
        "--retries", type=int, default=1, help="further attempts of a day's refresh"
    )
    command.add_argument(
        "--retry-delay", type=float, default=300, help="seconds between attempts"
    )
    _add_destination_args(command)

    command = _add_command(
        subparsers,
        "load-files",
        _load_files,
        "Load published CSV files into lake and warehouse.",
    )
    command.add_argument(
        "--reports", required=True, help="file or folder of report files"
    )
    command.add_argument(
        "--countries", required=True, help="file or folder of country files"
    )
    command.add_argument(
        "--staging",
        required=True,
        help="folder for cleaned files, typed tables and quarantine",
    )
    _add_database_args(
        command,
        "JDBC URL of a database in which to recreate the typed tables",
        required=False,
    )
    _add_destination_args(command)

    command = _add_command(
        subparsers,
        "import-lines",
        _import_lines,
        "Keep CSV files in the lake, line by line.",
    )
    command.add_argument("table", choices=list(FILE_SCHEMAS))
    command.add_argument("files", help="file or folder")
    command.add_argument("--lake", required=True)

    command = _add_command(
        subparsers,
        "watch-files",
        _watch_files,
        "Load cleaned CSV files as they land in a folder.",
    )
    command.add_argument("landing", help="the folder to watch")
    command.add_argument(
        "--out-dir", required=True, help="folder for the checkpoint and the tables"
    )
    _add_trigger_args(command)

    command = _add_command(
        subparsers, "sql", _sql, "Run SQL against the warehouse's tables."
    )
    command.add_argument("text")
    command.add_argument("--database", required=True)
    _add_key_value_option(command, "--arg", "the value of a :name marker")

    _add_warehouse_args(
        _add_command(
            subparsers,
            "spread-map",
            _spread_map,
            "Read the map's markers from a warehouse.",
        )
    )
    _add_warehouse_args(
        _add_command(
            subparsers,
            "check",
            _check,
            "Check that a warehouse's tables belong together.",
        )
    )

    query_parser = subparsers.add_parser(
        "query", help="Run a named query or job on a lake."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        _add_query(query_subparsers, name, query)
    return parser


def _add_command(
    subparsers, name: str, handler: Callable, description: str
) -> argparse.ArgumentParser:
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(run=handler)
    _add_key_value_option(command, "--conf", "a Spark setting")
    command.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    command.add_argument(
        "--output", help="write the result to this new folder instead of printing it"
    )
    command.add_argument(
        "--output-format", choices=["parquet", "csv"], default="parquet"
    )
    return command


def _add_query(subparsers, name: str, query: Callable) -> None:
    """Register a query subcommand, exposing each optional parameter as an option of the same name."""
    command = _add_command(subparsers, name, _query, inspect.getdoc(query))
    command.set_defaults(query=query)
    command.add_argument("--lake", required=True)
    for param in _query_parameters(query):
        if param.annotation is Pace:
            _add_trigger_args(command)
        else:
            param_type, *_ = typing.get_args(param.annotation) or [param.annotation]
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_PARSERS[param_type],
                default=param.default,
            )


def _add_database_args(
    command: argparse.ArgumentParser, help_text: str, required: bool
) -> None:
    command.add_argument(
        "--source-url",
        required=required,
        help=f"{help_text}; the password is ${PASSWORD_ENV_VAR}",
    )
    _add_key_value_option(command, "--source-option", "a JDBC option, such as user=etl")
    _add_key_value_option(
        command,
        "--source-table",
        "the database's own name of a table, such as observations=reports",
    )
    command.add_argument(
        "--connections", type=int, default=8, help="the most to hold at once per table"
    )


def _add_warehouse_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--database", required=True, help="the warehouse's database in the catalog"
    )
    command.add_argument(
        "--warehouse-dir", help="folder of its tables; by default the catalog decides"
    )


def _add_destination_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--lake", required=True, help="folder of the Parquet lake")
    _add_warehouse_args(command)
    command.add_argument(
        "--exact-locations",
        action="store_true",
        help="use location keys that cannot collide",
    )
    command.add_argument(
        "--skip-key-counts",
        action="store_true",
        help="report rows only, which needs no shuffle",
    )
    command.add_argument(
        "--table-format", default="parquet", help="parquet, orc or hive"
    )
    command.add_argument("--files-per-table", type=int)


def _add_trigger_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )


def _add_key_value_option(
    command: argparse.ArgumentParser, option: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    command.add_argument(
        option,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )
