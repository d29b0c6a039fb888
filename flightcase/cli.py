"""Load, maintain and query a warehouse of flights and county case counts."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flightcase.plans.loading.full import load_folder, table_summary
from flightcase.plans.loading.profiles import PROFILES
from flightcase.plans.loading.screening import RejectedLinesError
from flightcase.plans.maintenance.deliveries import (
    append_folder,
    merge_folder,
    stage_folder,
)
from flightcase.plans.reports.summaries import export_summaries
from flightcase.queries import all_queries
from flightcase.schemas import INPUT_FIELDS, QUARANTINE_TABLES, STAR_TABLES
from flightcase.session import start_session
from flightcase.sources.delivery import Inputs, AmbiguousInputError
from flightcase.sources.tables import read_table
from flightcase.sources.views import temporary_views
from flightcase.sources.warehouse import Warehouse
from flightcase.workspace import release_all


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from ``spark-submit`` or its defaults file."""
    arguments = _parser().parse_args(argv)
    if arguments.command == "list":
        _list_queries()
        return
    spark = start_session()
    spark.sparkContext.setLogLevel(arguments.log_level)
    try:
        arguments.run(spark, arguments)
    except (
        AnalysisException,
        FileNotFoundError,
        RejectedLinesError,
        AmbiguousInputError,
    ) as error:
        sys.exit(f"flightcase: {error}")
    finally:
        release_all(spark)


def _list_queries() -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:37}{inspect.getdoc(query).splitlines()[0]}")


def _resolve_inputs(arguments: argparse.Namespace) -> Inputs:
    input_paths = {
        name: paths for name in INPUT_FIELDS if (paths := getattr(arguments, name))
    }
    if bool(input_paths) == bool(arguments.input_dir):
        raise AmbiguousInputError("Give either a delivery folder or a path per input.")
    return input_paths or arguments.input_dir


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    profile = PROFILES[arguments.profile]
    load_folder(
        warehouse, _resolve_inputs(arguments), profile, arguments.fail_on_rejection
    )
    table_summary(warehouse).show()


def _stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    stage_folder(Warehouse(spark, arguments.warehouse), _resolve_inputs(arguments))


def _append(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    append_folder(warehouse, _resolve_inputs(arguments), arguments.name)
    table_summary(warehouse).show()


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    merge_folder(warehouse, _resolve_inputs(arguments))
    table_summary(warehouse).show()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(all_queries()[arguments.name](spark, arguments.data_dir), arguments)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = {name: read_table(spark, arguments.data_dir, name) for name in STAR_TABLES}
    warehouse = Warehouse(spark, arguments.data_dir)
    tables |= {name: warehouse.read(name) for name in QUARANTINE_TABLES}
    with temporary_views(spark, tables, prefix=""):
        _output_result(spark.sql(arguments.statement), arguments)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table_reader = partial(read_table, spark, arguments.data_dir)
    print(
        *export_summaries(spark, table_reader, arguments.output_dir).values(), sep="\n"
    )


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightcase", description=__doc__)
    parser.add_argument(
        "--log-level", choices=("ERROR", "WARN", "INFO"), default="ERROR"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "input_dir", nargs="?", help="folder with lookups/, flights/ and cases/"
    )
    input_args.add_argument("warehouse", help="folder of the warehouse")
    for name in INPUT_FIELDS:
        input_args.add_argument(
            f"--{name}", nargs="+", metavar="PATH", help="files or folders"
        )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print otherwise"
    )

    load = commands.add_parser(
        "load", parents=[input_args], help="replace the warehouse"
    )
    load.add_argument("--profile", choices=PROFILES, default="bulk")
    load.add_argument(
        "--fail-on-rejection", action="store_true", help="accept no bad line"
    )
    load.set_defaults(run=_load)

    stage = commands.add_parser(
        "stage", parents=[input_args], help="save a delivery for audits"
    )
    stage.set_defaults(run=_stage)

    append = commands.add_parser("append", parents=[input_args], help="add a delivery")
    append.add_argument(
        "--name", required=True, help="a delivery of this name is added once"
    )
    append.set_defaults(run=_append)

    merge = commands.add_parser("merge", parents=[input_args], help="upsert a delivery")
    merge.set_defaults(run=_merge)

    commands.add_parser("list", help="list the queries")

    query = commands.add_parser("query", parents=[output_args], help="run a query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir", help="a warehouse, or a folder of <table>.parquet")
    query.set_defaults(run=_query)

    sql = commands.add_parser(
        "sql", parents=[output_args], help="run Spark SQL on the stored tables"
    )
    sql.add_argument("statement")
    sql.add_argument("data_dir")
    sql.set_defaults(run=_sql)

    export = commands.add_parser("export", help="save the five summaries as CSV files")
    export.add_argument("data_dir")
    export.add_argument("output_dir")
    export.set_defaults(run=_export)
    return parser
