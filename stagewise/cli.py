"""Command-line interface: refresh the warehouse, rebuild a table from SQL, show the dashboard or run a query."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stagewise import plans
from stagewise.analytics.panels import open_dashboard
from stagewise.analytics.selections import Selection
from stagewise.analytics.validation import ValidationError
from stagewise.jobs.exports import export_detail
from stagewise.jobs.materialize import materialize
from stagewise.jobs.refresh import RAW_LOGS_TABLE, RAW_ORDERS_TABLE, full_refresh
from stagewise.session import get_spark
from stagewise.sources.feeds import FeedFormat, MissingColumnError
from stagewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status: 1 for a missing input or column, or a failed validation."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "save", None) and not options.warehouse:
        parser.error("--save needs --warehouse")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stagewise").setLevel(logging.INFO)
    try:
        options.run(spark or get_spark(), options)
    except (FileNotFoundError, MissingColumnError, ValidationError) as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    feed_format = FeedFormat(
        options.lenient or options.exact_spelling,
        options.exact_spelling,
        not options.single_line,
    )
    full_refresh(
        Warehouse(spark, options.warehouse), options.orders, options.logs, feed_format
    )


def _locate(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    print(
        *(
            warehouse.superseded(options.name)
            if options.superseded
            else [warehouse.location(options.name)]
        ),
        sep="\n",
    )


def _materialize(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    inputs = {name: warehouse.read(name) for name in (RAW_ORDERS_TABLE, RAW_LOGS_TABLE)}
    materialize(warehouse, options.table, options.sql, **inputs)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    selection = Selection(
        options.regions,
        options.priorities,
        options.teams,
        options.date_from,
        options.date_to,
    )
    dashboard = open_dashboard(warehouse, selection)
    for name, panel in dashboard.panels().items():
        print(name)
        panel.show(options.rows, truncate=False)
    if options.export:
        export_detail(warehouse, dashboard)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    writes_output = "out_dir" in inspect.signature(query).parameters
    result = query(
        spark, options.data, **({"out_dir": options.warehouse} if writes_output else {})
    )
    if options.save:
        result = (
            Warehouse.at(spark, options.warehouse).replace(options.save, result).rows
        )
    result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stagewise", description="Order fulfillment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="folder of the stored tables and exports",
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh",
        _refresh,
        "load two CSV inputs, rebuild and validate the fact table, export it",
    )
    refresh.add_argument(
        "--orders", required=True, help="CSV file, folder or pattern with the orders"
    )
    refresh.add_argument(
        "--logs", required=True, help="CSV file, folder or pattern with the stage log"
    )
    refresh.add_argument(
        "--lenient",
        action="store_true",
        help="count unreadable values as null instead of failing",
    )
    refresh.add_argument(
        "--exact-spelling",
        action="store_true",
        help="as --lenient, reading only plain spellings",
    )
    refresh.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break: split large files",
    )

    locate = add_command(
        "locate",
        _locate,
        "print the folder with the current files of a table, export or model",
    )
    locate.add_argument("name", help="name of the output, such as fact_csv")
    locate.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders of its older versions instead",
    )

    rebuild = add_command(
        "materialize",
        _materialize,
        "replace a table with a SQL file's query over the raw tables",
    )
    rebuild.add_argument("--table", required=True, help="name of the table to replace")
    rebuild.add_argument("--sql", required=True, help="file with one Spark SQL query")

    dashboard = add_command(
        "dashboard", _dashboard, "show the KPIs, charts and orders of one selection"
    )
    for name in ("regions", "priorities", "teams"):
        dashboard.add_argument(
            f"--{name}", nargs="*", help=f"the {name} to include (default: all)"
        )
    dashboard.add_argument(
        "--date-from", type=date.fromisoformat, help="first order day"
    )
    dashboard.add_argument("--date-to", type=date.fromisoformat, help="last order day")
    dashboard.add_argument(
        "--export", action="store_true", help="also export the selected orders as CSV"
    )

    query = add_command(
        "query",
        _query,
        "run a ready-made query over a folder of Parquet tables",
        needs_warehouse=False,
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--save", metavar="TABLE", help="store the whole result under this name"
    )

    for subparser in (dashboard, query):
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
        )
    return parser
