"""Command-line interface. See ``python -m spendloom --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendloom.errors import SpendloomError
from spendloom.plans import runs, silver, star_reports
from spendloom.queries import (
    catalog,
    folders,
    gold,
    history,
    loads,
    profiles,
    reports,
    star,
    streams,
)
from spendloom.runtime import build_session
from spendloom.sources.landing import read_records
from spendloom.sources.warehouse import Warehouse
from spendloom.streaming.new_files import ingest_new_files

_OPTION_HELP = {
    "out_dir": "the root of the warehouse; by default a new folder under spark.checkpoint.dir",
    "strict": "publish nothing if any row is rejected",
    "rediscover": "build the resource map again instead of using the saved one",
    "separator": "the field separator of the dictionary",
    "url": "the JDBC URL of the target database",
    "table": "the name of the target table",
    "mode": "replace or append",
}


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`spendloom.queries`, keyed by name."""
    return {
        name: member
        for module in (
            folders,
            loads,
            profiles,
            gold,
            star,
            history,
            reports,
            catalog,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or save its result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    try:
        result = command(build_session(), **options)
    except SpendloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(40, truncate=48)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendloom", description="Load, reshape and audit budget extracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load_parser = subparsers.add_parser(
        "load", help="take a folder of CSV files through one of the routes"
    )
    load_parser.add_argument("route", choices=["gold", "silver", "star"])
    load_parser.add_argument(
        "source", help="a folder of CSV files, or a record table ending in .parquet"
    )
    load_parser.add_argument("out_dir", help="the root of the warehouse")
    load_parser.add_argument(
        "--prefix",
        default="",
        help="load only the files whose relative path starts like this",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help=_OPTION_HELP["strict"]
    )
    load_parser.add_argument(
        "--rebuild", action="store_true", help="do not resume from finished stages"
    )
    load_parser.set_defaults(command=_load)

    watch_parser = subparsers.add_parser(
        "watch", help="append newly landed CSV files to bronze"
    )
    watch_parser.add_argument("landing", help="the folder to watch")
    watch_parser.add_argument("out_dir", help="the root of the warehouse")
    watch_parser.add_argument(
        "--interval",
        help="keep looking this often, such as '10 minutes', instead of once",
    )
    watch_parser.set_defaults(command=_watch)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the folders that a stream has appended to a dataset"
    )
    compact_parser.add_argument("out_dir", help="the root of the warehouse")
    compact_parser.add_argument(
        "dataset", help="the dataset, whose stream must be stopped"
    )
    compact_parser.set_defaults(command=_compact)

    query_parser = subparsers.add_parser(
        "query", help="run a named job or report on a data folder"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query_fn in get_queries().items():
        doc = inspect.getdoc(query_fn)
        _add_query_arguments(
            query_subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            ),
            query_fn,
        )
    return parser


def _add_query_arguments(
    parser: argparse.ArgumentParser, query_fn: Callable[..., DataFrame]
) -> None:
    """Expose each optional parameter of a query as a command-line option."""
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    for name, parameter in list(inspect.signature(query_fn).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        help_text = _OPTION_HELP.get(name)
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            parser.add_argument(
                flag,
                default=default,
                type=str if default is None else type(default),
                help=help_text,
            )
    parser.set_defaults(command=query_fn)


def _load(
    spark: SparkSession,
    route: str,
    source: str,
    out_dir: str,
    prefix: str,
    strict: bool,
    rebuild: bool,
) -> DataFrame:
    warehouse = Warehouse(spark, out_dir)
    if route == "silver":
        return silver.load_silver_by_file(
            read_records(spark, source, prefix), warehouse, strict=strict
        )
    if route == "star":
        star_schema = runs.run_star_route(
            source, warehouse, prefix=prefix, strict=strict, resume=not rebuild
        )
        return star_reports.totals_by_type_and_year(star_schema.fact)
    runs.run_staged_route(
        source, warehouse, prefix=prefix, strict=strict, resume=not rebuild
    )
    return warehouse.read(runs.GOLD_AUDIT)


def _watch(
    spark: SparkSession, landing: str, out_dir: str, interval: str | None
) -> None:
    ingest_new_files(
        landing, Warehouse(spark, out_dir), interval=interval
    ).awaitTermination()


def _compact(spark: SparkSession, out_dir: str, dataset: str) -> None:
    warehouse = Warehouse(spark, out_dir)
    warehouse.require(dataset)
    warehouse.compact(dataset)
    print("No longer needed:", *warehouse.superseded(dataset), sep="\n")
