"""Command-line interface: ``python -m spokehouse <command> --option value ...``.

Each job and report is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timezone
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import Column, DataFrame, SparkSession

from spokehouse.jobs import (
    banking,
    bulk_load,
    customer_files,
    customer_history,
    customer_merge,
    databases,
    discovery,
    exchange_rates,
    layouts,
    loyalty,
    maintenance,
    market,
    quality,
    related_deletes,
    retail_warehouse,
    revenue_summary,
    star,
    taxi,
    turnover,
    weather,
    workload_views,
    year_close,
)
from spokehouse.operators.constraints import ConstraintViolation, RowCountMismatch
from spokehouse.registry import get_all_queries
from spokehouse.reports import ad_hoc
from spokehouse.session import build_session
from spokehouse.sources.database import Database
from spokehouse.sources.formats import FORMATS
from spokehouse.sources.keyed import read_rows
from spokehouse.sources.landing import LandingZone
from spokehouse.streaming import arrivals, change_capture, prices, sensors, ticks

JOBS = (
    retail_warehouse.load_retail_warehouse,
    quality.check_retail_tables,
    star.build_sales_star,
    revenue_summary.refresh_revenue_summary,
    year_close.close_years,
    layouts.arrange_by_brand,
    layouts.look_up_brand,
    layouts.arrange_by_date,
    layouts.look_up_dates,
    layouts.arrange_unshipped,
    layouts.look_up_backlog,
    maintenance.store_table,
    maintenance.compact_table,
    maintenance.mark_down_products,
    maintenance.purge_orders,
    maintenance.truncate_orders,
    maintenance.merge_month_of_sales,
    maintenance.add_ship_date_rule,
    maintenance.insert_orders,
    loyalty.insert_cards,
    loyalty.insert_card_batches,
    loyalty.change_cards,
    loyalty.delete_customers,
    related_deletes.store_related_tables,
    related_deletes.delete_related_rows,
    customer_merge.merge_customer_records,
    workload_views.publish_workload_views,
    customer_files.clean_customer_extract,
    customer_files.export_table,
    customer_history.update_current_customers,
    customer_history.update_customer_history,
    customer_history.snapshot_addresses,
    customer_history.restore_customers,
    banking.build_banking_marts,
    banking.store_daily_totals,
    banking.backfill_daily_totals,
    bulk_load.stage_files,
    bulk_load.load_staged_files,
    discovery.crawl_csv,
    discovery.crawl_json,
    weather.load_weather,
    exchange_rates.load_exchange_rates,
    taxi.refine_trips,
    market.build_market_summary,
    turnover.store_turnover,
    databases.load_trips,
    databases.extract_table,
    databases.export_companies,
    prices.ingest_price_files,
    prices.publish_prices,
    ticks.consume_ticks,
    ticks.keep_price_bars,
    sensors.keep_sensor_statistics,
    sensors.count_sensor_messages,
    change_capture.replicate_customers,
    change_capture.capture_customer_changes,
    arrivals.react_to_arrivals,
)

# Parameter types that are passed as a path or URL and loaded once the SparkSession exists.
_ARGUMENT_LOADERS = {
    DataFrame: read_rows,
    LandingZone: LandingZone,
    Database: Database.at,
}
_ARGUMENT_HELP = {
    DataFrame: "a Parquet path or a stored table",
    LandingZone: "the root folder of a landing zone",
    Database: "a JDBC address",
    date: "yyyy-mm-dd",
    datetime: "an ISO time, in UTC unless it has an offset",
}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: Any
) -> None:
    option_kwargs: dict[str, Any] = {}
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) is Sequence:
        (param_type,), option_kwargs["nargs"] = get_args(param_type), "*"
    elif get_origin(param_type) is Mapping:
        param_type, option_kwargs["nargs"], option_kwargs["metavar"] = (
            _pair,
            "*",
            "NAME=VALUE",
        )
    if param_type is bool:
        option_kwargs["action"] = argparse.BooleanOptionalAction
    elif param_type not in _ARGUMENT_LOADERS:
        option_kwargs["type"] = {date: date.fromisoformat, datetime: _instant}.get(
            param_type, param_type
        )
    help_text = _ARGUMENT_HELP.get(param_type, "")
    if parameter.default is parameter.empty:
        option_kwargs.update(required=True, help=help_text)
    else:
        option_kwargs.update(
            default=parameter.default,
            help=f"{help_text} (default: %(default)s)".strip(),
        )
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option_kwargs)


def _is_cli_option_type(param_type: Any) -> bool:
    """Return whether a type can be a CLI option. Column and config dataclass parameters keep their defaults."""
    is_code_only = (
        Column in (param_type, *get_args(param_type))
        or is_dataclass(param_type)
        and param_type not in _ARGUMENT_LOADERS
    )
    return param_type is not SparkSession and not is_code_only


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function (default: all jobs and reports) and an option per parameter."""
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Run a job or a report."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--save",
        help="write the whole result to this new folder instead of showing its start",
    )
    parser.add_argument("--save-as", choices=FORMATS, default="parquet")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions or (*JOBS, ad_hoc.query, *get_all_queries().values()):
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=docstring
        )
        subparser.set_defaults(function=function)
        type_hints = get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            if _is_cli_option_type(type_hints[parameter.name]):
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _run_command(
    spark: SparkSession, function: Callable, options: argparse.Namespace
) -> Any:
    type_hints, kwargs = get_type_hints(function), {}
    for name, parameter in inspect.signature(function).parameters.items():
        value = (
            spark
            if type_hints[name] is SparkSession
            else getattr(options, name, parameter.default)
        )
        kwargs[name] = (
            _ARGUMENT_LOADERS[type_hints[name]](spark, value)
            if type_hints[name] in _ARGUMENT_LOADERS
            else value
        )
    return function(**kwargs)


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> int:
    """Run one command and return its exit code: 1 if a data quality check fails, otherwise 0."""
    options = build_parser(functions).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    try:
        result = _run_command(build_session(options.master), options.function, options)
    except (ConstraintViolation, RowCountMismatch, bulk_load.BadRecord) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and options.save:
        FORMATS[options.save_as].writer(result).save(options.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)
    return 0
