"""The command line: ``python -m shelfcast COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.execution import create_spark_session
from shelfcast.operators.replenishment import (
    filter_purchase_lines,
    build_reorder_rule,
    service_level_orders,
)
from shelfcast.operators.sales import mask_product_names, daily_totals
from shelfcast.operators.stock import latest_stock
from shelfcast.plans.custom_model import train_and_forecast
from shelfcast.plans.daily_cycle import run_daily_cycle
from shelfcast.plans.deployment import deploy_if_better, refit_products
from shelfcast.plans.forecast_store import ForecastStore, upload_time_now
from shelfcast.plans.inference import run_inference
from shelfcast.plans.nightly_loads import DailyTotals, FeatureStore, split_latest_load
from shelfcast.plans.service import place_orders
from shelfcast.plans.training import run_training
from shelfcast.queries import evaluation, features, inventory, models, sales, service
from shelfcast.sources.order_csv import OrderLayout, ingest_orders
from shelfcast.sources.tables import SCHEMAS, read_at, stream_parquet
from shelfcast.sources.text_lines import stream_lines
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import DEFAULT_SPEC, TEST_DAYS, ModelSpec
from shelfcast.streaming.orders import AcceptedSales, ForecastRefresh, OrderFileTotals
from shelfcast.streaming.requests import RequestService
from shelfcast.streaming.stock import (
    LatestStock,
    LowStockAlerts,
    ReplenishmentRecommendations,
)

REPORTS = {
    name: function
    for module in (sales, features, models, evaluation, service, inventory)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_LOCATION_HELP = {
    "orders": "the stores' CSV exports",
    "lines": "order lines, as Parquet",
    "statuses": "order statuses, as Parquet",
    "readings": "stock readings, as Parquet",
    "requests": "service requests, as Parquet",
    "settings": "purchasing settings per product, as Parquet",
    "model": "the saved model",
    "store": "the forecast store",
    "files": "the forecast CSV files of one upload",
    "data": "a folder with one NAME.parquet per input table",
    "home": "where the job keeps its tables from run to run",
    "table": "a table that one of the jobs keeps",
}


def _layout(args: argparse.Namespace) -> OrderLayout:
    return OrderLayout(args.by_header, tuple(args.timestamp_format or ()))


def take_in(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the typed order table up to date with the exports, and count the rejected lines."""
    intake = ingest_orders(spark, args.orders, args.home, _layout(args))
    return intake.quarantine.groupBy("file_name", "reason").count()


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save the production model, and show its losses."""
    settings = {"spec": args.spec, "test_days": args.test_days, "layout": _layout(args)}
    return run_training(spark, args.orders, args.model, **settings)


def custom_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on order lines under a spec, save the model and publish its forecasts."""
    return train_and_forecast(
        read_at(spark, args.lines, "order_lines"), args.spec, args.home
    )


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the saved model's forecasts for the last day."""
    return run_inference(
        spark, args.orders, args.model, args.home, args.carry_price, _layout(args)
    )


def upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate forecast files and put them in force."""
    error = ForecastStore(spark, args.store, args.spec).upload(args.files, args.at)
    if error:
        raise SystemExit(f"upload refused: {error}")


def daily_cycle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain, forecast, put the forecasts in force and advise orders."""
    settings = (args.spec, args.trigger, args.goal, _layout(args))
    return run_daily_cycle(spark, args.orders, args.readings, args.home, *settings)


def refit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refit the products of the latest load, and save the merged model as the next version."""
    lines = read_at(spark, args.lines, "order_lines")
    _, latest = split_latest_load(lines)
    merged = refit_products(daily_totals(mask_product_names(lines)), latest, args.model)
    return merged.groupBy("source").count()


def gate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refit all products, and deploy the models that beat the saved ones on held-out days."""
    lines = read_at(spark, args.lines, "order_lines")
    return deploy_if_better(daily_totals(mask_product_names(lines)), args.model)


def purchase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Place a cycle's purchase orders, each product at its own horizon and service level."""
    orders = service_level_orders(
        read_at(spark, args.settings, "sku_settings"),
        latest_stock(read_at(spark, args.readings, "stock_readings")),
        ForecastStore(spark, args.store, args.spec).current(),
        args.spec,
    )
    return place_orders(filter_purchase_lines(orders), args.home, args.cycle)


def merge_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge nightly loads into the stored daily totals and features."""
    lines = read_at(spark, args.lines, "order_lines")
    FeatureStore(spark, f"{args.home}/features", args.spec).refresh(lines)
    DailyTotals(spark, f"{args.home}/totals").merge(lines)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a table that its latest version no longer uses."""
    for folder in VersionedTable(spark, args.table).superseded():
        print(folder)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made report over a data folder."""
    result = REPORTS[args.name](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _read_table_stream(spark: SparkSession, location: str, table: str) -> DataFrame:
    return stream_parquet(spark, location, SCHEMAS[table])


def stream_order_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep daily totals current as order exports land."""
    OrderFileTotals(spark, args.home).run(
        stream_lines(spark, args.orders), every=args.every
    )


def stream_accepted_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep accepted daily sales current as lines and statuses arrive."""
    lines = _read_table_stream(spark, args.lines, "order_lines")
    statuses = _read_table_stream(spark, args.statuses, "order_statuses")
    AcceptedSales(spark, args.home).run(lines, statuses, every=args.every)


def stream_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the forecasts as order lines arrive."""
    job = ForecastRefresh(spark, args.home, args.model)
    job.run(_read_table_stream(spark, args.lines, "order_lines"), every=args.every)


def stream_stock(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep every product's current stock."""
    job = LatestStock(spark, args.home)
    job.run(
        _read_table_stream(spark, args.readings, "stock_readings"), every=args.every
    )


def stream_reorders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer every stock check with the reorder rule."""
    store = ForecastStore(spark, args.store, args.spec)
    rule = build_reorder_rule(args.spec, args.trigger, args.goal)
    job = ReplenishmentRecommendations(spark, args.home, store.current, rule)
    job.run(
        _read_table_stream(spark, args.readings, "stock_readings"), every=args.every
    )


def stream_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise an alert when a product turns low on stock or recovers."""
    store = ForecastStore(spark, args.store, args.spec)
    job = LowStockAlerts(
        spark, args.home, store.current, build_reorder_rule(args.spec, args.trigger)
    )
    job.run(
        _read_table_stream(spark, args.readings, "stock_readings"), every=args.every
    )


def stream_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer service requests as they arrive."""
    job = RequestService(spark, args.home, ForecastStore(spark, args.store, args.spec))
    job.run(
        _read_table_stream(spark, args.requests, "stock_requests"), every=args.every
    )


def _spec_file(path: str) -> ModelSpec:
    return ModelSpec.from_dict(json.loads(Path(path).read_text()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Forecast demand, replenish stock."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *locations: str, spec: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        if spec:
            purpose = "JSON file with features, inputs, targets, horizons and quantiles"
            options.add_argument(
                "--spec", type=_spec_file, default=DEFAULT_SPEC, help=purpose
            )
        if run in (take_in, train, forecast, daily_cycle):
            options.add_argument(
                "--by-header", action="store_true", help="find columns by name"
            )
            purpose = "a Spark datetime pattern; may be repeated; default day-first"
            options.add_argument("--timestamp-format", action="append", help=purpose)
        if run in (daily_cycle, stream_reorders, stream_alerts):
            options.add_argument(
                "--trigger", help="the forecast to reorder at: pred_21d_q10"
            )
        if run in (daily_cycle, stream_reorders):
            options.add_argument(
                "--goal", help="the forecast to order up to: pred_21d_q90"
            )
        if name.startswith("stream-"):
            options.add_argument(
                "--every", help='such as "1 hour"; by default, run until caught up'
            )
        return options

    command(take_in, "orders", "home")
    training = command(train, "orders", "model", spec=True)
    training.add_argument("--test-days", type=int, default=TEST_DAYS)
    scoring = command(forecast, "orders", "model", "home")
    scoring.add_argument(
        "--carry-price", action="store_true", help="use the last known price"
    )
    uploading = command(upload, "files", "store", spec=True)
    uploading.add_argument(
        "--at", default=upload_time_now(), help="upload time; default now, UTC"
    )
    command(daily_cycle, "orders", "readings", "home", spec=True)
    command(custom_model, "lines", "home", spec=True)
    command(refit, "lines", "model")
    command(gate, "lines", "model")
    purchasing = command(purchase, "settings", "readings", "store", "home", spec=True)
    purchasing.add_argument(
        "--cycle", required=True, help="such as the date; placed only once"
    )
    command(merge_load, "lines", "home", spec=True)
    command(superseded, "table")
    reporting = command(report, "data")
    reporting.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    reporting.add_argument("--output", help="a new folder for the result, as Parquet")
    command(stream_order_files, "orders", "home")
    command(stream_accepted_sales, "lines", "statuses", "home")
    command(stream_forecasts, "lines", "model", "home")
    command(stream_stock, "readings", "home")
    command(stream_reorders, "readings", "store", "home", spec=True)
    command(stream_alerts, "readings", "store", "home", spec=True)
    command(stream_requests, "requests", "store", "home", spec=True)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result if it has one."""
    args = build_parser().parse_args(arguments)
    result = args.run(create_spark_session(f"shelfcast {args.run.__name__}"), args)
    if result is not None:
        result.show()
