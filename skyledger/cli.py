"""Run the weather jobs on a warehouse folder, or show one of its dashboard views."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.errors import InputError
from skyledger.models.outlook import forecast_days_ahead
from skyledger.models.suites import SUITE_A, SUITE_B
from skyledger.operators import dashboard, monitoring
from skyledger.plans import refresh
from skyledger.plans.ingest import loaded_batches
from skyledger.plans.train import train_and_publish
from skyledger.runtime import generate_unique_id
from skyledger.session import build_session
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse
from skyledger.sources.weather_codes import standard_weather_codes

SUITES = {suite.name: suite for suite in (SUITE_A, SUITE_B)}

VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "overview": lambda warehouse: dashboard.overview_kpis(warehouse.latest.read()),
    "current": lambda warehouse: dashboard.current_ranking(warehouse.latest.read()),
    "climate": lambda warehouse: dashboard.climate_ranking(warehouse.city_stats.read()),
    "trend": lambda warehouse: dashboard.daily_trend(warehouse.daily.read()),
    "forecast": lambda warehouse: dashboard.forecast_ranking(warehouse.forecast.read()),
    "week": lambda warehouse: forecast_days_ahead(warehouse.features.read()),
    "models": lambda warehouse: dashboard.model_leaderboard(warehouse.metrics.read()),
    "features": lambda warehouse: dashboard.top_features(warehouse.importance.read()),
    "errors": lambda warehouse: dashboard.error_band_counts(
        warehouse.full_predictions.read()
    ),
    "gaps": lambda warehouse: monitoring.find_history_gaps(warehouse.daily.read()),
    "losses": lambda warehouse: monitoring.compute_cleaning_losses(
        warehouse.bronze.read()
    ),
    "landing": lambda warehouse: monitoring.audit_landing_files(
        warehouse.landing.files(), loaded_batches(warehouse)
    ),
}

CITY_VIEWS: dict[str, Callable[[Warehouse, Sequence[str]], DataFrame]] = {
    "history": lambda warehouse, cities: dashboard.city_history(
        warehouse.daily.read(), cities
    ),
    "compare": lambda warehouse, cities: dashboard.pivot_city_trend(
        warehouse.daily.read(), cities
    ),
    "predictions": lambda warehouse, cities: dashboard.prediction_series(
        warehouse.full_predictions.read(), cities
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        options.command(
            Warehouse(build_session(), options.warehouse, options.namespace), options
        )
    except InputError as error:
        raise SystemExit(f"skyledger: {error}") from error


def _run_refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    inputs = Inputs(warehouse.spark, options.data)
    codes = (
        standard_weather_codes(warehouse.spark)
        if options.wmo_codes
        else inputs.weather_codes
    )
    run = refresh.Run(options.run_id)
    suite = SUITES[options.suite]
    refresh.refresh_all(
        inputs.api_responses, inputs.stations, codes, warehouse, run, suite
    )


def _run_refresh_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    refresh.refresh_tables(
        warehouse.landing.files(), warehouse, refresh.Run(options.run_id)
    )


def _run_catch_up(warehouse: Warehouse, options: argparse.Namespace) -> None:
    refresh.catch_up(warehouse.landing.files(), warehouse, refresh.Run(options.run_id))


def _run_rebuild(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    refresh.rebuild_from_landing(warehouse.landing.files(), warehouse)


def _run_train(warehouse: Warehouse, options: argparse.Namespace) -> None:
    train_and_publish(warehouse.features.read(), SUITES[options.suite], warehouse)
    warehouse.update_catalog()


def _run_show(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.view in CITY_VIEWS:
        cities = options.city or dashboard.first_cities(warehouse.daily.read())
        view = CITY_VIEWS[options.view](warehouse, cities)
    else:
        view = VIEWS[options.view](warehouse)
        if options.city and "city" not in view.columns:
            raise InputError(f"the view {options.view} is not by city")
        if options.city:
            view = dashboard.filter_cities(view, options.city)
    view.show(options.rows, truncate=40)


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    warehouse.register_views()
    warehouse.spark.sql(options.statement).show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        subparser.add_argument(
            "--namespace", help="catalog namespace in which to name the tables"
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command(
        "refresh", _run_refresh, "collect, ingest, clean, aggregate and train"
    )
    tables_parser = add_command(
        "tables",
        _run_refresh_tables,
        "ingest the newest landed batch, clean and aggregate",
    )
    catch_up_parser = add_command(
        "catch-up",
        _run_catch_up,
        "ingest all waiting batches and process only new rows",
    )
    add_command(
        "rebuild",
        _run_rebuild,
        "load every waiting batch into the raw, clean and daily tables",
    )
    train_parser = add_command(
        "train", _run_train, "train a suite of models on the stored features"
    )
    show_parser = add_command("show", _run_show, "print a dashboard view")
    sql_parser = add_command("sql", _run_sql, "run Spark SQL over the stored tables")

    refresh_parser.add_argument(
        "--data", required=True, help="folder with the responses and stations"
    )
    refresh_parser.add_argument(
        "--wmo-codes", action="store_true", help="use the built-in code dictionary"
    )
    for subparser in (refresh_parser, tables_parser, catch_up_parser):
        subparser.add_argument(
            "--run-id",
            default=generate_unique_id(),
            help="repeat an id to resume a run",
        )
    for subparser in (refresh_parser, train_parser):
        subparser.add_argument("--suite", choices=SUITES, default=SUITE_A.name)
    show_parser.add_argument("view", choices=[*VIEWS, *CITY_VIEWS])
    show_parser.add_argument(
        "--city", action="append", help="show this city; may be given several times"
    )
    sql_parser.add_argument("statement")
    for subparser in (show_parser, sql_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser
