"""Queries that flatten, quarantine and report on weather API responses."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import monitoring
from skyledger.operators.responses import rejected_payloads, screen_responses
from skyledger.plans import collect
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse


def collect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into observations, land them as a JSON batch and return the batch."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    result = collect.collect_observations(
        inputs.api_responses, inputs.stations, inputs.weather_codes, warehouse
    )
    return result.saved.rows


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid API responses and return them with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    rejected = rejected_payloads(
        screen_responses(inputs.api_responses, inputs.stations)
    )
    return Warehouse.scratch(spark).rejected_responses.append(rejected).rows


def fetch_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of cities saved and missed in each six-hourly fetch round."""
    inputs = Inputs(spark, data_dir)
    return monitoring.build_fetch_round_report(inputs.api_responses, inputs.stations)


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale stations, which have not reported for more than a day."""
    inputs = Inputs(spark, data_dir)
    return monitoring.find_stale_stations(inputs.silver_readings, inputs.stations)


def live_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live view's API responses to an empty snapshot table and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    collect.append_live_snapshots(
        inputs.live_responses, inputs.stations, inputs.weather_codes, warehouse
    )
    return warehouse.live_snapshots.read()
