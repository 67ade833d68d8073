"""Streaming queries. Each replays a full table in batches, restarting the job between them."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.models.splits import split_by_distinct_dates
from skyledger.operators.merging import get_new_rows_by_time
from skyledger.queries.model_inputs import training_set
from skyledger.queries.models import fit_and_save_ridge_model
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import jobs
from skyledger.streaming.replay import replay


def stream_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a stream of API responses and return the stored observations."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stations = inputs.stations
    codes = inputs.weather_codes
    replay(
        inputs.api_responses,
        lambda responses: jobs.stream_collect(responses, stations, codes, warehouse),
    )
    return warehouse.observations.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file once as it arrives and return the bronze table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(inputs.landing_files, lambda files: jobs.stream_ingest(files, warehouse))
    return warehouse.bronze.read().select(*schemas.BRONZE.names)


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze stream, deduplicate by city and hour, and return the silver table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.bronze_readings, lambda records: jobs.stream_clean(records, warehouse)
    )
    return warehouse.silver.read()


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze stream into the existing silver table and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, silver=inputs.silver_readings)
    replay(
        inputs.bronze_readings, lambda records: jobs.stream_clean(records, warehouse)
    )
    return get_new_rows_by_time(
        inputs.silver_readings, warehouse.silver.read(), schemas.READING_KEY
    )


def stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily history from the silver stream and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, daily=inputs.daily_history)
    replay(
        inputs.silver_readings, lambda readings: jobs.stream_daily(readings, warehouse)
    )
    return warehouse.daily.read()


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest reading per city from the silver stream and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.silver_readings, lambda readings: jobs.stream_latest(readings, warehouse)
    )
    return warehouse.latest.read()


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver, daily and latest tables from the bronze stream; return the daily table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.bronze_readings, lambda records: jobs.stream_refresh(records, warehouse)
    )
    return warehouse.daily_by_country.read()


def stream_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live board with the latest reading per station and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stations = inputs.stations
    codes = inputs.weather_codes
    replay(
        inputs.live_responses,
        lambda responses: jobs.stream_live_board(responses, stations, codes, warehouse),
    )
    return warehouse.live_board.read()


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each city's forecast with a saved ridge model as daily rows arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = inputs.daily_history
    model = fit_and_save_ridge_model(
        training_set(spark, data_dir, split_by_distinct_dates), warehouse
    )
    replay(
        inputs.daily_pending,
        lambda updates: jobs.stream_forecast(updates, history, model, warehouse),
    )
    output_columns = (
        "city",
        "date",
        "avg_temp_c",
        "forecast_temp_next_day",
        "forecast_date",
    )
    return warehouse.forecast.read().select(*output_columns)
