"""Queries for the daily history and its summary tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import daily, monitoring
from skyledger.operators.cleaning import clean_readings
from skyledger.plans import aggregate
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver readings into daily weather metrics per city and country."""
    return daily.daily_summary(Inputs(spark, data_dir).silver_readings)


def daily_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and aggregate bronze records into daily weather metrics per city and country."""
    records = Inputs(spark, data_dir).bronze_readings
    return daily.daily_summary(clean_readings(records, daily.SUMMARY_INPUTS))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and export the four gold tables, and return the accumulated daily history."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, daily=inputs.daily_history)
    return aggregate.refresh_gold(inputs.silver_readings, warehouse)


def daily_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return only the daily rows affected by newly merged readings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, silver=inputs.silver_readings, daily=inputs.daily_history
    )
    return aggregate.update_affected_days(inputs.bronze_readings, warehouse)


def keep_fullest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending rows from interrupted runs into the daily history and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, daily=inputs.daily_history)
    aggregate.merge_into_history(inputs.daily_pending, warehouse)
    return warehouse.daily.read()


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current-conditions table: the latest silver reading per city."""
    warehouse = Warehouse.scratch(spark)
    aggregate.refresh_latest(Inputs(spark, data_dir).silver_readings, warehouse)
    return warehouse.latest.read()


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each city's climate statistics over its full history."""
    history = Inputs(spark, data_dir).daily_history
    return aggregate.refresh_city_stats(history, Warehouse.scratch(spark))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days of history per city, shortest first."""
    return monitoring.compute_history_coverage(Inputs(spark, data_dir).daily_history)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges per city. Lag features and targets span these gaps."""
    return monitoring.find_history_gaps(Inputs(spark, data_dir).daily_history)
