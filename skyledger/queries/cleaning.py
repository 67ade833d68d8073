"""Queries that load the silver table and report on the records dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators import monitoring
from skyledger.operators.cleaning import flag_valid
from skyledger.operators.merging import get_new_rows
from skyledger.plans import clean
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the silver table from bronze, with one reading per city and hour."""
    warehouse = Warehouse.scratch(spark)
    clean.merge_records(Inputs(spark, data_dir).bronze_readings, warehouse)
    return warehouse.silver.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert cleaned records with a new (city, fetch time) key and return the full silver table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, silver=inputs.silver_readings)
    clean.merge_records(inputs.bronze_readings, warehouse)
    return warehouse.silver.read()


def silver_merge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert cleaned records with a new (city, date, hour) key and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, silver=inputs.silver_readings)
    clean.merge_records(inputs.bronze_readings, warehouse, schemas.HOUR_KEY)
    return get_new_rows(
        inputs.silver_readings, warehouse.silver.read(), schemas.READING_KEY
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned records into the silver table and return it with each row's `merge_action`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, silver=inputs.silver_readings)
    return clean.upsert_records(inputs.bronze_readings, warehouse)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete bronze records and return their rejection reasons and source files."""
    records = Inputs(spark, data_dir).bronze_readings
    rejects = clean.quarantine_incomplete(records, Warehouse.scratch(spark))
    columns = (
        "city",
        "crawled_at",
        "ingested_at",
        "source_file",
        "source_seq",
        "reason",
    )
    return rejects.select(*columns)


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's bronze records as incomplete, duplicate within the hour, or kept."""
    return monitoring.compute_cleaning_losses(Inputs(spark, data_dir).bronze_readings)


def flag_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each silver reading by whether its temperature and humidity are physically plausible."""
    return flag_valid(Inputs(spark, data_dir).silver_readings)
