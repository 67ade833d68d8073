"""Health reports for collection, ingestion, cleaning and the daily history."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.batch_names import batch_number
from skyledger.functions.numbers import finite_or_null
from skyledger.functions.times import (
    MICROS_PER_HOUR,
    parse_iso_time,
    period_start,
    utc_date,
)
from skyledger.operators.batches import (
    ExtraColumn,
    latest_batch_name,
    parse_batches,
    waiting_batches,
)
from skyledger.operators.cleaning import incomplete_reason, with_date_and_hour
from skyledger.operators.features import city_date_window
from skyledger.operators.ranking import add_rank
from skyledger.operators.responses import screen_responses
from skyledger.runtime import materialize, create_small_dataframe

# Collectors fetch every six hours, at 05:00, 11:00, 17:00 and 23:00 UTC.
FETCH_INTERVAL_HOURS = 6
FIRST_FETCH_HOUR_UTC = 5

PROFILED_MEASURES = ("temperature_c", "humidity", "wind_speed_kmh", "precipitation_mm")
PROFILE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# HyperLogLog distinct counts use 2^14 registers, for a standard error below 1%.
SKETCH_LG_CONFIG_K = 14


def build_fetch_round_report(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Count distinct and accepted responses, and saved and missed cities, per fetch round."""
    distinct_responses = (
        screen_responses(responses, stations)
        .select("city", "fetched_at", F.col("reason").isNull().alias("is_usable"))
        .distinct()
    )
    round_start = period_start("fetched_at", FETCH_INTERVAL_HOURS, FIRST_FETCH_HOUR_UTC)
    report = distinct_responses.groupBy(round_start.alias("round_start")).agg(
        F.count("*").alias("responses"),
        F.count_if("is_usable").alias("accepted"),
        F.count_distinct(F.when(F.col("is_usable"), F.col("city"))).alias(
            "cities_saved"
        ),
    )
    station_count = stations.agg(F.count("*")).scalar()
    return report.withColumn("cities_missed", station_count - F.col("cities_saved"))


def find_stale_stations(
    readings: DataFrame, stations: DataFrame, hours: int = 24
) -> DataFrame:
    """Return stations with no clean reading within `hours` of the latest reading of any city.

    `last_reading_at` and `missed_fetches` are null for a station that has never reported.
    """
    last_seen = readings.groupBy("city").agg(
        F.max("crawled_at").alias("last_reading_at")
    )
    latest_time = last_seen.agg(F.max("last_reading_at")).scalar()
    lag_hours = (
        F.unix_micros(latest_time) - F.unix_micros("last_reading_at")
    ) / MICROS_PER_HOUR
    return (
        stations.select("city", "country", "station_no")
        .join(last_seen, "city", "left")
        .filter(F.col("last_reading_at").isNull() | (lag_hours > hours))
        .withColumn("missed_fetches", F.floor(lag_hours / FETCH_INTERVAL_HOURS))
    )


def audit_landing_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Classify each landing file as ignored, loaded, broken or waiting, and flag the latest batch.

    `loaded_files` lists the `file_name` of each batch in bronze. Only other batches are parsed.
    """
    record_count = F.array_size("records")
    pending_batches = (
        parse_batches(waiting_batches(files, loaded_files))
        .select("file_name", record_count.alias("size"))
        .groupBy("file_name")
        .agg(
            F.every(F.col("size").isNotNull()).alias("is_whole"),
            F.sum("size").alias("size"),
        )
    )
    source_seq = batch_number("file_name")
    status = (
        F.when(source_seq.isNull(), "ignored")
        .when(F.col("is_whole").isNull(), "loaded")
        .when(F.col("is_whole"), "waiting")
        .otherwise("broken")
    )
    file_names = files.select("file_name").distinct()
    return file_names.join(pending_batches, "file_name", "left").select(
        "file_name",
        source_seq.alias("source_seq"),
        status.alias("status"),
        F.when(F.col("is_whole"), F.col("size")).alias("record_count"),
        F.col("file_name")
        .eqNullSafe(latest_batch_name(files).scalar())
        .alias("is_newest"),
    )


def build_column_fill_report(
    bronze: DataFrame, columns: Sequence[ExtraColumn]
) -> DataFrame:
    """Report each extra bronze column's first populated batch and its non-null and null counts."""
    column_rows = [
        (index, column.member, column.data_type) for index, column in enumerate(columns)
    ]
    schema = "place int, column_name string, data_type string"
    column_metadata = create_small_dataframe(bronze.sparkSession, column_rows, schema)
    flags = ", ".join(
        f"`{column.name.replace('`', '``')}` IS NOT NULL" for column in columns
    )
    explode_expr = (
        f"posexplode(CAST(array({flags}) AS array<boolean>)) AS (place, is_filled)"
    )
    is_filled = F.col("is_filled")
    fill_stats = (
        bronze.selectExpr("source_seq", explode_expr)
        .groupBy("place")
        .agg(
            F.min(F.when(is_filled, F.col("source_seq"))).alias("first_seq"),
            F.count_if(is_filled).alias("filled_rows"),
            F.count_if(~is_filled).alias("null_rows"),
        )
    )
    return column_metadata.join(fill_stats, "place").drop("place")


def get_recent_ingests(bronze: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently ingested bronze records, numbered from newest to oldest."""
    columns = [
        "city",
        "temperature_c",
        "humidity",
        "crawled_at",
        "source_file",
        "source_seq",
    ]
    order_by = [F.desc("ingested_at"), *columns]
    recent = bronze.select(*columns, "ingested_at").orderBy(*order_by).limit(limit)
    # The unpartitioned window is safe because it sees at most `limit` rows.
    return recent.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def compute_ingest_coverage(bronze: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct cities and readings per ingest date."""
    return bronze.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("row_count"),
        _estimate_distinct("city").alias("approx_cities"),
        _estimate_distinct("city", "crawled_at").alias("approx_readings"),
    )


def compute_reading_percentiles(
    bronze: DataFrame, measures: Sequence[str] = PROFILED_MEASURES
) -> DataFrame:
    """Return the exact count, min and max, and approximate quantiles per country and measure."""

    def summarise(measure: str) -> Column:
        value = finite_or_null(F.col(measure))
        quantiles = F.percentile_approx(
            value, list(PROFILE_QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PROFILE_QUANTILES)
            ),
            F.max(value).alias("max_value"),
        )

    profiles = bronze.groupBy("country").agg(
        F.array(*map(summarise, measures)).alias("profiles")
    )
    return profiles.select("country", F.inline("profiles")).filter(
        F.col("n_values") > 0
    )


def compute_cleaning_losses(bronze: DataFrame) -> DataFrame:
    """Count each city's bronze records as incomplete, duplicate within the hour, or kept."""
    valid_time = F.when(
        incomplete_reason().isNull(), parse_iso_time(F.col("crawled_at"))
    )
    parsed = with_date_and_hour(bronze.select("city", valid_time.alias("crawled_at")))
    # A day's distinct hours fit in one bitmask, which avoids the shuffle of a distinct count.
    daily_counts = parsed.groupBy("city", "date").agg(
        F.count("*").alias("records"),
        F.expr("coalesce(bit_count(bit_or(shiftleft(1, hour))), 0)").alias("hours"),
    )
    total_count = F.sum("records")
    kept_count = F.sum("hours")
    incomplete_count = F.sum(
        F.when(F.col("date").isNull(), F.col("records")).otherwise(0)
    )
    return daily_counts.groupBy("city").agg(
        total_count.alias("bronze_rows"),
        incomplete_count.alias("incomplete_rows"),
        (total_count - incomplete_count - kept_count).alias("duplicate_rows"),
        kept_count.alias("kept_rows"),
        F.count("date").alias("kept_days"),
    )


def compute_layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct cities in each layer."""
    counts = (
        df.agg(
            F.lit(name).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct("city").alias("city_count"),
        )
        for name, df in layers.items()
    )
    return reduce(DataFrame.unionByName, counts)


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, city count and date range, with nulls for missing columns."""

    def summarise(name: str, df: DataFrame) -> DataFrame:
        city_count = (
            F.count_distinct("city")
            if "city" in df.columns
            else F.lit(None).cast("long")
        )
        date = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            city_count.alias("city_count"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )

    return reduce(
        DataFrame.unionByName, (summarise(*table) for table in tables.items())
    )


def days_per_city(daily: DataFrame) -> DataFrame:
    """Return each city's day count and its first and last date."""
    return daily.groupBy("city").agg(
        F.count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def get_min_history_length(coverage: DataFrame) -> DataFrame:
    """Return a single row with the minimum day count in the output of `days_per_city`."""
    return coverage.agg(F.min("n_days").alias("shortest_n_days"))


def compute_history_coverage(daily: DataFrame) -> DataFrame:
    """Rank `days_per_city` by ascending day count and add the minimum count to every row."""
    coverage = materialize(days_per_city(daily))
    ranked = add_rank(coverage, "rank", by="n_days")
    min_days = get_min_history_length(coverage).scalar()
    return ranked.withColumn("shortest_n_days", min_days).orderBy("rank", "city")


def find_history_gaps(daily: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive rows of each city."""
    next_date = F.lead("date").over(city_date_window())
    return daily.select(
        "city",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.datediff(next_date, "date") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def compute_training_readiness(daily: DataFrame) -> DataFrame:
    """Summarise label coverage in one row. A day is labelled if its city has a later day."""
    flagged_days = daily.select(
        "date",
        F.lag("date").over(city_date_window()).isNull().alias("is_first"),
        F.lead("date").over(city_date_window()).isNotNull().alias("is_labelled"),
    )
    labelled_date = F.when(F.col("is_labelled"), F.col("date"))
    return flagged_days.agg(
        F.count("*").alias("total_rows"),
        F.count_if("is_first").alias("total_cities"),
        F.count(labelled_date).alias("labelled_rows"),
        F.count_if(F.col("is_first") & F.col("is_labelled")).alias("labelled_cities"),
        F.min(labelled_date).alias("first_date"),
        F.max(labelled_date).alias("last_date"),
        (F.count(labelled_date) > 0).alias("is_ready"),
    )


def _estimate_distinct(*columns: str) -> Column:
    """Build an approximate distinct count over `columns`, ignoring rows where any is null."""
    is_complete = reduce(Column.__and__, (F.col(name).isNotNull() for name in columns))
    key_hash = F.when(is_complete, F.xxhash64(*columns))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, SKETCH_LG_CONFIG_K))
