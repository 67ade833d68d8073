"""Aggregation jobs that maintain the daily history and its derived tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.errors import MissingInputError
from skyledger.operators.cleaning import clean_readings, find_new_readings
from skyledger.operators.daily import (
    accumulate_daily,
    city_stats,
    daily_summary,
    resolve_daily_upserts,
    summarise_affected_days,
)
from skyledger.operators.dashboard import filter_cities
from skyledger.operators.features import (
    build_affected_features,
    build_features,
    get_required_day_keys,
)
from skyledger.operators.merging import (
    filter_latest_candidates,
    get_latest_per_city,
    replace_rows,
    get_new_rows,
)
from skyledger.operators.monitoring import days_per_city, get_min_history_length
from skyledger.runtime import materialize, run_concurrently, scratch_scope
from skyledger.sources.exports import export_csv, export_dates
from skyledger.sources.tables import Table, collect_distinct_dates, is_on_dates
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_replace_days = partial(replace_rows, keys=schemas.DAY_KEY)


def refresh_gold(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge clean readings into the daily history, rebuild the other gold tables and export all.

    Returns the stored history. The job is idempotent.
    """
    if readings.isEmpty():
        raise MissingInputError(
            "there are no clean readings; ingest and clean some records first"
        )
    run_concurrently(
        warehouse.spark,
        lambda: merge_into_history(daily_summary(readings), warehouse),
        lambda: refresh_latest(readings, warehouse),
    )
    daily = warehouse.daily.read()

    def refresh_and_export_features() -> None:
        report_coverage(daily, warehouse)
        refresh_features(daily, warehouse, warehouse.coverage.read())
        warehouse.export(warehouse.features)

    def refresh_and_export_stats() -> None:
        refresh_city_stats(daily, warehouse)
        warehouse.export(warehouse.city_stats)

    run_concurrently(
        warehouse.spark,
        refresh_and_export_features,
        refresh_and_export_stats,
        lambda: warehouse.export(warehouse.latest),
        lambda: export_csv(daily, warehouse.exports / warehouse.daily.name),
    )
    return daily


def update_derived_tables(changes: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally update and export the derived tables for the city-days in `changes`.

    Only the affected cities are re-aggregated, and only the affected dates are rewritten.
    """
    daily = warehouse.daily.read()
    keys = list(schemas.DAY_KEY)
    revised = materialize(
        warehouse.daily.rows_near(changes).join(changes, keys, "left_semi")
    )

    def update_and_export_features() -> None:
        affected = update_affected_features(daily, revised, warehouse)
        table = warehouse.features
        export_dates(table.read(), affected, warehouse.exports / table.name)

    def update_and_export_stats() -> None:
        _update_cities(warehouse.city_stats, city_stats, daily, revised)
        warehouse.export(warehouse.city_stats)

    run_concurrently(
        warehouse.spark,
        update_and_export_features,
        update_and_export_stats,
        lambda: _update_cities(warehouse.coverage, days_per_city, daily, revised),
        lambda: warehouse.export(warehouse.latest),
        lambda: export_dates(daily, revised, warehouse.exports / warehouse.daily.name),
    )


def merge_into_history(summaries: DataFrame, warehouse: Warehouse) -> None:
    """Merge daily summaries into the history, keeping the most complete row per city and date.

    Only the dates in `summaries` are rewritten. An interrupted run loses no stored day; see
    `Table.merge`.
    """
    warehouse.daily.merge(summaries, accumulate_daily)


def report_coverage(daily: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the coverage table with each city's day count and log the minimum."""
    city_count = warehouse.coverage.overwrite(days_per_city(daily))
    min_days = get_min_history_length(warehouse.coverage.read()).first().shortest_n_days
    log.info("%d cities have history, the shortest of %s days", city_count, min_days)


def refresh_latest(readings: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the current-conditions table with each city's latest reading."""
    with scratch_scope(warehouse.spark):
        count = warehouse.latest.overwrite(
            get_latest_per_city(filter_latest_candidates(readings))
        )
    log.info("latest readings: %d cities", count)


def refresh_features(
    daily: DataFrame, warehouse: Warehouse, coverage: DataFrame | None = None
) -> DataFrame:
    """Overwrite the feature table and return its rows. Skip the write if no row is labelled.

    The output of the per-city window is written without repartitioning. Pass `coverage` to avoid
    counting the rows first.
    """
    features = build_features(daily)
    coverage = days_per_city(daily) if coverage is None else coverage
    row_count, city_count = coverage.agg(
        F.coalesce(F.sum("n_days"), F.lit(0)), F.count("*")
    ).first()
    log.info(
        "features: %d rows, %d of them labelled", row_count, row_count - city_count
    )
    if row_count == city_count:
        log.warning("the feature table was not written: no city has two days yet")
        return features
    warehouse.features.overwrite_unpartitioned(features)
    return warehouse.features.read()


def refresh_city_stats(daily: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the climate statistics and return them. Skip the write if the history is empty."""
    stats = city_stats(daily)
    if daily.isEmpty():
        log.warning("the city statistics were not written: the history is empty")
        return stats
    log.info("city statistics: %d rows", warehouse.city_stats.overwrite(stats))
    return warehouse.city_stats.read()


def update_affected_days(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge raw records into the silver table and recompute only the city-days with new readings.

    Returns the daily rows for those city-days with an `outcome` column.
    """
    cleaned = clean_readings(records)
    stored = warehouse.silver.rows_near(cleaned)
    new_readings = materialize(find_new_readings(stored, cleaned, schemas.READING_KEY))
    summaries = summarise_affected_days(stored.unionByName(new_readings), new_readings)
    revised = materialize(
        resolve_daily_upserts(warehouse.daily.rows_near(new_readings), summaries)
    )
    # Write the history first, so a retry after a failure between the two writes still sees
    # these readings as new.
    warehouse.daily.merge(revised.drop("outcome"), _replace_days)
    log.info(
        "inserted %d readings and updated their days",
        warehouse.silver.append(new_readings),
    )
    return revised


def update_affected_features(
    history: DataFrame, revisions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert and return the feature rows that new or revised daily rows can affect.

    `history` is the daily table, with or without `revisions` applied. Its keys determine which days
    are required, and full rows are read only for those days. Only date partitions with an affected
    row are rewritten. A missing or unpartitioned feature table is first rebuilt, partitioned by
    date.
    """
    if not warehouse.features.is_partitioned():
        warehouse.features.overwrite(build_features(history))
    day_keys = materialize(
        get_required_day_keys(filter_cities(history, revisions), revisions)
    )
    pruned = history.filter(is_on_dates(collect_distinct_dates(day_keys)))
    merged = accumulate_daily(
        pruned.join(day_keys, day_keys.columns, "left_semi"), revisions
    )
    merged = merged.select(*history.columns, "is_fresh")
    affected = materialize(build_affected_features(merged))
    warehouse.features.merge(affected, _replace_days)
    return affected


def _update_cities(
    table: Table,
    summarise: Callable[[DataFrame], DataFrame],
    daily: DataFrame,
    revised: DataFrame,
) -> None:
    """Replace the rows of the revised cities in a per-city table, or build it if it is missing."""

    def replace_cities(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_new_rows(revised, stored, ["city"]).unionByName(incoming)

    if table.exists():
        table.merge(summarise(filter_cities(daily, revised)), replace_cities)
    else:
        table.overwrite(summarise(daily))
