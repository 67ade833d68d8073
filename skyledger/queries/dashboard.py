"""Dashboard queries for current and historical weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import dashboard
from skyledger.operators.daily import city_stats
from skyledger.operators.features import weather_indices
from skyledger.operators.merging import get_latest_per_city
from skyledger.runtime import materialize
from skyledger.sources.inputs import Inputs

# Default city for the history view.
HOME_CITY = "Port Ul'Varrow"


def current_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current conditions and temperature band, hottest first."""
    latest = get_latest_per_city(Inputs(spark, data_dir).silver_readings)
    return dashboard.current_ranking(materialize(latest))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs: city count, hottest and coldest city, and mean temperature."""
    readings = Inputs(spark, data_dir).silver_readings.select(
        "city", "crawled_at", "temperature_c"
    )
    return dashboard.overview_kpis(get_latest_per_city(readings))


def climate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's climate statistics, ranked by long-term mean temperature."""
    stats = city_stats(Inputs(spark, data_dir).daily_history)
    return dashboard.climate_ranking(materialize(stats))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct cities in the daily history, for the city picker."""
    return dashboard.distinct_cities(Inputs(spark, data_dir).daily_history)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature, precipitation and UV per city in date order, for trend charts."""
    return dashboard.daily_trend(Inputs(spark, data_dir).daily_history)


def city_history(
    spark: SparkSession, data_dir: str, city: str = HOME_CITY
) -> DataFrame:
    """Return the full daily history of `city` in date order."""
    return dashboard.city_history(Inputs(spark, data_dir).daily_history, [city])


def pivot_city_trend(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Pivot daily mean temperatures to one column per selected city, for the comparison chart."""
    return dashboard.pivot_city_trend(Inputs(spark, data_dir).daily_history, cities)


def index_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature, comfort and heat bands for each city and date."""
    return dashboard.index_bands(weather_indices(Inputs(spark, data_dir).daily_history))


def live_selected_cities(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest live reading and temperature band for each selected city."""
    inputs = Inputs(spark, data_dir)
    return dashboard.live_selected_cities(
        inputs.live_responses, inputs.stations, inputs.weather_codes, cities
    )
