"""Default weather code lookup table for deployments that do not provide their own."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.runtime import create_small_dataframe

# The WMO present-weather codes that have a description.
WMO_DESCRIPTIONS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Thunderstorm with heavy hail",
}


def standard_weather_codes(spark: SparkSession) -> DataFrame:
    """Return the WMO code lookup table, reusing each description as the live label."""
    rows = [
        (code, description, description)
        for code, description in WMO_DESCRIPTIONS.items()
    ]
    return create_small_dataframe(spark, rows, schemas.WEATHER_CODE)
