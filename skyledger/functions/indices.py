"""Daily weather comfort and severity indices. Units are degrees Celsius, %, km/h and mm."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import round_half_even

# Celsius heat index polynomial terms: (coefficient, temperature exponent, humidity exponent).
HEAT_INDEX_TERMS = (
    (-8.78469475556, 0, 0),
    (1.61139411, 1, 0),
    (2.33854883889, 0, 1),
    (-0.14611605, 1, 1),
    (-0.012308094, 2, 0),
    (-0.016424828, 0, 2),
    (0.002211732, 2, 1),
    (0.00072546, 1, 2),
    (-0.000003582, 2, 2),
)

# For each measurement: (ideal value, penalty per unit of deviation).
COMFORT_TEMPERATURE = (22, 4)
COMFORT_HUMIDITY = (50, 2)
COMFORT_WIND = (10, 3)

# Labels for severity levels 0 to 4.
SEVERITY_LABELS = ("Normal", "Light", "Moderate", "Severe", "Extreme")


def temp_range(max_temp: Column, min_temp: Column) -> Column:
    return round_half_even(max_temp - min_temp, 2)


def heat_index(temperature: Column, humidity: Column) -> Column:
    """Compute the heat index, rounded to 1 decimal place.

    In cool weather the value has no physical meaning and serves only as a model feature.
    """
    terms = (
        math.prod(
            [temperature] * temperature_power + [humidity] * humidity_power, start=coeff
        )
        for coeff, temperature_power, humidity_power in HEAT_INDEX_TERMS
    )
    return round_half_even(sum(terms), 1)


def comfort_score(temperature: Column, humidity: Column, wind: Column) -> Column:
    """Compute a 0-100 comfort score, rounded to 1 decimal place. Null if any input is null."""
    total_score = (
        _comfort_subscore(temperature, *COMFORT_TEMPERATURE)
        + _comfort_subscore(humidity, *COMFORT_HUMIDITY)
        + _comfort_subscore(wind, *COMFORT_WIND)
    )
    return round_half_even(total_score / 3, 1)


def weather_severity(precipitation: Column, wind: Column) -> Column:
    """Return the severity level from 0 to 4. A null input never raises the level."""
    return (
        F.when((precipitation > 20) & (wind > 60), 4)
        .when(wind > 50, 3)
        .when(precipitation > 15, 2)
        .when(precipitation > 5, 1)
        .otherwise(0)
    )


def severity_label(severity: Column) -> Column:
    return F.get(F.lit(list(SEVERITY_LABELS)), severity)


def _comfort_subscore(value: Column, ideal: int, penalty_per_unit: int) -> Column:
    score = 100 - F.abs(value - ideal) * penalty_per_unit
    return F.when(score < 0, 0.0).otherwise(score)
