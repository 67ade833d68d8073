"""DuckDB reference SQL for the tables written by the refresh queries."""

from skyledger.queries.cleaning_sql import clean_readings_sql, silver_merge_sql
from skyledger.queries.collection_sql import OBSERVATIONS
from skyledger.queries.features_sql import latest_features_sql
from skyledger.queries.history_sql import daily_summary_sql, merged_history_sql
from skyledger.queries.ingestion_sql import RECORDS_WITH_POSITION


def _history_after_load_sql(records_query: str, tie_break: str = "ingested_at") -> str:
    """Build SQL for the daily history after ingesting, cleaning and aggregating raw records."""
    bronze = f"SELECT * FROM bronze_readings UNION ALL BY NAME {_with_ingested_at(records_query)}"
    silver = silver_merge_sql(clean_readings_sql(f"({bronze})", tie_break))
    return merged_history_sql(daily_summary_sql(f"({silver})"))


def _with_ingested_at(records_query: str) -> str:
    return f"SELECT *, now() AS ingested_at FROM ({records_query})"


_REPLAYED_READINGS = clean_readings_sql(
    f"({_with_ingested_at(RECORDS_WITH_POSITION)})",
    tie_break="source_seq, source_file, source_position",
)

REBUILT_HISTORY = f"""
SELECT * FROM ({daily_summary_sql(f"({_REPLAYED_READINGS})")})
QUALIFY row_number() OVER (
  PARTITION BY city, date ORDER BY sample_count DESC, country NULLS LAST) = 1
"""

REFRESHED_HISTORY = _history_after_load_sql(
    f"{RECORDS_WITH_POSITION} WHERE is_newest", tie_break="ingested_at, source_position"
)

_PENDING_RECORDS = f"""
{RECORDS_WITH_POSITION} WHERE source_file NOT IN (SELECT source_file FROM bronze_readings)
"""

_BACKFILLED_READINGS = clean_readings_sql(
    f"(SELECT * FROM bronze_readings UNION ALL BY NAME {_with_ingested_at(_PENDING_RECORDS)})",
    tie_break="ingested_at, source_seq, source_file, source_position",
)

BACKFILLED_HISTORY = f"""
WITH cleaned AS ({_BACKFILLED_READINGS}),
touched_readings AS (
  SELECT * FROM silver_readings SEMI JOIN cleaned USING (city, date)
  UNION ALL SELECT * FROM cleaned ANTI JOIN silver_readings USING (city, date, hour)
)
{merged_history_sql(daily_summary_sql("touched_readings"))}
"""

_COLLECTED_RECORDS = f"""
SELECT * REPLACE (CAST(timezone('UTC', crawled_at) AS VARCHAR) AS crawled_at) FROM ({OBSERVATIONS})
"""

# Forecast columns from the scheduled refresh that do not depend on which model is selected.
FORECAST_INPUTS = f"""
SELECT city, country, date, avg_temp_c, avg_humidity, avg_wind_speed_kmh, comfort_score,
       weather_severity, date + 1 AS forecast_date
FROM ({latest_features_sql(f"({_history_after_load_sql(_COLLECTED_RECORDS)})")})
"""
