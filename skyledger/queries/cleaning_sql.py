"""DuckDB reference SQL for the cleaning queries."""

from pyspark.sql.types import DoubleType, IntegerType, StructField

from skyledger import schemas

_ISO_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"

# Parse a raw record's `crawled_at` into a timezone-naive UTC timestamp.
_CRAWLED_AT_UTC = rf"""
CASE WHEN regexp_full_match(crawled_at, '{_ISO_TIME}Z?')
     THEN TRY_CAST(rtrim(crawled_at, 'Z') AS TIMESTAMP)
     WHEN regexp_full_match(crawled_at, '{_ISO_TIME}[+-]\d\d:\d\d')
     THEN timezone('UTC', TRY_CAST(crawled_at AS TIMESTAMPTZ)) END
"""


def _cast_field(field: StructField) -> str:
    finite = f"CASE WHEN isfinite({field.name}) THEN {field.name} END"
    if field.dataType == IntegerType():
        return f"TRY_CAST(trunc({finite}) AS INTEGER) AS {field.name}"
    return f"{finite} AS {field.name}" if field.dataType == DoubleType() else field.name


def clean_readings_sql(source: str, tie_break: str = "ingested_at") -> str:
    """Build SQL that cleans and deduplicates the raw records in a table or subquery."""
    return f"""
    SELECT {", ".join(map(_cast_field, schemas.SILVER.fields[: len(schemas.RECORD) - 1]))},
           timezone('UTC', clock) AS crawled_at, ingested_at,
           CAST(clock AS DATE) AS date, CAST(hour(clock) AS INTEGER) AS hour
    FROM (SELECT *, {_CRAWLED_AT_UTC} AS clock FROM {source})
    WHERE city IS NOT NULL AND isfinite(temperature_c) AND clock IS NOT NULL
    QUALIFY row_number() OVER (
      PARTITION BY city, date_trunc('hour', clock) ORDER BY clock, {tie_break}) = 1
    """


def silver_merge_sql(source_query: str) -> str:
    """Build SQL that returns the silver table after an insert-only merge of `source_query`."""
    return f"""
    SELECT * FROM silver_readings
    UNION ALL SELECT * FROM ({source_query}) ANTI JOIN silver_readings USING (city, crawled_at)
    """


CLEAN_READINGS = clean_readings_sql("bronze_readings")

MERGED_READINGS = silver_merge_sql(CLEAN_READINGS)

NEW_HOURLY_READINGS = f"""
SELECT * FROM ({CLEAN_READINGS}) ANTI JOIN silver_readings USING (city, date, hour)
"""

UPSERTED_READINGS = f"""
WITH cleaned AS ({CLEAN_READINGS})
SELECT *, 'kept' AS merge_action FROM silver_readings ANTI JOIN cleaned USING (city, crawled_at)
UNION ALL SELECT *, 'updated' FROM cleaned SEMI JOIN silver_readings USING (city, crawled_at)
UNION ALL SELECT *, 'inserted' FROM cleaned ANTI JOIN silver_readings USING (city, crawled_at)
"""

VALIDATED_RECORDS = f"""
SELECT *, {_CRAWLED_AT_UTC} AS clock,
       CASE WHEN city IS NULL THEN 'no_city'
            WHEN isfinite(temperature_c) IS NOT TRUE THEN 'no_temperature'
            WHEN clock IS NULL THEN 'bad_time' END AS reason
FROM bronze_readings
"""

INCOMPLETE_RECORDS = f"""
SELECT city, crawled_at, ingested_at, source_file, source_seq, reason
FROM ({VALIDATED_RECORDS}) WHERE reason IS NOT NULL
"""

CLEANING_LOSSES = f"""
SELECT city, bronze_rows, incomplete_rows,
       bronze_rows - incomplete_rows - kept_rows AS duplicate_rows, kept_rows, kept_days
FROM (SELECT city, count(*) AS bronze_rows, count(reason) AS incomplete_rows,
             count(DISTINCT date_trunc('hour', clock)) FILTER (reason IS NULL) AS kept_rows,
             count(DISTINCT CAST(clock AS DATE)) FILTER (reason IS NULL) AS kept_days
      FROM ({VALIDATED_RECORDS}) GROUP BY city)
"""

FLAGGED_READINGS = """
SELECT *, (temperature_c BETWEEN -60 AND 60 AND humidity BETWEEN 0 AND 100) IS TRUE AS is_valid
FROM silver_readings
"""
