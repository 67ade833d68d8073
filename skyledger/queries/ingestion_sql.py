"""DuckDB reference SQL for the ingestion queries, excluding the ingestion timestamp."""

from skyledger import schemas
from skyledger.queries.collection_sql import json_number

_RECORD_FIELDS = ", ".join(
    (
        f"{json_number('record', name)} AS {name}"
        if name in schemas.RECORD_NUMERIC_COLUMNS
        else f"json_extract_string(record, '$.{name}') AS {name}"
    )
    for name in schemas.RECORD.names
)

LANDED_FILES = r"""
SELECT file_name,
       TRY_CAST(regexp_extract(file_name, '^weather_latest([0-9]{1,18})\.json$', 1) AS BIGINT)
         AS source_seq,
       CASE WHEN json_type(document) = 'ARRAY'
             AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]') END AS records,
       source_seq IS NOT NULL
         AND row_number() OVER (ORDER BY source_seq DESC NULLS LAST, file_name) = 1 AS is_newest
FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS document FROM landing_files)
"""

LANDED_ELEMENTS = f"""
SELECT file_name AS source_file, source_seq, is_newest,
       unnest(records) AS record, generate_subscripts(records, 1) AS source_position
FROM ({LANDED_FILES}) WHERE source_seq IS NOT NULL
"""

RECORDS_WITH_POSITION = f"""
SELECT {_RECORD_FIELDS}, source_file, source_seq, source_position, is_newest
FROM ({LANDED_ELEMENTS})
"""

ALL_RECORDS = (
    f"SELECT * EXCLUDE (source_position, is_newest) FROM ({RECORDS_WITH_POSITION})"
)

NEWEST_RECORDS = f"{ALL_RECORDS} WHERE is_newest"

PENDING_RECORDS = f"""
{ALL_RECORDS} WHERE source_file NOT IN (SELECT source_file FROM bronze_readings)
"""

NEW_COLUMNS = f"""
WITH elements AS ({LANDED_ELEMENTS}),
members AS (
  SELECT source_seq, unnest(json_keys(record)) AS name, unnest(json_type(record, '$.*')) AS kind
  FROM elements
)
SELECT name AS column_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS data_type,
       min(source_seq) AS first_seq,
       count(*) AS filled_rows,
       (SELECT count(*) FROM elements) + (SELECT count(*) FROM bronze_readings) - count(*)
         AS null_rows
FROM members
WHERE kind <> 'NULL' AND name NOT IN {tuple(schemas.BRONZE.names)}
GROUP BY name
"""

LANDING_FILE_AUDIT = f"""
SELECT file_name, source_seq, status,
       CASE WHEN status = 'waiting' THEN len(records) END AS record_count, is_newest
FROM (SELECT *, CASE WHEN source_seq IS NULL THEN 'ignored'
                     WHEN file_name IN (SELECT source_file FROM bronze_readings) THEN 'loaded'
                     WHEN records IS NULL THEN 'broken' ELSE 'waiting' END AS status
      FROM ({LANDED_FILES}))
"""

EXACT_INGEST_COVERAGE = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS row_count,
       count(DISTINCT city) AS cities,
       count(DISTINCT (city, crawled_at)) FILTER (city || crawled_at IS NOT NULL) AS readings
FROM bronze_readings GROUP BY ingest_date ORDER BY ingest_date
"""

LAYER_COUNTS = """
SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT city) AS city_count
FROM bronze_readings
UNION ALL SELECT 'silver', count(*), count(DISTINCT city) FROM silver_readings
UNION ALL SELECT 'daily', count(*), count(DISTINCT city) FROM daily_history
"""
