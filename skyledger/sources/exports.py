"""CSV exports for reporting tools."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.runtime import (
    estimate_size_bytes,
    create_small_dataframe,
    generate_unique_id,
)
from skyledger.sources.location import Location
from skyledger.sources.tables import (
    observe_row_count,
    collect_distinct_dates,
    is_on_dates,
)

log = logging.getLogger(__name__)

# Escape quotes per RFC 4180 and preserve whitespace. Null is an empty field; an empty string is "".
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# CSV can be up to ten times a table's stored size, so larger tables are exported as .csv.gz.
MAX_PLAIN_TABLE_BYTES = 16 * 2**20
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def export_csv(rows: DataFrame, folder: Location) -> int:
    """Overwrite the export in `folder` and return its row count. Empty tables are skipped.

    Each task writes a separate file with a header row, gzipped if the table is large.
    """
    if rows.isEmpty():
        log.warning("export %s skipped: the table is empty", folder.name)
        return 0
    folder.claim()
    observed_df, get_row_count = observe_row_count(rows)
    observed_df.write.options(**_get_csv_options(rows)).csv(
        folder.path, mode="overwrite"
    )
    log.info("export %s: %d rows", folder.name, get_row_count())
    return get_row_count()


def export_dates(df: DataFrame, changed_df: DataFrame, folder: Location) -> None:
    """Incrementally update the export of `df` for the dates present in `changed_df`.

    The export is partitioned by date, and only the affected partitions are overwritten. A missing
    or unpartitioned export gets a one-time full write.
    """
    is_partitioned = any(name.startswith("day=") for name in folder.child_names())
    export_df = (
        df.filter(is_on_dates(collect_distinct_dates(changed_df)))
        if is_partitioned
        else df
    )
    folder.claim()
    writer = export_df.withColumn("day", export_df["date"]).write.partitionBy("day")
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if is_partitioned else "static"
    )
    writer.options(**_get_csv_options(df)).csv(folder.path, mode="overwrite")


def read_csv_export(folder: Location, schema: StructType) -> DataFrame:
    """Read a CSV export losslessly, or return an empty DataFrame if it was never written."""
    if not folder.exists():
        return create_small_dataframe(folder.spark, [], schema)
    # Spark parses a quoted "" as null unless nullValue is a string that never occurs in the data.
    reader = folder.spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=generate_unique_id()
    )
    return reader.csv(folder.path, schema, recursiveFileLookup=True)


def _get_csv_options(df: DataFrame) -> dict[str, str | bool]:
    return CSV_DIALECT | (
        _GZIP if estimate_size_bytes(df) > MAX_PLAIN_TABLE_BYTES else {}
    )
