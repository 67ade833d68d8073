"""The landing folder, where collectors write numbered JSON batches for the ingest job."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.errors import MissingInputError
from skyledger.functions.batch_names import batch_name, batch_number
from skyledger.functions.times import iso_text
from skyledger.runtime import create_small_dataframe, generate_unique_id
from skyledger.sources.location import Location
from skyledger.sources.tables import (
    FOLDER_STREAM_OPTIONS,
    LoadResult,
    observe_row_count,
)

# Each file is parsed by a single task, so batches are split into files of about 15 MB.
RECORDS_PER_FILE = 25_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class LandingFolder:
    """A folder of batches, exposed as rows of `file_name` and `content`.

    A batch is either a single file containing a JSON array or a subfolder of JSON Lines files
    written by `write_batch`. Each file in a subfolder is returned as a JSON array under the
    subfolder's name, so ingest jobs can handle both formats the same way.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self._spark = location.spark

    def files(self) -> DataFrame:
        """Return one row per current file. Files are opened only if a query needs their content."""
        scan_df = self._scan(self._spark.read)
        nonempty_df = scan_df.select(self._inner_path("_metadata.file_path"), "content")
        # Spark lists zero-byte files but skips them when scanning.
        listed_df = create_small_dataframe(
            self._spark, [(path,) for path in scan_df.inputFiles()], "url string"
        )
        zero_byte_df = listed_df.select(self._inner_path("url")).join(
            nonempty_df, "path", "left_anti"
        )
        return _as_batches(
            nonempty_df.unionByName(zero_byte_df.withColumn("content", F.lit(b"")))
        )

    def stream(self) -> DataFrame:
        """Return a stream that emits each file once. Zero-byte files are skipped."""
        scan_df = self._scan(self._spark.readStream.options(**FOLDER_STREAM_OPTIONS))
        return _as_batches(
            scan_df.select(self._inner_path("_metadata.file_path"), "content")
        )

    def write_batch(
        self, observations: DataFrame, now: dt.datetime | None = None
    ) -> LoadResult:
        """Write observations as the latest batch, numbered by UTC timestamp, and read it back."""
        target = self.location / batch_name(
            self._next_number(now or dt.datetime.now(dt.UTC))
        )
        records_df, get_row_count = observe_row_count(
            observations.withColumn("crawled_at", iso_text("crawled_at"))
        )
        # Write to a hidden staging folder, then rename it so ingest jobs never see a partial batch.
        staging_dir = self.location / f"_arriving-{generate_unique_id()}"
        writer = records_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        writer.json(
            staging_dir.path,
            compression="none",
            encoding="UTF-8",
            ignoreNullFields=False,
        )
        staging_dir.rename(target)
        reader = self._spark.read.schema(schemas.OBSERVATION).option("timeZone", "UTC")
        return LoadResult(reader.json(target.path, mode="FAILFAST"), get_row_count())

    def _next_number(self, now: dt.datetime) -> int:
        """Return a timestamp-based batch number, bumped if needed to exceed all existing ones."""
        timestamp = int(now.astimezone(dt.UTC).strftime("%Y%m%d%H%M%S"))
        if not self.location.exists():
            return timestamp
        max_batch_number = self.files().agg(F.max(batch_number("file_name"))).first()[0]
        return max(timestamp, (max_batch_number or 0) + 1)

    def _scan(self, reader) -> DataFrame:
        if not self.location.exists():
            raise MissingInputError(f"landing folder {self.location} does not exist")
        reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.option("recursiveFileLookup", True).load(self.location.path)

    def _inner_path(self, url_column: str) -> Column:
        # Deriving paths from file metadata lets Spark prune files that a filter excludes.
        return F.substring_index(url_column, f"{self.location.url_path}/", -1).alias(
            "path"
        )


def _as_batches(files_df: DataFrame) -> DataFrame:
    encoded_name = F.substring_index("path", "/", 1)
    text = F.col("content").cast("string")
    joined_lines = F.replace(F.btrim(text, F.lit("\n")), F.lit("\n"), F.lit(","))
    return files_df.select(
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.when(
            F.col("path").contains("/"), F.concat(F.lit("["), joined_lines, F.lit("]"))
        )
        .otherwise(text)
        .alias("content"),
    )
