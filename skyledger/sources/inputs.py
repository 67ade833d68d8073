"""Readers for the input and archived Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.errors import MissingInputError
from skyledger.sources.location import Location

# Below this size a Parquet table is often a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 128 * 2**20
_MIN_BYTES_PER_PARSING_TASK = 64 * 2**10


@dataclass(frozen=True)
class Inputs:
    """Reads each `<data_dir>/<name>.parquet` file or folder with its declared schema."""

    spark: SparkSession
    data_dir: str

    @property
    def stations(self) -> DataFrame:
        """The cities to fetch weather for, one row per city."""
        return self._scan("stations", schemas.STATION)

    @property
    def weather_codes(self) -> DataFrame:
        """The description and live label of each weather code."""
        return self._scan("weather_codes", schemas.WEATHER_CODE)

    @property
    def api_responses(self) -> DataFrame:
        """Raw API responses fetched by the collectors."""
        return self._scan_json_texts("api_responses", schemas.RESPONSE)

    @property
    def live_responses(self) -> DataFrame:
        """Raw API responses fetched for the live view."""
        return self._scan_json_texts("live_responses", schemas.RESPONSE)

    @property
    def landing_files(self) -> DataFrame:
        """A landing folder archived as one row per file."""
        return self._scan_json_texts("landing_files", schemas.LANDED_FILE)

    @property
    def bronze_readings(self) -> DataFrame:
        """Raw ingested records, including duplicates and invalid rows."""
        return self._scan("bronze_readings", schemas.BRONZE)

    @property
    def silver_readings(self) -> DataFrame:
        """Cleaned readings, one row per city and fetch time."""
        return self._scan("silver_readings", schemas.SILVER)

    @property
    def daily_history(self) -> DataFrame:
        """Daily aggregates, one row per city and date."""
        return self._scan("daily_history", schemas.DAILY)

    @property
    def daily_pending(self) -> DataFrame:
        """Versions of daily rows that have not been merged into the history yet."""
        return self._scan("daily_pending", schemas.DAILY)

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        location = self._location(name)
        if not location.exists():
            raise MissingInputError(f"input table {location} does not exist")
        return self.spark.read.schema(schema).parquet(location.path)

    def _scan_json_texts(self, name: str, schema: StructType) -> DataFrame:
        """Read a table of JSON strings, repartitioning small tables to parallelize parsing.

        JSON compresses so well that a table too small to split can still take minutes to parse.
        """
        df = self._scan(name, schema)
        size_bytes = self._location(name).size()
        num_tasks = min(
            size_bytes // _MIN_BYTES_PER_PARSING_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return (
            df.repartition(num_tasks)
            if num_tasks > 1 and size_bytes < _SMALL_TABLE_BYTES
            else df
        )

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.data_dir) / f"{name}.parquet"
