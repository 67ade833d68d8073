"""The warehouse: all persistent state for a deployment, under a single root folder."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.runtime import run_concurrently, create_scratch_folder
from skyledger.sources.catalog import Namespace
from skyledger.sources.exports import export_csv
from skyledger.sources.landing import LandingFolder
from skyledger.sources.location import Location
from skyledger.sources.tables import DatedTable, AppendOnlyTable, Table

log = logging.getLogger(__name__)


class Warehouse:
    """Defines the tables and folders shared by the jobs. Each is created on first write.

    If `namespace` is set, refresh and streaming jobs also keep the tables registered there.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = None if namespace is None else Namespace(spark, namespace)
        self.root = folder = Location(spark, root)

        self.landing = LandingFolder(folder / "landing")
        self.observations = AppendOnlyTable(
            folder / "observations", schemas.OBSERVATION
        )
        self.live_snapshots = AppendOnlyTable(
            folder / "live_weather_snapshots", schemas.LIVE_SNAPSHOT
        )
        self.live_board = Table(folder / "live_weather_board", schemas.LIVE_SNAPSHOT)

        self.rejected_responses = AppendOnlyTable(folder / "quarantine_responses")
        self.broken_batches = AppendOnlyTable(folder / "quarantine_batches")
        self.rejected_records = Table(folder / "quarantine_records")

        self.bronze = AppendOnlyTable(
            folder / "bronze_weather_raw", schemas.STORED_BRONZE
        )
        self.loaded_batches = AppendOnlyTable(
            folder / "bronze_loaded_batches", schemas.BATCH_NAME
        )
        self.silver = DatedTable(folder / "silver_weather_clean", schemas.SILVER)
        self.daily = DatedTable(folder / "gold_weather_daily", schemas.DAILY)
        self.daily_by_country = DatedTable(
            folder / "gold_daily_by_country", schemas.DAILY
        )
        self.recent_days = Table(folder / "gold_recent_days", schemas.DAILY_VERSION)
        self.latest = Table(folder / "gold_weather_latest", schemas.SILVER)
        self.coverage = Table(folder / "gold_history_coverage")
        self.city_stats = Table(folder / "gold_city_stats")
        self.features = DatedTable(folder / "gold_ml_features")

        self.training_runs = AppendOnlyTable(folder / "gold_ml_runs")
        self.metrics = Table(folder / "gold_ml_metrics")
        self.importance = Table(folder / "gold_ml_feature_importance")
        self.holdout_predictions = Table(folder / "gold_ml_predictions")
        self.full_predictions = Table(folder / "gold_ml_full_predictions")
        self.forecast = Table(folder / "gold_ml_forecast")

        self.models = folder / "models"
        self.exports = folder / "exports"
        self.progress = folder / "progress"
        self.stream_checkpoints = folder / "stream_checkpoints"

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        bronze: DataFrame | None = None,
        silver: DataFrame | None = None,
        daily: DataFrame | None = None,
        namespace: str | None = None,
    ) -> Warehouse:
        """Create a temporary warehouse seeded with the given layers; it is deleted on exit."""
        warehouse = cls(spark, create_scratch_folder(spark).path, namespace)
        layers = {
            warehouse.bronze: bronze,
            warehouse.silver: silver,
            warehouse.daily: daily,
        }
        tasks = (
            partial(table.append, df) for table, df in layers.items() if df is not None
        )
        run_concurrently(spark, *tasks)
        return warehouse

    def layers(self) -> tuple[Table | AppendOnlyTable, ...]:
        """Return the tables used for reporting, from bronze through to the forecast."""
        data_tables = (
            self.bronze,
            self.silver,
            self.daily,
            self.latest,
            self.features,
            self.city_stats,
        )
        prediction_tables = (
            self.holdout_predictions,
            self.full_predictions,
            self.forecast,
        )
        return (*data_tables, *prediction_tables, self.metrics, self.importance)

    def existing_tables(self) -> list[Table | AppendOnlyTable]:
        tables = (
            value
            for value in vars(self).values()
            if isinstance(value, Table | AppendOnlyTable)
        )
        return [table for table in tables if table.exists()]

    def register_views(self) -> None:
        """Register each existing table as a temporary view in this session."""
        for table in self.existing_tables():
            table.read().createOrReplaceTempView(table.name)

    def update_catalog(self) -> None:
        """Sync each table's schema and partitions to the catalog, if a namespace is configured."""
        if self.namespace:
            self.namespace.create(self.root)
            tasks = (
                partial(self.namespace.register, table)
                for table in self.existing_tables()
            )
            run_concurrently(self.spark, *tasks)

    def export(self, table: Table) -> int:
        """Export a table as CSV under its own name. Missing or empty tables are skipped."""
        if not table.exists():
            log.warning("export %s skipped: the table is missing", table.name)
            return 0
        return export_csv(table.read(), self.exports / table.name)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table, export it as CSV and return the rows read back from storage."""
        table.overwrite(df)
        stored_df = table.read()
        export_csv(stored_df, self.exports / table.name)
        return stored_df
