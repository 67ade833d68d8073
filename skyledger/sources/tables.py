"""Tables stored as plain Parquet folders, readable by any tool. Each assumes a single writer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.errors import MissingInputError
from skyledger.runtime import (
    is_broadcastable,
    create_small_dataframe,
    generate_unique_id,
)
from skyledger.sources.location import Location

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

FOLDER_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    # Split a large backlog into micro-batches, so a failure reprocesses only one of them.
    "maxBytesPerTrigger": 2**40,
    # By default Spark ignores late-arriving files modified over a week before the newest file.
    "maxFileAge": "36500d",
}

# Each task writes one file per date, so repartition by date first when there are more than this.
MAX_DATES_PER_TASK = 100

COMPRESSION = "zstd"


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gets its row count after an action."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    return observed_df, lambda: observation.get["rows"]


def collect_distinct_dates(rows: DataFrame) -> list[str]:
    """Collect the distinct dates to the driver. Their cardinality is low even for large tables.

    Dates are returned as strings because Spark supports years outside Python's date range.
    """
    return [
        date
        for (date,) in rows.select("date")
        .distinct()
        .selectExpr("string(date)")
        .collect()
    ]


def is_on_dates(dates: Sequence[str]) -> Column:
    """Build a `date IN (...)` predicate that supports partition pruning and file skipping."""
    date_literals = ", ".join(f"DATE '{date}'" for date in dates)
    return F.expr(f"date IN ({date_literals})") if dates else F.lit(False)


def _should_repartition_by_date(rows: DataFrame, dates: Sequence[str] = ()) -> bool:
    """Return whether a shuffle by date is cheap (small input) or cuts file count (many dates)."""
    return (
        is_broadcastable(rows)
        or len(dates or collect_distinct_dates(rows)) > MAX_DATES_PER_TASK
    )


class Table:
    """A table rewritten in full on each write. If missing, it reads as empty given a schema."""

    _by_date = False

    def __init__(self, location: Location, schema: StructType | None = None) -> None:
        self.location = location
        self.name = location.name
        self.schema = schema
        self._spark = location.spark
        self._staged = Location(location.spark, f"{location}.staged")
        self._installing = self._staged / "_INSTALLING"

    def exists(self) -> bool:
        return self.location.is_committed() or self._installing.exists()

    def is_partitioned(self) -> bool:
        return any(name.startswith("date=") for name in self.location.child_names())

    def read(self) -> DataFrame:
        """Read the table, applying the staged result of any merge interrupted during its commit."""
        if self._installing.exists():
            return self._with_staged(
                self._own_columns(self._spark.read.parquet(self._staged.path))
            )
        return self._read_installed()

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite data and schema with rows derived from other tables; return the row count."""
        self._finish_interrupted()
        return self._write(
            rows, "overwrite", self._by_date, partitionOverwriteMode="static"
        )

    def merge(self, incoming_df: DataFrame, merge_fn: MergeFunction) -> DataFrame:
        """Replace the rows `incoming_df` can affect with `merge_fn(existing_df, incoming_df)`.

        The result is fully written to a staging folder before it is committed to the table, so a
        failure at any point leaves either the old rows or a complete staged copy, which the next
        write commits. Returns the staged result, including any columns added by `merge_fn`. It
        remains readable until the next merge.
        """
        self._finish_interrupted()
        merged_df = merge_fn(self.rows_near(incoming_df), incoming_df)
        self.location.claim()
        self._staged.claim()
        merged_df.write.mode("overwrite").parquet(
            self._staged.path, compression=COMPRESSION
        )
        self._installing.touch()
        staged_df = self._spark.read.schema(merged_df.schema).parquet(self._staged.path)
        self._install(staged_df)
        return staged_df

    def rows_near(self, incoming_df: DataFrame) -> DataFrame:
        """Return existing rows that could share a key with `incoming_df` (all rows by default)."""
        return self.read()

    def _read_installed(self) -> DataFrame:
        if self.schema is None:
            if not self.location.is_committed():
                raise MissingInputError(
                    f"table {self.location} has not been written yet"
                )
            return self._spark.read.parquet(self.location.path)
        if not self.location.exists():
            return create_small_dataframe(self._spark, [], self.schema)
        return self._own_columns(
            self._spark.read.schema(self.schema).parquet(self.location.path)
        )

    def _with_staged(self, staged_df: DataFrame) -> DataFrame:
        return staged_df

    def _finish_interrupted(self) -> None:
        if self._installing.exists():
            self._install(self._spark.read.parquet(self._staged.path))

    def _install(self, staged_df: DataFrame) -> None:
        rebalance = self._by_date and _should_repartition_by_date(staged_df)
        self._write(
            staged_df,
            "overwrite",
            self._by_date,
            rebalance,
            partitionOverwriteMode="dynamic",
        )
        self._installing.rename(self._staged / "_INSTALLED")

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        return rows if self.schema is None else rows.to(self.schema)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        by_date: bool,
        gather: bool = True,
        **options: str,
    ) -> int:
        self.location.claim()
        rows = self._own_columns(rows)
        # Rebalancing coalesces small date partitions and splits skewed ones across tasks.
        rows, get_row_count = observe_row_count(
            rows.hint("rebalance", "date") if by_date and gather else rows
        )
        if by_date:
            rows = rows.sortWithinPartitions("date", "city")
        writer = rows.write.options(compression=COMPRESSION, **options)
        writer.parquet(self.location.path, mode, "date" if by_date else None)
        self.location.mark_committed()
        return get_row_count()


class DatedTable(Table):
    """A table partitioned by `date`. Merges read and rewrite only the affected partitions.

    Each file is sorted by `city`, so queries that filter on a few cities can skip most of it.
    """

    _by_date = True

    def append(
        self,
        rows: DataFrame,
        source_df: DataFrame | None = None,
        dates: Sequence[str] = (),
    ) -> int:
        """Append rows without modifying existing files and return the number appended.

        Large loads spanning few dates are written without a shuffle. If `rows` is an
        expensive-to-compute subset of another DataFrame, pass that as `source_df` to estimate the
        size and dates from it instead. Pass its `dates`, if known, to avoid an extra scan.
        """
        self._finish_interrupted()
        rebalance = _should_repartition_by_date(
            rows if source_df is None else source_df, dates
        )
        return self._write(rows, "append", by_date=True, gather=rebalance)

    def overwrite_unpartitioned(self, rows: DataFrame) -> int:
        """Overwrite the table without partitioning, avoiding the shuffle by date.

        Merges are not supported until the next `overwrite`.
        """
        self._finish_interrupted()
        return self._write(
            rows, "overwrite", by_date=False, partitionOverwriteMode="static"
        )

    def rows_of_cities_near(self, incoming_df: DataFrame) -> DataFrame:
        """Return `rows_near` with a pushed-down filter on the city range of `incoming_df`."""
        min_city, max_city = incoming_df.agg(F.min("city"), F.max("city")).first()
        return self.rows_near(incoming_df).filter(
            F.col("city").between(F.lit(min_city), F.lit(max_city))
        )

    def rows_near(self, incoming_df: DataFrame, dates: Sequence[str] = ()) -> DataFrame:
        """Read the partitions for the dates in `incoming_df`, without listing files in any others.

        Pass `dates`, if known, to avoid scanning `incoming_df` for them.
        """
        self._finish_interrupted()
        existing_partitions = {
            name for name in self.location.child_names() if name.startswith("date=")
        }
        incoming_partitions = (
            {f"date={date}" for date in dates or collect_distinct_dates(incoming_df)}
            if existing_partitions
            else set()
        )
        paths = [
            (self.location / name).path
            for name in sorted(existing_partitions & incoming_partitions)
        ]
        schema = self.schema or incoming_df.schema
        if not paths:
            return create_small_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths).select(*schema.names)

    def _with_staged(self, staged_df: DataFrame) -> DataFrame:
        unchanged_df = self._read_installed().filter(
            ~is_on_dates(collect_distinct_dates(staged_df))
        )
        return staged_df.unionByName(unchanged_df)


@dataclass(frozen=True)
class LoadResult:
    """The result of a write: the rows read back from storage and their count."""

    rows: DataFrame
    row_count: int


class AppendOnlyTable:
    """An append-only table with one folder per load. Later loads may add columns.

    A load is visible only once committed and is never rewritten after that, so appends with the
    same `load_id` are idempotent.
    """

    def __init__(self, location: Location, schema: StructType | None = None) -> None:
        self.location = location
        self.name = location.name
        self.schema = schema
        self._spark = location.spark
        self._receipts = location / "_committed"

    def exists(self) -> bool:
        return bool(self.load_ids())

    def load_ids(self) -> list[str]:
        """Return the IDs of committed loads.

        Uses two directory listings; only interrupted loads need an individual `_SUCCESS` check.
        """
        name_parts = (name.partition("load=") for name in self.location.child_names())
        commit_markers = set(self._receipts.child_names())
        candidate_ids = (load_id for prefix, _, load_id in name_parts if not prefix)
        return [
            load_id
            for load_id in candidate_ids
            if load_id in commit_markers or self._folder(load_id).is_committed()
        ]

    def append(self, rows: DataFrame, load_id: str | None = None) -> LoadResult:
        load_id = load_id or generate_unique_id()
        folder = self._folder(load_id)
        reader = self._spark.read.schema(rows.schema)
        if folder.is_committed():
            get_row_count = reader.parquet(folder.path).count
        else:
            rows, get_row_count = observe_row_count(rows)
            rows.write.mode("overwrite").parquet(folder.path, compression=COMPRESSION)
        (self._receipts / load_id).touch()
        return LoadResult(reader.parquet(folder.path), get_row_count())

    def read(
        self, all_columns: bool = False, loads: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given `loads`, or all committed loads by default.

        Merges their schemas if `all_columns` is set or the table has no declared schema.
        """
        loads = [
            self._folder(load_id).path
            for load_id in (self.load_ids() if loads is None else loads)
        ]
        if not loads:
            if self.schema is None:
                raise MissingInputError(
                    f"table {self.location} has not been written yet"
                )
            return create_small_dataframe(self._spark, [], self.schema)
        schema = self.schema
        if all_columns or schema is None:
            # All files in a load share a schema, so infer it from the first file of each load.
            schema_reader = self._spark.read.option("pathGlobFilter", "part-00000*")
            schema = schema_reader.parquet(*loads, mergeSchema=True).schema
        return self._spark.read.schema(schema).parquet(*loads)

    def stream(self) -> DataFrame:
        """Stream all existing and future loads, using the declared schema if there is one."""
        if not self.location.exists():
            raise MissingInputError(f"table {self.location} has not been written yet")
        reader = self._spark.readStream.options(**FOLDER_STREAM_OPTIONS)
        return reader.schema(self.schema or self.read().schema).parquet(
            self.location.path
        )

    def _folder(self, load_id: str) -> Location:
        return self.location / f"load={load_id}"
