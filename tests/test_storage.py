from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.errors import MissingInputError
from skyledger.operators.daily import accumulate_daily
from skyledger.runtime import create_scratch_folder, create_small_dataframe
from skyledger.sources.exports import export_csv, read_csv_export
from skyledger.sources.tables import DatedTable, AppendOnlyTable, Table
from tests.builders import daily, day, values
from tests.comparison import assert_same_rows


def with_executor_failure(df):
    """Return `df` with a column that raises an error when evaluated on the executors."""
    return df.repartition(2).withColumn(
        "avg_temp_c", F.raise_error(F.col("city")).cast("double")
    )


@pytest.mark.parametrize("kind", [Table, DatedTable])
def test_executor_failure_during_merge_leaves_table_unchanged(spark, folder, kind):
    table = kind(folder / "days", schemas.DAILY)
    table.overwrite(daily(spark, day(1, 1.0), day(2, 2.0)))
    with pytest.raises(Exception, match="Alder"):
        table.merge(with_executor_failure(daily(spark, day(2, 9.0))), accumulate_daily)
    assert values(table.read(), "avg_temp_c") == [1.0, 2.0]


@pytest.mark.parametrize("kind", [Table, DatedTable])
def test_merge_interrupted_during_commit_loses_no_data(
    spark, folder, kind, monkeypatch
):
    table = kind(folder / "days", schemas.DAILY)
    table.overwrite(daily(spark, day(1, 1.0), day(2, 2.0), day(2, 3.0, city="Birch")))
    original_write = table._write

    def fail_after_partial_write(df, *args, **kwargs):
        original_write(df.filter("city = 'Alder'"), *args, **kwargs)
        raise ConnectionError

    monkeypatch.setattr(table, "_write", fail_after_partial_write)
    with pytest.raises(ConnectionError):
        table.merge(daily(spark, day(2, 9.0)), accumulate_daily)

    reopened_table = kind(folder / "days", schemas.DAILY)
    assert values(reopened_table.read(), "avg_temp_c") == [1.0, 3.0, 9.0]
    reopened_table.merge(daily(spark, day(3, 4.0)), accumulate_daily)
    parquet_df = spark.read.parquet(reopened_table.location.path)
    assert values(parquet_df, "avg_temp_c") == [1.0, 3.0, 4.0, 9.0]


def test_overwrite_replaces_rows_and_schema(spark, folder):
    table = Table(folder / "result")
    with pytest.raises(MissingInputError):
        table.read()
    table.overwrite(daily(spark, day(1)))
    assert table.overwrite(spark.range(3)) == 3
    assert_same_rows(table.read(), spark.range(3))


def test_unmanaged_files_are_never_overwritten(spark, folder):
    unmanaged_file = Path(folder.path, "days", "notes.txt")
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not ours")
    df = daily(spark, day(1))
    table = DatedTable(folder / "days", schemas.DAILY)
    for write in (
        lambda: table.overwrite(df),
        lambda: table.merge(df, accumulate_daily),
        lambda: export_csv(df, folder / "days"),
    ):
        with pytest.raises(FileExistsError):
            write()
    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]


def test_append_is_atomic_and_idempotent_per_load(spark, folder):
    table = AppendOnlyTable(folder / "log", schemas.DAILY)
    df = daily(spark, day(1), day(2))
    with pytest.raises(Exception, match="Alder"):
        table.append(with_executor_failure(df), "first")
    assert not table.exists()
    assert [
        table.append(df, name).row_count for name in ("first", "first", "second")
    ] == [2] * 3
    assert table.read().count() == spark.read.parquet(table.location.path).count() == 4


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=30))
@example([None, "", " ", " a ", '"', '""', "a,b", "a\nb", "a\r\nb", "\r", "\\", '\\"'])
@example(
    ["\0", "a\0", "\N{BYTE ORDER MARK}a", "𠮷", "'", "\t", "\n", "city", "#x", "null"]
)
def test_csv_export_round_trips_arbitrary_strings(spark, names):
    schema = "city string, x double, last string"
    df = create_small_dataframe(
        spark, [(name, 0.1 + 0.2, name) for name in names], schema
    )
    target = create_scratch_folder(spark) / "export"
    assert export_csv(df, target) == len(names)
    assert_same_rows(read_csv_export(target, df.schema), df)


def test_csv_export_overwrites_previous_export_and_skips_empty_table(spark, folder):
    target = folder / "export"
    assert export_csv(daily(spark), target) == 0
    assert not target.exists()
    assert read_csv_export(target, schemas.DAILY).count() == 0
    export_csv(daily(spark, day(1), day(2)), target)
    export_csv(daily(spark, day(3)), target)
    header, line = next(Path(target.path).glob("*.csv")).read_text().splitlines()
    assert header.split(",") == schemas.DAILY.names
    assert line.startswith("Alder,XA,2024-01-03,20.0,22.0,18.0,,")
    assert read_csv_export(target, schemas.DAILY).count() == 1
