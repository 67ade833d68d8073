"""Tests that stored tables and large exports are compressed without data loss."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators.daily import accumulate_daily
from skyledger.sources import exports
from tests.builders import daily, day
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "export",
    [exports.export_csv, lambda df, target: exports.export_dates(df, df, target)],
)
def test_large_table_is_exported_as_gzipped_csv(spark, folder, monkeypatch, export):
    monkeypatch.setattr(exports, "MAX_PLAIN_TABLE_BYTES", 0)
    df = daily(spark, day(1, city=' Å "b",\nc'), day(2, city=""))
    target = folder / "days"
    export(df, target)
    files = list(Path(target.path).rglob("part-*"))
    headers = {
        gzip.decompress(file.read_bytes()).decode().partition("\n")[0] for file in files
    }
    assert headers == {",".join(df.columns)}
    assert_same_rows(exports.read_csv_export(target, df.schema), df)


def test_appended_and_merged_rows_are_stored_with_zstd(spark, warehouse):
    warehouse.daily.append(daily(spark, day(1)))
    warehouse.daily.merge(daily(spark, day(2)), accumulate_daily)
    files = Path(warehouse.daily.location.path).rglob("part-*")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    assert_same_rows(warehouse.daily.read(), daily(spark, day(1), day(2)))
