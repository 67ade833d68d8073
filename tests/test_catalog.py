import pytest
from skyledger.sources.warehouse import Warehouse
from tests.builders import date, files, values


def test_update_catalog_does_not_overwrite_table_it_does_not_own(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), namespace="shared")
    spark.sql(f"CREATE NAMESPACE shared LOCATION '{tmp_path}/theirs'")
    spark.range(5).write.saveAsTable("shared.gold_city_stats")
    warehouse.city_stats.overwrite(spark.range(3))
    with pytest.raises(FileExistsError):
        warehouse.update_catalog()
    assert spark.table("shared.gold_city_stats").count() == 5
