"""Register warehouse tables in the Spark catalog for use by other sessions and tools.

Tables are registered as external tables over the warehouse folders, so no data is copied and
replacing an entry deletes no files. A session that has already read a table must run REFRESH TABLE
to see the output of later runs.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.location import Location
from skyledger.sources.tables import AppendOnlyTable, Table

_BY_DATE = "PARTITIONED BY (date)"
_FOLDER_PROPERTY = "skyledger.folder"
_VERSION_PROPERTY = "skyledger.definition"


class Namespace:
    """A namespace (database) in the session catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.name = name
        self._spark = spark
        self._quoted = f"`{name.replace('`', '``')}`"

    def create(self, root: Location) -> None:
        """Create the namespace for the warehouse at `root` if it does not exist."""
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._quoted} LOCATION {_to_sql_literal(root)}"
        )

    def root(self) -> str | None:
        """Return the warehouse root URI, or None if the namespace does not exist."""
        catalog = self._spark.catalog
        exists = catalog.databaseExists(self._quoted)
        return catalog.getDatabase(self._quoted).locationUri if exists else None

    def table(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._quoted}.{name}")

    def register(self, table: Table | AppendOnlyTable) -> None:
        """Create or update a catalog entry. Raise if an existing one points to another folder."""
        sql = self._spark.sql
        full_name = f"{self._quoted}.{table.name}"
        folder = table.location
        if isinstance(table, AppendOnlyTable):
            df = table.read(all_columns=True)
            layout = "OPTIONS (recursiveFileLookup true)"
        else:
            df = table.read()
            layout = _BY_DATE if table.is_partitioned() else ""
        ddl = f"({df.schema.toDDL()}) USING parquet {layout} LOCATION {_to_sql_literal(folder)}"
        ddl_hash = hashlib.sha256(ddl.encode()).hexdigest()

        if self._spark.catalog.tableExists(full_name):
            existing_properties = dict(sql(f"SHOW TBLPROPERTIES {full_name}").collect())
            if existing_properties.get(_FOLDER_PROPERTY) != folder.qualified:
                raise FileExistsError(
                    f"the table {full_name} does not belong to this warehouse"
                )
            if existing_properties.get(_VERSION_PROPERTY) != ddl_hash:
                sql(f"DROP TABLE {full_name}")
        properties = f"'{_FOLDER_PROPERTY}' = {_to_sql_literal(folder)}, '{_VERSION_PROPERTY}' = '{ddl_hash}'"
        sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} {ddl} TBLPROPERTIES ({properties})"
        )
        if layout == _BY_DATE:
            sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")
        sql(f"REFRESH TABLE {full_name}")


def _to_sql_literal(folder: Location) -> str:
    escaped = folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
