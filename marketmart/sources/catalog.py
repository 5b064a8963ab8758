"""A warehouse whose tables are also registered in Spark's catalog.

Registration enables three features that plain files lack: querying tables by name in Spark SQL,
optimizer statistics, and bucketing fact tables by their join key.
"""

from __future__ import annotations

import hashlib
import json
import threading
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from marketmart.errors import WarehouseError
from marketmart.filesystem import qualify_path
from marketmart.schema import TableSpec
from marketmart.sources.warehouse import MONTH_COLUMN, Warehouse

# Tables are written concurrently, so writers can race to create the database.
_CREATE_LOCK = threading.Lock()


class CatalogWarehouse(Warehouse):
    """Registers each table it writes as an external table in a single database."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        buckets: int | None = None,
    ):
        """
        Args:
            database: Catalog database name. Defaults to the name this warehouse was last written
                under, or else a name unique to ``root``.
            buckets: If given, tables with a ``cluster_by`` key are hashed into this many buckets,
                so that they join without a shuffle. Spark cannot split a bucket during a join, so
                leave this unset if order lines may be heavily skewed towards a single order.
        """
        super().__init__(spark, root)
        # Key the state file by root path so a copied warehouse does not inherit the database name.
        digest = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        self._database_note = f"database_{digest}"
        self.database = (
            database or self.read_note(self._database_note) or f"marketmart_{digest}"
        )
        self.buckets = buckets

    def table_name(self, spec: TableSpec) -> str:
        return f"`{self.database}`.`{spec.name}`"

    def stored_buckets(self, spec: TableSpec) -> int | None:
        return self._registration(spec).get("num_buckets")

    def register(self, spec: TableSpec) -> None:
        """Register an existing table in the catalog if it is not already registered."""
        if self._registration(spec):
            return
        self._create_database()
        schema = self._scan_files(spec).schema
        partitioning = (
            f"PARTITIONED BY ({MONTH_COLUMN})" if MONTH_COLUMN in schema.names else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.table_name(spec)} ({schema.toDDL()}) USING parquet {partitioning} "
            f"LOCATION {_sql_string_literal(self.path(spec.name))}"
        )
        if partitioning:
            self.spark.catalog.recoverPartitions(self.table_name(spec))

    def analyze(self, spec: TableSpec) -> None:
        """Refresh the size, row count and column statistics used by the optimizer."""
        self.register(spec)
        self.spark.sql(
            f"ANALYZE TABLE {self.table_name(spec)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        super().append(spec, df)
        self._refresh(spec)

    def _create_database(self) -> None:
        with _CREATE_LOCK:
            if self.spark.catalog.databaseExists(f"`{self.database}`"):
                return
            self.write_note(self._database_note, self.database)
            # DROP DATABASE deletes its location, so use an empty directory next to the tables.
            location = _sql_string_literal(f"{self.root}/_catalog")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
            )

    def _registration(self, spec: TableSpec) -> dict:
        """Return the table's catalog metadata, or an empty dict if it is not registered.

        Raises ``WarehouseError`` if the name is registered at a different location, so that an
        unrelated table is never read or overwritten.
        """
        name = self.table_name(spec)
        if not self.spark.catalog.tableExists(name):
            return {}
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        location = metadata.get("location", "nowhere")
        path_variants = {
            qualify_path(self.spark, path) for path in (location, unquote(location))
        }
        if self.path(spec.name) not in path_variants:
            raise WarehouseError(
                f"{name} belongs to {location}; choose another database name"
            )
        return metadata

    def _refresh(self, spec: TableSpec) -> None:
        if self.spark.catalog.tableExists(self.table_name(spec)):
            self.spark.catalog.refreshTable(self.table_name(spec))

    def _scan(self, spec: TableSpec) -> DataFrame:
        if self._registration(spec):
            table_df = self.spark.table(self.table_name(spec))
            # If the catalog schema lacks columns, fall back to a file scan to read them as null.
            if set(spec.columns) <= set(table_df.columns):
                return table_df
        return self._scan_files(spec)

    def _overwrite(self, spec: TableSpec, df: DataFrame, whole_table: bool) -> None:
        buckets = self.stored_buckets(spec)
        if whole_table:
            buckets = self.buckets if spec.cluster_by else None
        self._create_database()
        writer = self._writer(spec, df, whole_table, buckets)
        writer.saveAsTable(
            self.table_name(spec), mode="overwrite", path=self.path(spec.name)
        )
        # Micro-batches write through a separate session, so refresh this session's file listing.
        self._refresh(spec)

    def _empty_month(self, spec: TableSpec, month: int) -> None:
        super()._empty_month(spec, month)
        self._refresh(spec)


def _sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
