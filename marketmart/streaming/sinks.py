"""Idempotent sinks: replaying a micro-batch after a restart does not duplicate data."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketmart.operators.frames import create_literal_df
from marketmart.schema import TableSpec
from marketmart.sources.warehouse import Warehouse

# Spark's micro-batch IDs start at 0, so -1 is reserved for a table's initial contents.
INITIAL_BATCH_ID = -1


class BatchTable:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its partition."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec

    def open(self) -> None:
        """Create the table if it has not been initialized."""
        if not self.warehouse.is_complete(self.spec.name):
            with self.warehouse.rebuilding(self.spec.name):
                self.write(
                    INITIAL_BATCH_ID,
                    create_literal_df(self.warehouse.spark, [], self.spec.ddl),
                )

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.select(*self.spec.columns).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.warehouse.path(self.spec.name)}/batch_id={batch_id}"


class RunningTotals:
    """A small table of running sums per primary key, updated with each micro-batch's deltas.

    Each batch reads the previous batch's snapshot, never the output table. Only the latest batch
    can be replayed, so two alternating snapshots are enough. Groups whose ``counter`` column
    drops to 0 are removed.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, counter: str):
        self.warehouse = warehouse
        self.spec = spec
        self.counter = counter
        self.snapshots = Warehouse(
            warehouse.spark, f"{warehouse.root}/_totals/{spec.name}"
        )

    def open(self, initial_deltas: DataFrame | None = None) -> None:
        """Create the table with its initial totals if it has not been initialized."""
        if self.warehouse.is_complete(self.spec.name):
            return
        if initial_deltas is None:
            initial_deltas = create_literal_df(self.warehouse.spark, [], self.spec.ddl)
        with self.warehouse.rebuilding(self.spec.name):
            self._store(INITIAL_BATCH_ID, initial_deltas)

    def add(self, batch_id: int, deltas: DataFrame) -> None:
        previous_totals = self.snapshots.read(self._snapshot(batch_id - 1))
        self._store(
            batch_id, previous_totals.unionByName(deltas.select(*self.spec.columns))
        )

    def _snapshot(self, batch_id: int) -> TableSpec:
        snapshot_name = (
            "opening" if batch_id == INITIAL_BATCH_ID else ("even", "odd")[batch_id % 2]
        )
        return replace(self.spec, name=snapshot_name)

    def _store(self, batch_id: int, df: DataFrame) -> None:
        sum_exprs = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in self.spec.columns.items()
            if name not in self.spec.primary_key
        )
        totals = (
            df.groupBy(*self.spec.primary_key)
            .agg(*sum_exprs)
            .filter(col(self.counter) != 0)
        )
        self.warehouse.replace(
            self.spec, self.snapshots.replace(self._snapshot(batch_id), totals)
        )
