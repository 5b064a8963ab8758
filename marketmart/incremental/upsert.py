"""Upserts into a stored table, keeping the latest version of each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from marketmart.operators.ranking import first_per_group
from marketmart.schema import TableSpec
from marketmart.sources.warehouse import Warehouse


def upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    updates: DataFrame,
    version_ordering: Sequence[Column],
) -> None:
    """Merge ``updates`` into the table, keeping the latest version of each primary key.

    ``version_ordering`` must sort the latest version first. Stored rows are ranked together with
    the updates, so duplicates, stale updates and replays rewrite no files.
    """

    def merge_updates(stored: DataFrame) -> DataFrame:
        versions = stored.unionByName(updates.select(*spec.columns))
        return first_per_group(versions, spec.primary_key, version_ordering)

    warehouse.revise(spec, updates.select(*spec.primary_key), merge_updates)
