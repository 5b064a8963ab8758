"""Order line upserts. Each update either replaces a whole line or deletes it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketmart.incremental.orders import latest_version_ordering
from marketmart.operators.frames import union_all
from marketmart.operators.key_sets import KeySet
from marketmart.operators.ranking import first_per_group
from marketmart.schema.base import LINE_REMOVALS, ORDER_ITEMS, VERSIONED_LINES
from marketmart.sources.warehouse import Warehouse

LINE_KEY = list(ORDER_ITEMS.primary_key)


def get_latest_line_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each line. ``removed`` is never null in the result."""
    latest = first_per_group(versions, LINE_KEY, latest_version_ordering())
    return latest.withColumn("removed", col("removed").eqNullSafe(True))


def upsert_lines(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge updates into the stored lines, recording deletes in a separate tombstone table."""
    warehouse.create_if_absent(LINE_REMOVALS)
    keys = updates.select(*LINE_KEY).distinct()
    tombstones = warehouse.read(LINE_REMOVALS).join(keys, LINE_KEY, "semi")
    new_tombstones = (
        updates.filter("removed").select(*tombstones.columns).subtract(tombstones)
    )
    if not new_tombstones.isEmpty():
        warehouse.append(LINE_REMOVALS, new_tombstones)

    def merge_updates(stored: DataFrame) -> DataFrame:
        versions = union_all(
            [stored, updates, tombstones.withColumn("removed", lit(True))]
        )
        return get_latest_line_versions(versions).filter(~col("removed"))

    warehouse.revise(VERSIONED_LINES, keys, merge_updates)


def current_lines(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the lines with the updates applied, without writing to the warehouse."""
    updated = get_latest_line_versions(updates).filter(~col("removed"))
    unchanged = KeySet(updates.select(*LINE_KEY)).others(lines)
    return unchanged.unionByName(updated.select(*ORDER_ITEMS.columns))
