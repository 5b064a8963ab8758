"""Stateful change tracking that pairs each new record version with the one it replaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    lpad,
    substr,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from marketmart.schema.base import TIMESTAMP

# Maximum number of digits in a 64-bit integer after offsetting it to be positive.
_SORT_KEY_DIGITS = 20


def track_version_changes(updates: DataFrame, key: str, payload: Column) -> DataFrame:
    """Emit one row of ``old`` and ``new`` payloads per key whose latest version changes in a batch.

    ``payload`` is a struct; ``old`` is null for a key's first version. Versions are ordered by
    ``updated_at``, then ``update_id``. The state store holds one version per key, and each batch
    reads state only for its own keys. No built-in streaming operator exposes the value that it
    overwrites, so this step runs in Python and requires pandas on the executors.
    """
    since_epoch = col("updated_at") - lit("1970-01-01").cast(TIMESTAMP)
    epoch_micros = since_epoch.cast("decimal(19,6)") * 10**6
    # Encode the sort key and payload as a single string that sorts in version order.
    version = concat(
        _to_sortable_string(epoch_micros),
        _to_sortable_string(col("update_id")),
        to_json(payload),
    )
    versions = updates.select(col(key).alias("key"), version.alias("version"))

    def deduplicate_versions(pdf_iter):
        """Keep the latest version per key in each chunk to reduce shuffle volume for hot keys."""
        for pdf in pdf_iter:
            yield pdf.sort_values("version").drop_duplicates("key", keep="last")

    def update_state_if_newer(_, pdf_iter, state):
        previous = latest = state.get[0] if state.exists else ""
        for pdf in pdf_iter:
            latest = max(latest, *pdf["version"])
        if latest != previous:
            state.update((latest,))
            yield pdf.head(1).assign(version=latest, old=previous)

    changes = (
        versions.mapInPandas(deduplicate_versions, versions.schema)
        .groupBy("key")
        .applyInPandasWithState(
            update_state_if_newer,
            f"{versions.schema.toDDL()}, old string",
            "version string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    payload_schema = updates.select(payload).schema[0].dataType

    def parse_payload(column_name: str) -> Column:
        payload_json = substr(column_name, lit(2 * _SORT_KEY_DIGITS + 1))
        return when(payload_json != "", from_json(payload_json, payload_schema))

    return changes.select(
        col("key").alias(key),
        parse_payload("old").alias("old"),
        parse_payload("version").alias("new"),
    )


def _to_sortable_string(number: Column) -> Column:
    """Encode an integer as a zero-padded string that preserves numeric order, with nulls first."""
    shifted = number.cast(f"decimal({_SORT_KEY_DIGITS},0)") + lit(2**63 - 1) + 2
    return lpad(zeroifnull(shifted).cast("string"), _SORT_KEY_DIGITS, "0")
