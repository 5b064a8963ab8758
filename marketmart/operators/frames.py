"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, from_json, inline, lit, struct

MAX_BROADCAST_BYTES = 4 * 2**20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if its files fit in ``max_bytes``.

    Intended for low-cardinality tables, such as a calendar, where a shuffle join would concentrate
    all rows in a few tasks when automatic broadcasts are disabled. Larger tables get no hint.
    """
    return broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table is within the session's auto-broadcast threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def record(**fields: Column | str | int | bool | None) -> Column:
    """Build a struct of named fields. Plain Python values, including strings, become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator expression that explodes each row into one row per :func:`record`."""
    return inline(array(*records))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows in the JVM, without starting a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.tvf.inline(parsed)
