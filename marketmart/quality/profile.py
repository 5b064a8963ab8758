"""Exact row counts and column statistics of stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from marketmart.operators.frames import explode_records, record, union_all
from marketmart.schema import Tables, TableSpec

# Surrogate keys are assigned arbitrarily, so their min and max values are not meaningful.
SURROGATE_KEYS = frozenset(
    {
        "customer_key",
        "seller_key",
        "product_key",
        "payment_type_key",
        "primary_payment_type_key",
    }
)


def row_counts(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_all(
        tables[spec.name].agg(
            lit(spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for spec in specs
    )


def column_statistics(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each column's row, null and distinct counts, and its min and max as strings."""
    stats = union_all(
        tables[spec.name].agg(
            explode_records(_range(spec, column) for column in spec.columns)
        )
        for spec in specs
    )
    distinct_counts = union_all(
        _distinct_counts(tables[spec.name], spec) for spec in specs
    )
    return stats.join(distinct_counts, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        coalesce("distinct_count", lit(0)).alias("distinct_count"),
        "min_value",
        "max_value",
    )


def _range(spec: TableSpec, column: str) -> Column:
    value = lit(None) if column in SURROGATE_KEYS else col(column)
    return record(
        table_name=spec.name,
        column_name=column,
        row_count=count("*"),
        null_count=count("*") - count(column),
        min_value=F.min(value).cast("string"),
        max_value=F.max(value).cast("string"),
    )


def _distinct_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count distinct values per column, unpivoting so all columns share one shuffle of small rows.

    One ``count_distinct`` per column would instead shuffle a full-width row per value.
    """
    columns = list(spec.columns)
    values = array(*(col(name).cast("string") for name in columns))
    unpivoted_df = df.select(posexplode(values).alias("place", "value")).dropna()
    return (
        unpivoted_df.distinct()
        .groupBy("place")
        .agg(count("*").alias("distinct_count"))
        .select(
            lit(spec.name).alias("table_name"),
            lit(columns)[col("place")].alias("column_name"),
            "distinct_count",
        )
    )
