"""Exact quantiles that, unlike Spark's ``percentile``, do not buffer a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketmart.functions.numbers import integer_divide
from marketmart.operators.running import sorted_running_sums

# Maps a group's size to a 1-based position in the sorted group.
Position = Callable[[Column], Column]


def nearest_rank(percentile: int) -> Position:
    """Return a function mapping group size to the nearest-rank position of ``percentile``."""
    return lambda size: integer_divide(size * percentile + 99, 100)


def order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each group's non-null count (``size``) and the value at each named position."""
    counts = df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    ranked = sorted_running_sums(counts, {"rank": col("count")}, [value_col], group_by)
    return ranked.groupBy(*group_by).agg(
        F.max("rank_total").alias("size"),
        *(
            F.min(
                when(col("rank") >= position(col("rank_total")), col(value_col))
            ).alias(name)
            for name, position in positions.items()
        ),
    )


def medians(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and ``median``, averaging the middle values for even sizes."""
    middle_positions = {
        "low": nearest_rank(50),
        "high": lambda size: integer_divide(size, 2) + 1,
    }
    return order_statistics(df, group_by, value_col, middle_positions).select(
        *group_by, "size", ((col("low") + col("high")) / 2).alias("median")
    )
