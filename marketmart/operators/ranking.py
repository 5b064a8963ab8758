"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each task shuffles at
    most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``group_by``, keeping the first row according to ``order_by``."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")
