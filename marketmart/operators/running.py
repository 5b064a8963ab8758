"""Running sums over groups that are too large for one task.

A window partitioned by group sorts each group in a single task. To avoid that, groups are split
into consecutive slices. Running sums are computed within each slice and then offset by the total
of the preceding slices, so the group-level window processes only one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from marketmart.operators.frames import record
from marketmart.scratch import materialize


def slice_offsets(
    df: DataFrame,
    measures: Mapping[str, Column],
    slice_by: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per slice, summing each measure over the preceding slices and the whole group.

    The sums are in ``<name>_before`` and ``<name>_total``, keyed by ``_place``, a struct of
    ``group`` and ``slice``. A single task processes all slice totals of a group (the whole table if
    ``group_by`` is empty), so the number of slices must not grow with the row count.
    """
    slice_totals = df.groupBy(_place(slice_by, group_by)).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    group_window = Window.partitionBy("_place.group").orderBy("_place.slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_totals.select(
        "_place",
        *(
            zeroifnull(F.sum(name).over(preceding)).alias(f"{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(unbounded).alias(f"{name}_total") for name in measures),
    )


def running_sums(
    df: DataFrame,
    measures: Mapping[str, Column],
    slice_by: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and group total as ``<name>_total``.

    Args:
        df: The input. It is evaluated twice, so it must be deterministic.
        measures: The non-null expressions to sum, keyed by output column name.
        slice_by: The column that splits a group into slices, accumulated in ascending order.
        order_by: The sort order within a slice.
    """
    running_window = (
        Window.partitionBy("_place")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.select("*", _place(slice_by, group_by))
        .withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
        )
        .join(slice_offsets(df, measures, slice_by, group_by), "_place")
        .withColumns({name: col(f"{name}_before") + col(name) for name in measures})
        .drop("_place", *(f"{name}_before" for name in measures))
    )


def add_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], slice_col: str
) -> DataFrame:
    """Range-partition ``df`` into slices of similar size and add the partition id as ``slice_col``.

    Range boundaries are sampled, so the result is materialized to keep slices stable across later
    passes and retries. Tied rows go to the same partition; pre-aggregate them or add a tiebreaker.
    """
    sliced_df = df.repartitionByRange(*order_by).withColumn(
        slice_col, spark_partition_id()
    )
    return materialize(sliced_df, "ranges")


def sorted_running_sums(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`running_sums` via :func:`add_range_slices` when there is no slice column."""
    sliced_df = add_range_slices(df, [*group_by, *order_by], "_range")
    return running_sums(sliced_df, measures, "_range", order_by, group_by).drop(
        "_range"
    )


def _place(slice_by: str, group_by: Sequence[str]) -> Column:
    """Build the (group, slice) join key. Unlike plain columns, struct fields match when null."""
    return record(group=struct(*group_by), slice=col(slice_by)).alias("_place")
