"""Weighted k-means with explicit initial centres, which MLlib's Python API does not support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit

Centre = tuple[float, ...]


def nearest_centre(feature_cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the index of the nearest centre by squared distance, breaking ties by lowest index."""

    def squared_distance(centre: Centre) -> Column:
        offsets = [col(feature) - coord for feature, coord in zip(feature_cols, centre)]
        return sum(offset * offset for offset in offsets)

    distances = array(*map(squared_distance, centres)).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def centre_position(centres: Sequence[Centre], index: Column, axis: int) -> Column:
    """Return the coordinate along ``axis`` of the centre at ``index``."""
    return lit([centre[axis] for centre in centres]).cast("array<double>")[index]


def weighted_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centres: Sequence[Centre],
    iterations: int,
) -> list[Centre]:
    """Iteratively update each centre to its cluster's weighted mean; empty clusters keep theirs.

    Each iteration runs one aggregation over ``points`` that returns one row per centre.
    """
    centres = list(centres)
    for _ in range(iterations):
        # Averaging offsets avoids floating-point drift when all points coincide with their centre.
        mean_offsets = (
            F.sum(
                col(weight_col)
                * (col(feature) - centre_position(centres, col("_centre"), axis))
            )
            / F.sum(weight_col)
            for axis, feature in enumerate(feature_cols)
        )
        assignments = points.withColumn(
            "_centre", nearest_centre(feature_cols, centres)
        )
        new_centres = list(centres)
        for index, *shift in (
            assignments.groupBy("_centre").agg(*mean_offsets).collect()
        ):
            new_centres[index] = tuple(
                coord + delta for coord, delta in zip(centres[index], shift)
            )
        if new_centres == centres:
            break
        centres = new_centres
    return centres
