"""Select labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, isnotnull, lit, xxhash64

FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 ``label`` per ``doc_id``, dropping invalid and conflicting labels."""
    label = col("label").try_cast("int")
    return (
        labels.filter(isnotnull("doc_id") & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_labels(labels: DataFrame, documents: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labels with a matching document, deterministically by id hash."""
    matched = labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    return matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
