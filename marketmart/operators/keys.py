"""Gapless surrogate key generation and lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from marketmart.operators.running import running_sums, slice_offsets
from marketmart.scratch import materialize

# Number of hash buckets that are numbered independently. Changing it changes the assigned keys.
KEY_SLICES = 4096


def add_surrogate_keys(
    df: DataFrame, natural_key: str, name: str, offset: int = 0
) -> DataFrame:
    """Prepend a column of gapless surrogate keys starting at ``offset + 1``.

    Keys depend only on the set of natural keys, not on row order or partitioning, so they are
    deterministic across task retries and rebuilds.
    """
    bucketed = df.withColumn("_slice", pmod(xxhash64(natural_key), lit(KEY_SLICES)))
    numbered = running_sums(
        bucketed, {name: lit(1)}, slice_by="_slice", order_by=[natural_key]
    )
    return numbered.select((col(name) + offset).alias(name), *df.columns)


def add_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Prepend gapless, 1-based row numbers to a DataFrame that has no key and may have duplicates.

    Materializing once fixes each row's index within a file. Its number is that index plus the row
    counts of the preceding files, so there is no need to sort rows or co-locate duplicates.
    """
    indexed = materialize(df, "unnumbered").select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    offsets = slice_offsets(indexed, {"_rows": lit(1)}, "_file").select(
        col("_place.slice").alias("_file"), "_rows_before"
    )
    row_num = (col("_rows_before") + col("_row") + 1).alias(name)
    return indexed.join(materialize(offsets, "file-offsets"), "_file").select(
        row_num, *df.columns
    )


def lookup_surrogate_key(
    df: DataFrame,
    join_key: Column,
    dimension: DataFrame,
    *,
    natural_key: str,
    surrogate_key: str,
    name: str,
    required: bool = True,
) -> DataFrame:
    """Add the dimension's surrogate key as ``name``, matching ``join_key`` to its natural key.

    Unmatched rows are dropped if ``required`` is true; otherwise they get a null key.
    """
    key_lookup = dimension.select(
        col(natural_key).alias("_member"), col(surrogate_key).alias(name)
    )
    joined = df.join(
        key_lookup, join_key == col("_member"), "inner" if required else "left"
    )
    return joined.drop("_member")
