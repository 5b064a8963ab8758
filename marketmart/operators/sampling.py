"""Exact stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from marketmart.operators.quantiles import nearest_rank
from marketmart.operators.running import running_sums

# Number of hash slices per stratum, each sorted into random order independently.
SAMPLE_SLICES = 4096


def stratified_sample(
    df: DataFrame, key_col: str, stratum_col: str, percent: int, seed: int
) -> DataFrame:
    """Sample exactly ``percent`` of each stratum, rounded up; nulls form their own stratum.

    Rows are ranked by a seeded hash of ``key_col``, which must be unique. Each row is equally
    likely to be selected, and a seed yields the same sample for any input order or partitioning.
    """
    key_hash = xxhash64(lit(seed), key_col)
    ranked_df = running_sums(
        df.withColumn("_slice", pmod(key_hash, lit(SAMPLE_SLICES))),
        {"_turn": lit(1)},
        group_by=[stratum_col],
        slice_by="_slice",
        order_by=[key_hash, key_col],
    )
    sample_size = nearest_rank(percent)(col("_turn_total"))
    return ranked_df.filter(col("_turn") <= sample_size).select(*df.columns)
