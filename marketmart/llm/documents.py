"""Helpers for passing full document rows through joins with their columns unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, when, xxhash64

from marketmart.operators.frames import record


def row_key(*content_cols: str) -> Column:
    """Build a join ``key`` from the id and a content hash, allowing for null or duplicate ids."""
    return record(doc_id=col("doc_id"), content=xxhash64(*content_cols)).alias("key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with a job's own columns."""
    return struct("*").alias("row")


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack a :func:`pack_row` struct with new text, updating any ``n_chars`` if it changed."""
    row = col("row").withField("text", text)
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        new_length = length(text).cast(row_schema["n_chars"].dataType)
        n_chars = when(text != col("row.text"), new_length).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return df.select(row.alias("row")).select("row.*")
