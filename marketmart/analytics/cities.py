"""City name standardization: map spelling variants to a canonical name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    upper,
)

from marketmart.functions.text import strip_accents
from marketmart.operators.frames import record, union_all
from marketmart.operators.ranking import first_per_group
from marketmart.schema import Tables
from marketmart.scratch import materialize

# Column prefix for each table that has a city column.
_COLUMN_PREFIXES = {
    "customers": "customer",
    "sellers": "seller",
    "geolocation": "geolocation",
}


def city_key(city: Column) -> Column:
    """Return the name up to its first comma, lowercased and without accents or punctuation."""
    normalized = lower(strip_accents(substring_index(city, ",", 1)))
    return trim(regexp_replace(normalized, r"[^\p{L}\p{Nd}]+", " "))


def standardize_city_names(base: Tables) -> DataFrame:
    """Return ``source_rows``, ``city_key`` and ``standard_city`` per ``state`` and ``city``.

    Spellings with the same key and state (case-insensitive) are treated as one city, and the most
    frequent spelling becomes its standard name. ``city_key`` and ``standard_city`` are null for
    spellings with no letters or digits.
    """
    city_records = union_all(
        base[table].select(f"{prefix}_state", f"{prefix}_city").toDF("state", "city")
        for table, prefix in _COLUMN_PREFIXES.items()
    )
    spellings = materialize(
        city_records.dropna(subset="city")
        .groupBy("state", "city")
        .agg(count("*").alias("source_rows"))
        .withColumn("city_key", city_key(col("city")))
        .withColumn("city_key", nullif("city_key", lit("")))
        .withColumn("place", record(state=upper("state"), key=col("city_key"))),
        "spellings",
    )
    spelling_counts = spellings.dropna(subset="city_key").groupBy("place", "city")
    spelling_counts = spelling_counts.agg(F.sum("source_rows").alias("uses"))
    standard_names = first_per_group(spelling_counts, ["place"], [desc("uses"), "city"])
    standard_names = standard_names.select("place", col("city").alias("standard_city"))
    return spellings.join(standard_names, "place", "left").drop("place")
