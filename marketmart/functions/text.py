"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    when,
)


def normalize_text(text_col: str) -> Column:
    """Normalize text to Unicode NFC and lowercase it so that equivalent words compare equal."""
    return lower(_normalize_unicode(col(text_col), "compose"))


def strip_accents(text: Column) -> Column:
    """Normalize text to Unicode NFD and remove combining marks."""
    return regexp_replace(_normalize_unicode(text, "decompose"), r"\p{M}+", "")


def words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenize text into maximal runs of at least ``min_length`` Unicode letters, in order."""
    return regexp_extract_all(text, lit(rf"\p{{L}}{{{min_length},}}+"), 0)


def _normalize_unicode(text: Column, method: str) -> Column:
    """Normalize text with the ICU library that Spark bundles for collations.

    Spark has no built-in normalization function. Calling ICU via reflection keeps the data in the
    JVM, and ASCII text skips the call. Spark allows such calls only in projections and filters.
    """
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit(method), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)
