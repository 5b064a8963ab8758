"""Column expressions for parsing the CSV dialect used by the exports.

A field is either double-quoted, with inner quotes doubled, or contains no comma, quote or line
break. An unquoted empty field is null, ``""`` is the empty string, and whitespace is preserved.

Spark's built-in parsing is too permissive for ingestion: it accepts unescaped quotes, trims
whitespace and reads the price ``12,50`` as 1250. Values must therefore match their type's pattern
before they are cast.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+)'

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = _INTEGER + r"(?:\.[0-9]+)?"
_DOUBLE = _DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Required format for each data type in uploads from external shops.
UPLOAD_FORMATS = {
    "int": _INTEGER,
    "decimal": _DECIMAL,
    "double": _DOUBLE,
    "timestamp_ntz": "(?!0000)" + _TIMESTAMP,
}

# Database exports may also contain non-finite numbers, extended years and fractional seconds.
EXPORT_FORMATS = UPLOAD_FORMATS | {
    "double": _DOUBLE + "|NaN|-?Infinity",
    "timestamp_ntz": r"(?:-|[+-][0-9]{1,2})?" + _TIMESTAMP + r"(?:\.[0-9]{1,6})?",
}


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    has_valid_quoting = record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(is_plain, split(record, ",")).when(has_valid_quoting, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`. Unquoted empty fields become null."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_typed_value(
    text: Column, data_type: str, formats: Mapping[str, str]
) -> Column:
    """Parse text as the Spark type ``data_type``. Return null for null or invalid input."""
    if data_type == "string":
        return text
    pattern = formats[data_type.partition("(")[0]]
    is_valid = text.rlike(rf"\A(?:{pattern})\z")
    value = text.try_cast(data_type)
    if data_type == "double":
        # On overflow, the cast returns infinity instead of rejecting the value.
        is_valid &= (F.abs(value) != float("inf")) | text.endswith("Infinity")
    return when(is_valid, value)
