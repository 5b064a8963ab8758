"""Parse raw uploaded CSV records into typed rows. Supports batch and streaming DataFrames."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from marketmart.functions.csv_fields import (
    UPLOAD_FORMATS,
    split_fields,
    parse_typed_value,
    unquote,
)
from marketmart.operators.frames import explode_records
from marketmart.schema import TableSpec
from marketmart.schema.base import EXPORT_FILES

QUARANTINE = TableSpec(
    "csv_quarantine",
    {
        "record_id": "bigint",
        "upload_id": "bigint",
        "file_name": "string",
        "record_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "record_text": "string",
    },
    primary_key=("record_id",),
)


def build_upload_table_spec(prefix: str, file: TableSpec) -> TableSpec:
    """Build the ``<prefix>_<file>`` table spec: lineage columns plus the file's typed columns."""
    lineage_columns = {"upload_id": "bigint", "record_no": "bigint"}
    return TableSpec(
        f"{prefix}_{file.name}",
        lineage_columns | dict(file.columns),
        primary_key=tuple(lineage_columns),
    )


def parse_records(
    records: DataFrame, files: Sequence[TableSpec] = EXPORT_FILES
) -> DataFrame:
    """Parse the data records of the given file types in a single pass.

    Adds the typed columns of all those files (each record populates only its own), plus:

    * ``reason``: null for a well-formed record; ``shape`` for invalid quoting or a wrong field
      count; ``type`` for a value that cannot be cast to its column's type.
    * ``column_name``: the first invalid column, for ``type`` errors.
    """
    fields = [
        _Field(file.name, position, column, data_type)
        for file in files
        for position, (column, data_type) in enumerate(file.columns.items())
    ]
    positions = {field.text: field.place for field in fields}
    text_columns = {
        name: unquote(get("_fields", position)) for name, position in positions.items()
    }
    expected_field_count = coalesce(
        *(when(_is_from_file(file.name), len(file.columns)) for file in files)
    )
    has_valid_shape = col("_field_count").eqNullSafe(expected_field_count)
    reason = when(~has_valid_shape, "shape").when(
        col("column_name").isNotNull(), "type"
    )

    df = records.filter(
        (col("record_no") != 0) & _is_from_file(*(file.name for file in files))
    )
    df = df.withColumn("_fields", split_fields(col("record_text")))
    df = _with_pushdown_barrier(df, text_columns | {"_field_count": size("_fields")})
    df = _with_pushdown_barrier(df, _build_casts(fields))
    df = _with_pushdown_barrier(
        df, {"column_name": when(has_valid_shape, _first_invalid_column(fields))}
    )
    return df.select(
        *records.columns,
        reason.alias("reason"),
        "column_name",
        *_build_typed_columns(fields),
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull())


def filter_malformed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull())


def filter_by_file(parsed: DataFrame, file: TableSpec) -> DataFrame:
    return parsed.filter(_is_from_file(file.name))


class _Field(NamedTuple):
    """A field in a file's schema, with the temporary column names for its text and typed value."""

    file: str
    place: int
    column: str
    kind: str

    @property
    def text(self) -> str:
        return f"_string_{self.place}"

    @property
    def value(self) -> str:
        return f"_{self.kind}_{self.place}"


def _is_from_file(*file_names: str) -> Column:
    return col("file_name").isin(*file_names)


def _build_casts(fields: Sequence[_Field]) -> dict[str, Column]:
    """Build cast expressions. Fields with the same type and position share a cast across files."""
    distinct_fields = {field.value: field for field in fields if field.kind != "string"}
    return {
        name: when(
            _is_from_file(*(other.file for other in fields if other.value == name)),
            parse_typed_value(col(field.text), field.kind, UPLOAD_FORMATS),
        )
        for name, field in distinct_fields.items()
    }


def _first_invalid_column(fields: Sequence[_Field]) -> Column:
    cast_errors = (
        when(
            _is_from_file(field.file) & isnotnull(field.text) & isnull(field.value),
            field.column,
        )
        for field in fields
        if field.kind != "string"
    )
    return coalesce(*cast_errors, lit(None).cast("string"))


def _build_typed_columns(fields: Sequence[_Field]) -> list[Column]:
    exprs_by_column = defaultdict(list)
    for field in fields:
        exprs_by_column[field.column].append(
            when(_is_from_file(field.file), col(field.value))
        )
    return [coalesce(*exprs).alias(column) for column, exprs in exprs_by_column.items()]


def _with_pushdown_barrier(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Otherwise the optimizer would inline each expression into every downstream filter that uses it.
    The generator also keeps each step in its own codegen method, small enough for the JVM to
    compile.
    """
    return df.withColumns(columns).select(
        *df.columns, explode_records([struct(*columns)])
    )
