"""Strict, typed reading and lossless writing of CSV files with a header row."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from marketmart.errors import MalformedRecordError
from marketmart.functions.csv_fields import (
    EXPORT_FORMATS,
    split_fields,
    parse_typed_value,
    unquote,
)
from marketmart.functions.numbers import integer_divide
from marketmart.operators.frames import broadcast_if_small
from marketmart.schema import TableSpec
from marketmart.scratch import materialize

_MALFORMED_MESSAGE = "Malformed CSV record"
# Maximum length of the malformed input included in an error message.
_MAX_EXCERPT_CHARS = 200
_RECORD_COLUMNS = ("file", "line_no", "value")
_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"
# Broadcast threshold for block offsets; enough for a million blocks (over 100 TB of input).
_MAX_BLOCKS_BYTES = 64 * 2**20


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through :func:`read_csv`."""
    df.select(*(col(name).cast("string") for name in df.columns)).write.csv(
        path,
        compression=compression,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV file or directory, mapping fields to the declared columns by position.

    Records end at an unquoted LF or CRLF. Validation is lazy: the job that consumes the rows fails
    on the first malformed record, so run it inside :func:`reporting_malformed_records`.

    Spark's ``multiLine`` mode reads each file in a single task. This reader processes file blocks
    in parallel and parses single-line records without a shuffle. Only lines that belong to
    multiline records are shuffled.
    """
    lines_df, has_multiline_records = _read_numbered_lines(spark, path)
    records_df = lines_df.select(*_RECORD_COLUMNS)
    if has_multiline_records:
        is_fragment = col("starts_quoted") | col("ends_quoted")
        multiline_df = _assemble_multiline_records(lines_df.filter(is_fragment), spec)
        records_df = (
            lines_df.filter(~is_fragment)
            .select(*_RECORD_COLUMNS)
            .unionByName(multiline_df)
        )
    fields_df = records_df.filter(col("line_no") > 1).withColumn(
        "record", _strip_carriage_return("value")
    )
    fields_df = fields_df.withColumn("fields", split_fields(col("record")))
    valid_fields = when(size("fields") == len(spec.columns), col("fields"))
    validated_df = fields_df.withColumn(
        "fields", valid_fields.otherwise(_raise_field_count_error(spec, col("record")))
    )
    return validated_df.select(
        *(_cast_field_strict(spec, i) for i in range(len(spec.columns)))
    )


@contextmanager
def reporting_malformed_records() -> Iterator[None]:
    """Re-raise task failures caused by malformed records as :class:`MalformedRecordError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        error_match = re.search(
            f"({_MALFORMED_MESSAGE}.*?) SQLSTATE", str(exc), re.DOTALL
        )
        if error_match is None:
            raise
        raise MalformedRecordError(error_match.group(1)) from exc


def _raise_malformed_record(spec: TableSpec, reason: str, text: Column) -> Column:
    message = f"{_MALFORMED_MESSAGE} in {spec.name}, {reason}: %s (line %d of %s)"
    excerpt = left(text, lit(_MAX_EXCERPT_CHARS))
    return raise_error(format_string(message, excerpt, "line_no", "file"))


def _raise_field_count_error(spec: TableSpec, text: Column) -> Column:
    return _raise_malformed_record(spec, f"expected {len(spec.columns)} fields", text)


def _cast_field_strict(spec: TableSpec, index: int) -> Column:
    name, data_type = list(spec.columns.items())[index]
    text = unquote(col("fields")[index])
    if data_type == "string":
        return text.alias(name)
    cast_error = when(
        text.isNotNull(),
        _raise_malformed_record(spec, f"{name} is no {data_type}", text),
    )
    return coalesce(
        parse_typed_value(text, data_type, EXPORT_FORMATS), cast_error
    ).alias(name)


def _strip_carriage_return(column: str) -> Column:
    stripped = left(column, length(column) - 1)
    return when(col(column).endswith("\r"), stripped).otherwise(col(column))


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """Return lines with ``file``, ``line_no`` and quote state, and whether any ends inside quotes.

    An *edge* is a line with an odd number of quotes; edges alternately open and close a multiline
    record. The first pass counts lines and edges per file block. The second pass uses the
    cumulative counts as block offsets, which avoids shuffling the lines.
    """
    lines_df = _read_lines_with_task_offsets(spark, path)
    block_stats_df = lines_df.groupBy("file", "block", "task").agg(
        F.min("position").alias("first_position"),
        F.min("earlier_edges").alias("first_edges"),
        count("*").alias("lines"),
        F.sum("is_edge").alias("edges"),
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("block")
    offsets_df = materialize(
        block_stats_df.select(
            "file",
            "block",
            "task",
            (
                F.sum("lines").over(running_window)
                - col("lines")
                - col("first_position")
            ).alias("lines"),
            (
                F.sum("edges").over(running_window) - col("edges") - col("first_edges")
            ).alias("edges"),
            F.sum("edges").over(file_window).alias("edges_in_file"),
        ),
        "csv-blocks",
    )
    line_offset = coalesce(
        "lines", raise_error(lit(f"{path} changed while it was read"))
    )
    edges_before = col("earlier_edges") + col("edges")
    joined_df = lines_df.join(
        broadcast_if_small(offsets_df, _MAX_BLOCKS_BYTES),
        offsets_df.columns[:3],
        "left",
    )
    numbered_df = joined_df.select(
        "file",
        (col("position") + line_offset + 1).alias("line_no"),
        "value",
        (edges_before % 2 == 1).alias("starts_quoted"),
        ((edges_before + col("is_edge")) % 2 == 1).alias("ends_quoted"),
        integer_divide(edges_before, 2).alias("span"),
        integer_divide(col("edges_in_file"), 2).alias("closed_spans"),
    )
    return numbered_df, not offsets_df.filter(col("edges_in_file") > 0).isEmpty()


def _read_lines_with_task_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with the per-task running counters ``position`` and ``earlier_edges``."""
    # Both passes must use the same file splits, even if the cluster scales between them.
    if spark.conf.get(_MIN_PARTITIONS_CONF_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF_KEY, spark.sparkContext.defaultParallelism)
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("position"),
        (quote_count % 2).alias("is_edge"),
        line,
    )
    # Avoid a window shuffle by duplicating each edge row and assigning new IDs. The difference
    # between the new and original IDs is the number of preceding edges.
    return (
        lines_df.withColumn("copy", explode(sequence(lit(0), "is_edge")))
        .withColumn("earlier_edges", monotonically_increasing_id() - col("position"))
        .filter(col("copy") == 0)
    )


def _assemble_multiline_records(fragments_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reassemble records that span multiple lines.

    Each line is validated first, so unbalanced quotes fail before unrelated lines are collected.
    """
    open_quote, close_quote = (
        when(col(flag), '"') for flag in ("starts_quoted", "ends_quoted")
    )
    balanced_line = concat_ws(
        "", open_quote, _strip_carriage_return("value"), close_quote
    )
    is_closed = col("span") < col("closed_spans")
    is_valid = is_closed & size(split_fields(balanced_line)).between(
        1, len(spec.columns)
    )
    line = when(is_valid, col("value")).otherwise(
        _raise_field_count_error(spec, col("value"))
    )
    sorted_lines = sort_array(collect_list(struct("line_no", line.alias("value"))))
    return (
        # Report an unterminated quote at the line that opens it.
        fragments_df.filter(is_closed | ~col("starts_quoted"))
        .groupBy("file", "span")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["value"], "\n").alias("value"),
        )
        .select(*_RECORD_COLUMNS)
    )
