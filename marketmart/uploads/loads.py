"""Jobs that validate and load uploaded data at the record, file or upload level.

Each job overwrites its output tables from its full input, so reruns are idempotent.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    when,
)

from marketmart.concurrency import map_concurrently
from marketmart.operators.frames import union_all
from marketmart.operators.ranking import first_per_group
from marketmart.quality import constraints
from marketmart.schema import TableSpec
from marketmart.schema.base import EXPORT_FILES
from marketmart.scratch import staged
from marketmart.sources.warehouse import Warehouse
from marketmart.uploads.checks import (
    UPLOAD_GROUP_KEYS,
    keep_latest_reviews,
    prepare_constraint_rows,
)
from marketmart.uploads.records import (
    QUARANTINE,
    filter_malformed,
    filter_by_file,
    parse_records,
    build_upload_table_spec,
)

log = logging.getLogger(__name__)

# Rejection reasons in order of precedence. The first that applies is the upload's verdict.
MISSING_FILES, LOAD_FAILED, ORPHANS = REFUSALS = [
    "missing_files",
    "load_failed",
    "orphans",
]
LOADED = "loaded"

REJECTED_UPLOADS = TableSpec(
    "refused_uploads",
    {"upload_id": "bigint", "verdict": "string", "failed_files": "string"},
    primary_key=("upload_id",),
)


def quarantine_malformed(records: DataFrame, target: Warehouse) -> DataFrame:
    """Quarantine malformed records with their source location, error reason and raw text."""
    return target.replace(QUARANTINE, filter_malformed(parse_records(records)))


def load_valid_files(
    records: DataFrame, file: TableSpec, target: Warehouse
) -> DataFrame:
    """Load all files of one type into ``typed_<file>``, rejecting any with a malformed record.

    The ``refused_<file>`` table records the upload ID and first error of each rejected file.
    """
    with staged(parse_records(records, [file]).drop("record_text"), "parsed") as parsed:
        first_errors = first_per_group(
            filter_malformed(parsed), UPLOAD_GROUP_KEYS, ["record_no"]
        ).select("upload_id", "file_name", "record_no", "reason", "column_name")
        rejected_spec = TableSpec.of(f"refused_{file.name}", first_errors)
        rejected_files = target.replace(rejected_spec, first_errors)
        if rejected_count := rejected_files.count():
            log.warning(
                "Refused %s files; %s names them",
                rejected_count,
                target.path(rejected_spec.name),
            )
        valid_records = parsed.join(
            rejected_files.select("upload_id"), "upload_id", "anti"
        )
        return target.replace(build_upload_table_spec("typed", file), valid_records)


def load_valid_uploads(records: DataFrame, target: Warehouse) -> DataFrame:
    """Load uploads that pass base-layer validation into the nine ``uploaded_<file>`` tables.

    Returns one row per upload with its ``verdict``, the ``failed_files`` that caused a rejection,
    and ``rows_loaded``. No rows are loaded from a rejected upload.
    """
    with staged(
        parse_records(records).drop("record_text"), "parsed", "file_name"
    ) as parsed:
        constraint_rows = keep_latest_reviews(prepare_constraint_rows(parsed))
        rejected_uploads = target.replace(
            REJECTED_UPLOADS, _find_rejected_uploads(records, parsed, constraint_rows)
        )
        valid_records = constraint_rows.join(
            rejected_uploads.select("upload_id"), "upload_id", "anti"
        )

        def write_table(file: TableSpec) -> DataFrame:
            written = target.replace(
                build_upload_table_spec("uploaded", file),
                filter_by_file(valid_records, file),
            )
            return written.select("upload_id")

        loaded = union_all(map_concurrently(target.spark, write_table, EXPORT_FILES))

    return (
        records.select("upload_id")
        .distinct()
        .join(rejected_uploads, "upload_id", "left")
        .join(loaded.groupBy("upload_id").count(), "upload_id", "left")
        .withColumnRenamed("count", "rows_loaded")
        .fillna({"verdict": LOADED, "rows_loaded": 0})
    )


def _find_rejected_uploads(
    records: DataFrame, parsed: DataFrame, constraint_rows: DataFrame
) -> DataFrame:
    """Return each rejected upload with its verdict and the files that caused it."""
    required_files = [file.name for file in EXPORT_FILES]
    file_name = col("file_name")
    missing_files = (
        records.groupBy("upload_id")
        .agg(
            collect_set(when(file_name.isin(required_files), file_name)).alias(
                "present"
            )
        )
        .select(
            "upload_id",
            explode(array_except(lit(required_files), "present")).alias("file_name"),
        )
        .withColumn("verdict", lit(MISSING_FILES))
    )
    parse_errors = filter_malformed(parsed).select(
        "upload_id", "file_name", lit(LOAD_FAILED).alias("verdict")
    )
    violations = constraints.find_violations(
        constraint_rows, EXPORT_FILES, UPLOAD_GROUP_KEYS
    ).select(
        "upload_id",
        col(constraints.TABLE_COLUMN).alias("file_name"),
        when(col("rule") == constraints.FOREIGN_KEY, ORPHANS)
        .otherwise(LOAD_FAILED)
        .alias("verdict"),
    )
    verdicts = (
        union_all([missing_files, parse_errors, violations])
        .groupBy("upload_id", "verdict")
        .agg(array_join(sort_array(collect_set(file_name)), ",").alias("failed_files"))
    )
    precedence = array_position(lit(REFUSALS), col("verdict"))
    return first_per_group(verdicts, UPLOAD_GROUP_KEYS, [precedence])
