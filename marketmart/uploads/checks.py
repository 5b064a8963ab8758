"""Base-layer constraint checks, applied to the well-formed records of each upload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, lit, when

from marketmart.operators.ranking import first_per_group
from marketmart.quality import constraints
from marketmart.schema.base import EXPORT_FILES, REVIEW_EXPORT
from marketmart.uploads.records import parse_records, filter_well_formed
from marketmart.views import latest_review_ordering

UPLOAD_GROUP_KEYS = ("upload_id",)


def prepare_constraint_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records with the table name column that constraint checks require."""
    return filter_well_formed(parsed).withColumn(
        constraints.TABLE_COLUMN, col("file_name")
    )


def keep_latest_reviews(df: DataFrame) -> DataFrame:
    """Deduplicate reviews by upload and review ID, keeping the latest. Other rows are unchanged."""
    is_review = col("file_name") == REVIEW_EXPORT.name
    # Reviews with a null ID are not duplicates of each other, so each gets its own group.
    reviews = df.filter(is_review).withColumn(
        "_anonymous", when(col("review_id").isNull(), col("record_id"))
    )
    ordering = [*latest_review_ordering(compare_texts=False), col("record_id")]
    latest = first_per_group(
        reviews, [*UPLOAD_GROUP_KEYS, "review_id", "_anonymous"], ordering
    )
    return df.filter(~is_review).unionByName(latest.drop("_anonymous"))


def repeated_keys(records: DataFrame) -> DataFrame:
    """Return the duplicate primary keys in each file, with their row counts in ``copies``."""
    files = [file for file in EXPORT_FILES if file.primary_key]
    constraint_rows = prepare_constraint_rows(parse_records(records, files))
    return constraints.find_duplicate_keys(
        constraint_rows, files, UPLOAD_GROUP_KEYS
    ).select(
        "upload_id",
        col(constraints.TABLE_COLUMN).alias("file_name"),
        get("key", 0).alias("key_text"),
        get("key", 1).cast("int").alias("key_number"),
        "copies",
    )


def column_breaches(records: DataFrame) -> DataFrame:
    """Return not-null violations on keys and max-length violations on state codes, per file."""
    constraint_rows = prepare_constraint_rows(parse_records(records))
    violations = constraints.find_column_violations(
        constraint_rows, EXPORT_FILES, UPLOAD_GROUP_KEYS
    )
    return violations.withColumnRenamed(constraints.TABLE_COLUMN, "file_name")


def count_orphans(records: DataFrame) -> DataFrame:
    """Count checked rows, orphan rows and distinct orphan keys per upload and foreign key."""
    constraint_rows = keep_latest_reviews(
        prepare_constraint_rows(parse_records(records))
    )
    counts = constraints.foreign_key_counts(
        constraint_rows, EXPORT_FILES, UPLOAD_GROUP_KEYS
    )
    constraint_names = [key.name for file in EXPORT_FILES for key in file.foreign_keys]
    return (
        records.select("upload_id")
        .distinct()
        .withColumn("constraint_name", explode(lit(constraint_names)))
        .join(counts, ["upload_id", "constraint_name"], "left")
        .select(
            "upload_id", "constraint_name", "checked_rows", "orphan_rows", "orphan_keys"
        )
        .fillna(0)
    )
