"""Entry points for loading and validating the uploaded CSV records in a folder.

Loads write to ``target``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from marketmart.schema.base import CSV_RECORDS, ORDER_ITEMS
from marketmart.sources.warehouse import Warehouse
from marketmart.uploads import checks, loads


def csv_upload_gate(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load valid uploads, reject invalid ones and return each upload's verdict."""
    return loads.load_valid_uploads(
        _read_csv_records(spark, folder), Warehouse(spark, target)
    )


def csv_typed_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load and return typed rows from all order item files that have no malformed records."""
    return loads.load_valid_files(
        _read_csv_records(spark, folder), ORDER_ITEMS, Warehouse(spark, target)
    )


def csv_malformed_quarantine(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return malformed records with their location and first invalid column."""
    return loads.quarantine_malformed(
        _read_csv_records(spark, folder), Warehouse(spark, target)
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys in each upload."""
    return checks.repeated_keys(_read_csv_records(spark, folder))


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find null keys and state codes that exceed the maximum length in each upload."""
    return checks.column_breaches(_read_csv_records(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows per upload and foreign key."""
    return checks.count_orphans(_read_csv_records(spark, folder))


def _read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).read(CSV_RECORDS)
