"""Load the nine CSV exports into the base layer: stage, validate, then publish."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, count_if, lit, xxhash64

from marketmart import filesystem
from marketmart.concurrency import map_concurrently
from marketmart.errors import MissingInputError
from marketmart.operators.frames import union_all
from marketmart.operators.keys import add_row_numbers
from marketmart.quality.constraints import broken_constraints, flag_bad_rows
from marketmart.schema import Tables, TableSpec
from marketmart.schema.base import (
    BASE_TABLES,
    EXPORT_FILES,
    GEOLOCATION,
    GEOLOCATION_EXPORT,
    ORDER_REVIEWS,
)
from marketmart.scratch import materialize
from marketmart.sources.csv_files import read_csv, reporting_malformed_records
from marketmart.sources.warehouse import Warehouse
from marketmart.views import latest_reviews

log = logging.getLogger(__name__)

_SOURCE_NOTE = "base_source"


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a base layer load.

    Attributes:
        report: Per table: ``row_count``, ``bad_rows`` and whether the load was ``published``.
        broken_constraints: The number of violating rows for each constraint that failed the load.
    """

    report: DataFrame
    broken_constraints: dict[str, int]

    @property
    def published(self) -> bool:
        return not self.broken_constraints


def find_exports(
    spark: SparkSession, source_dir: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the path of each table's export in ``source_dir``.

    An export is a CSV file or a directory of CSV files, named ``<table>.csv`` unless overridden in
    ``file_names``.

    Raises:
        MissingInputError: If any exports are missing. The message lists all of them.
    """
    names = {spec.name: f"{spec.name}.csv" for spec in BASE_TABLES} | dict(
        file_names or {}
    )
    paths = {table: f"{source_dir}/{name}" for table, name in names.items()}
    missing = [
        names[table]
        for table, path in paths.items()
        if not filesystem.exists(spark, path)
    ]
    if missing:
        raise MissingInputError(
            f"Missing in {source_dir}: {', '.join(sorted(missing))}"
        )
    return paths


def stage_export(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Parse one export, stage it in scratch space and return the rows for its base table.

    Reviews are deduplicated to the latest row per id, and geolocation rows get a surrogate key.

    Raises:
        MalformedRecordError: On the first record that does not match the table schema.
    """
    with reporting_malformed_records():
        if spec is GEOLOCATION:
            return add_row_numbers(
                read_csv(spark, path, GEOLOCATION_EXPORT), "geolocation_id"
            )
        df = read_csv(spark, path, spec)
        return materialize(
            latest_reviews(df) if spec is ORDER_REVIEWS else df, spec.name
        )


def load_table(path: str, spec: TableSpec, target: Warehouse) -> DataFrame:
    """Overwrite one base table from its export without validating keys; return the stored table."""
    return target.replace(spec, stage_export(target.spark, path, spec))


def load_base_layer(
    source_dir: str, target: Warehouse, file_names: Mapping[str, str] | None = None
) -> LoadResult:
    """Overwrite the nine base tables with the exports in ``source_dir`` if all constraints pass.

    A missing export or a malformed record raises, and constraint violations are reported in the
    result. In all three cases the target is left unchanged. Other tables are never modified.
    """
    spark = target.spark
    paths = find_exports(spark, source_dir, file_names)
    fingerprint = _fingerprint(spark, paths)

    def stage_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, stage_export(spark, paths[spec.name], spec)

    staged = dict(map_concurrently(spark, stage_table, BASE_TABLES))
    # The review and geolocation keys apply only to stored tables and are unique by construction.
    violations = broken_constraints(staged, EXPORT_FILES)
    for constraint, row_count in violations.items():
        log.error("Load refused: %s rows break %s", row_count, constraint)
    if violations:
        return LoadResult(
            _build_load_report(flag_bad_rows(staged, EXPORT_FILES), published=False),
            violations,
        )

    with target.rebuilding("base"):
        map_concurrently(
            spark, lambda spec: target.replace(spec, staged[spec.name]), BASE_TABLES
        )
        target.write_note(_SOURCE_NOTE, fingerprint)
    log.info("Published the base layer to %s", target.root)
    return LoadResult(_build_load_report(target, published=True), violations)


def is_loaded_from(
    source_dir: str, target: Warehouse, file_names: Mapping[str, str] | None = None
) -> bool:
    """Check that the base layer is complete and its fingerprint matches the current exports."""
    if not target.is_complete("base"):
        return False
    paths = find_exports(target.spark, source_dir, file_names)
    return target.read_note(_SOURCE_NOTE) == _fingerprint(target.spark, paths)


def _fingerprint(spark: SparkSession, paths: Mapping[str, str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their content."""
    files = spark.read.format("binaryFile").load(list(paths.values()))
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _build_load_report(tables: Tables, published: bool) -> DataFrame:
    return union_all(
        tables[spec.name].agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(lit(False) if published else "is_bad").alias("bad_rows"),
            lit(published).alias("published"),
        )
        for spec in BASE_TABLES
    )
