"""File-based warehouse that stores each table as ``<name>.parquet`` under a root directory."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marketmart import filesystem
from marketmart.errors import IncompleteLayerError, WarehouseError
from marketmart.functions.dates import day_of, month_key
from marketmart.functions.numbers import integer_divide
from marketmart.operators.frames import create_literal_df, union_all
from marketmart.operators.key_sets import staged_keys
from marketmart.schema import SPECS, TableSpec
from marketmart.scratch import scratch_path, staged
from marketmart.session import parquet_codec

# Partition column: yyyymm, or 0 for rows with a null date.
MONTH_COLUMN = "month_key"

# Parquet page row limit. In sorted files, lookups skip pages using their min/max statistics.
_LOOKUP_PAGE_ROWS = 1000

# A merge compacts a partition when its file count exceeds size / _BYTES_PER_FILE + _SPARE_FILES.
_SPARE_FILES = 8
_BYTES_PER_FILE = 4 * 2**20

_STATUS_BUILDING = "building"
_STATUS_COMPLETE = "complete"


class Warehouse:
    """Reads and writes tables under a root directory using their declared schemas."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """If ``root`` is omitted, tables are stored in scratch space until the application ends."""
        self.spark = spark
        self.root = filesystem.qualify_path(
            spark, root or scratch_path(spark, "warehouse")
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(SPECS[name])

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, spec: TableSpec, months: Sequence[int] | None = None) -> DataFrame:
        """Read the table, pruning partitions to ``months`` (yyyymm) if given."""
        if self._is_merging(spec):
            raise IncompleteLayerError(
                f"A merge into {spec.name} is unfinished; run its job again"
            )
        df = self._scan(spec)
        if months is not None:
            month_col = (
                col(MONTH_COLUMN)
                if MONTH_COLUMN in df.columns
                else _month_partition_key(spec)
            )
            df = df.filter(month_col.isin(list(months)))
        return df.select(*spec.columns)

    def find(self, spec: TableSpec, key: str, value: object) -> DataFrame:
        """Return rows where ``key`` equals ``value``, with data skipping for ``lookup_by`` keys."""
        return self.read(spec).filter(col(key) == lit(value))

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored result."""
        if self._is_merging(spec):
            self._forget_merge(spec)
        self._begin_version(spec)
        self._overwrite(spec, df, whole_table=True)
        return self.read(spec)

    def clear(self, spec: TableSpec) -> None:
        self.replace(spec, create_literal_df(self.spark, [], spec.ddl))

    def version(self, name: str) -> str:
        """Return a version token that changes whenever this library modifies the table."""
        return self.read_note(f"{name}_version") or ""

    def create_if_absent(self, spec: TableSpec) -> None:
        if spec.name not in self:
            self.clear(spec)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a non-bucketed table."""
        self._begin_version(spec)
        self._writer(spec, df).save(self.path(spec.name), mode="append")

    def merge(self, spec: TableSpec, keys_df: DataFrame, source_df: DataFrame) -> None:
        """Replace rows matching ``keys_df`` with ``source_df``, whose rows must also match it."""
        self.revise(spec, keys_df, lambda _: source_df)

    def revise(
        self,
        spec: TableSpec,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace rows matching ``keys_df`` with the result of applying ``transform`` to them.

        Only key columns are scanned in full, and only partitions with changed rows are rewritten,
        so repeating a merge rewrites nothing. All new partitions are staged before any is
        overwritten, so an interrupted merge loses no data; see :meth:`finish_merge`.

        Unmatched rows are copied without a shuffle, except to compact small files left by earlier
        merges or to write a bucketed table.
        """
        self.finish_merge(spec)
        target_df = self._scan_files(spec)
        if MONTH_COLUMN not in target_df.columns:
            if not target_df.isEmpty():
                raise WarehouseError(
                    f"{spec.name} is not stored by month; load it before merging"
                )
            target_df = target_df.withColumn(MONTH_COLUMN, _month_partition_key(spec))

        def read_partitions(months: list[int]) -> DataFrame:
            return target_df.filter(col(MONTH_COLUMN).isin(months)).drop(MONTH_COLUMN)

        with ExitStack() as stack:
            key_set = stack.enter_context(staged_keys(keys_df))
            matched_months = _collect_distinct_months(
                key_set.matching(target_df), col(MONTH_COLUMN)
            )
            matched_df = key_set.matching(read_partitions(matched_months)).select(
                *spec.columns
            )
            old_df = stack.enter_context(staged(matched_df, "old-rows"))
            new_df = stack.enter_context(
                staged(transform(old_df).select(*spec.columns), "new-rows")
            )
            changed_months = _collect_distinct_months(
                _symmetric_difference(old_df, new_df), _month_partition_key(spec)
            )
            if changed_months:
                months_to_compact = self._scattered_months(
                    spec, target_df, changed_months
                )
                months_to_copy = [
                    month for month in changed_months if month not in months_to_compact
                ]
                passthrough_df, shuffled_df = key_set.split_others(
                    read_partitions(months_to_copy)
                )
                upserts_df = new_df.filter(
                    _month_partition_key(spec).isin(changed_months)
                )
                to_rebalance_df = union_all(
                    [
                        shuffled_df,
                        key_set.others(read_partitions(months_to_compact)),
                        upserts_df,
                    ]
                )
                rebalanced_df = to_rebalance_df.withColumn(
                    MONTH_COLUMN, _month_partition_key(spec)
                ).hint("rebalance", MONTH_COLUMN)
                self._save_merge(
                    spec,
                    passthrough_df.unionByName(rebalanced_df.drop(MONTH_COLUMN)),
                    changed_months,
                )
        self.finish_merge(spec)

    def finish_merge(self, spec: TableSpec) -> None:
        """Commit the staged partitions of a pending merge, if there is one.

        The table is unreadable while a merge is pending, so a job that reads its own merge target
        must call this first.
        """
        empty_months_json = self.read_note(_merge_note_name(spec))
        if not empty_months_json:
            return
        staged_df = self.spark.read.schema(spec.ddl).parquet(self._merge_path(spec))
        self._overwrite(spec, staged_df, whole_table=False)
        # Dynamic overwrite only replaces partitions that receive rows, so clear the emptied ones.
        for month in json.loads(empty_months_json):
            self._empty_month(spec, month)
        self._forget_merge(spec)

    @contextmanager
    def rebuilding(self, layer: str) -> Iterator[None]:
        """Mark ``layer`` as unreadable until the enclosed rebuild succeeds."""
        self.write_note(layer, _STATUS_BUILDING)
        yield
        self.write_note(layer, _STATUS_COMPLETE)

    def is_complete(self, layer: str) -> bool:
        return self.read_note(layer) == _STATUS_COMPLETE

    def is_interrupted(self, layer: str) -> bool:
        """Return whether a rebuild of the layer has started but not completed."""
        return self.read_note(layer) not in (None, _STATUS_COMPLETE)

    def require_readable(self, *layers: str) -> None:
        for layer in layers:
            if self.is_interrupted(layer):
                raise IncompleteLayerError(
                    f"The {layer} layer in {self.root} is half written; run its job again"
                )

    def read_note(self, name: str) -> str | None:
        return filesystem.read_note(self.spark, f"{self.root}/_state/{name}")

    def write_note(self, name: str, text: str) -> None:
        filesystem.write_note(self.spark, f"{self.root}/_state/{name}", text)

    def _begin_version(self, spec: TableSpec) -> None:
        self.write_note(f"{spec.name}_version", uuid.uuid4().hex)

    def _merge_path(self, spec: TableSpec) -> str:
        return f"{self.root}/_merges/{spec.name}"

    def _scattered_months(
        self, spec: TableSpec, df: DataFrame, months: list[int]
    ) -> list[int]:
        """Return the ``months`` that have too many files for their size and need compaction."""
        file_counts = Counter(path.split("/")[-2] for path in df.inputFiles())

        def needs_compaction(partition_dir: str) -> bool:
            min_bytes = (file_counts[partition_dir] - _SPARE_FILES) * _BYTES_PER_FILE
            path = f"{self.path(spec.name)}/{partition_dir}"
            return min_bytes > 0 and min_bytes > filesystem.size_in_bytes(
                self.spark, path
            )

        return [
            month for month in months if needs_compaction(f"{MONTH_COLUMN}={month}")
        ]

    def _save_merge(self, spec: TableSpec, df: DataFrame, months: list[int]) -> None:
        codec = parquet_codec(self.spark)
        df.write.parquet(self._merge_path(spec), mode="overwrite", compression=codec)
        staged_df = self.spark.read.schema(spec.ddl).parquet(self._merge_path(spec))
        empty_months = set(months) - set(
            _collect_distinct_months(staged_df, _month_partition_key(spec))
        )
        self._begin_version(spec)
        self.write_note(_merge_note_name(spec), json.dumps(sorted(empty_months)))

    def _is_merging(self, spec: TableSpec) -> bool:
        return bool(spec.partition_by and self.read_note(_merge_note_name(spec)))

    def _forget_merge(self, spec: TableSpec) -> None:
        self.write_note(_merge_note_name(spec), "")
        self._write_nothing(self._merge_path(spec))

    def _scan_files(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec.name))

    def _scan(self, spec: TableSpec) -> DataFrame:
        return self._scan_files(spec)

    def _overwrite(self, spec: TableSpec, df: DataFrame, whole_table: bool) -> None:
        self._writer(spec, df, whole_table).save(self.path(spec.name), mode="overwrite")

    def _empty_month(self, spec: TableSpec, month: int) -> None:
        self._write_nothing(f"{self.path(spec.name)}/{MONTH_COLUMN}={month}")

    def _write_nothing(self, path: str) -> None:
        # An empty partitioned write creates no data files, so it is also safe for bucketed tables.
        empty_df = self.spark.range(0).withColumn(MONTH_COLUMN, lit(0))
        writer = empty_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=MONTH_COLUMN)

    @staticmethod
    def _writer(
        spec: TableSpec,
        df: DataFrame,
        whole_table: bool = True,
        buckets: int | None = None,
    ) -> DataFrameWriter:
        """Build a writer that applies the table's layout and produces few, evenly sized files.

        Rebalancing lets Spark split large partitions across tasks and coalesce small ones.
        Partitions staged by a merge skip it because their rows are already grouped by month.
        """
        df = df.select(*spec.columns)
        partition_cols = [MONTH_COLUMN] if spec.partition_by else []
        if partition_cols:
            df = df.withColumn(MONTH_COLUMN, _month_partition_key(spec))
        if buckets:
            df = df.hint("rebalance", buckets, spec.cluster_by)
        elif partition_cols and whole_table:
            df = df.hint("rebalance", MONTH_COLUMN)
        if (spec.cluster_by or spec.lookup_by) and not buckets:
            df = df.sortWithinPartitions(
                *partition_cols, spec.cluster_by or spec.lookup_by[0]
            )
        writer = (
            df.write.format("parquet")
            .partitionBy(partition_cols)
            .options(**_lookup_options(spec))
        )
        writer = writer.option("compression", parquet_codec(df.sparkSession))
        if buckets:
            writer = writer.bucketBy(buckets, spec.cluster_by).sortBy(spec.cluster_by)
        return writer.option(
            "partitionOverwriteMode", "static" if whole_table else "dynamic"
        )


def open_base(spark: SparkSession, path: str) -> Warehouse:
    """Open the base tables and feeds at ``path``: a loaded warehouse or plain Parquet exports."""
    warehouse = Warehouse(spark, path)
    warehouse.require_readable("base")
    return warehouse


def _merge_note_name(spec: TableSpec) -> str:
    """Return the name of the state file that lists the partitions a pending merge will empty."""
    return f"{spec.name}_merge"


def _month_partition_key(spec: TableSpec) -> Column:
    column = spec.partition_by
    is_date_key = spec.columns[column] == "int"
    month_col = (
        integer_divide(col(column), 100) if is_date_key else month_key(day_of(column))
    )
    return coalesce(month_col.cast("int"), lit(0))


def _collect_distinct_months(df: DataFrame, month_col: Column) -> list[int]:
    """Collect the distinct months to the driver, which is safe given their low cardinality."""
    return [month for (month,) in df.select(month_col).distinct().collect()]


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two DataFrames."""
    signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    return (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )


def _lookup_options(spec: TableSpec) -> dict[str, object]:
    """Return Parquet write options that let point lookups skip row groups and pages.

    Low-cardinality columns get a dictionary instead of a Bloom filter, which also enables skipping.
    """
    options = {}
    for key in spec.lookup_by:
        options[f"parquet.bloom.filter.enabled#{key}"] = True
        options[f"parquet.bloom.filter.candidates.number#{key}"] = 10
    if options:
        options["parquet.bloom.filter.adaptive.enabled"] = True
        options["parquet.page.row.count.limit"] = _LOOKUP_PAGE_ROWS
    return options
