"""Helpers for building test tables and comparing Spark results with DuckDB."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from marketmart.schema import TableSpec
from marketmart.schema.base import EXPORT_FILES, FEEDS, MONEY, TIMESTAMP
from marketmart.sources.csv_files import write_csv
from marketmart.sources.warehouse import Warehouse
from tests.rough_data import csv_field

INPUT_TABLES = {spec.name: spec for spec in (*EXPORT_FILES, *FEEDS)}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY: pa.decimal128(10, 2),
    TIMESTAMP: pa.timestamp("us"),
}


def get_sample_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    spec = INPUT_TABLES[table]
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet files, using empty tables for any not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(spec, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_exports(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one CSV file per table without using Spark or validating the values."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        columns = INPUT_TABLES[name].columns
        records = [
            columns,
            *([csv_field(row.get(column)) for column in columns] for row in rows),
        ]
        text = "".join(",".join(fields) + "\n" for fields in records)
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def export_csv(spark: SparkSession, folder: str, export_folder: Path) -> str:
    warehouse = Warehouse(spark, folder)
    for spec in EXPORT_FILES:
        write_csv(warehouse.read(spec), f"{export_folder}/{spec.name}.csv")
    return str(export_folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, with a rounding tolerance for floats only."""

    def mask_floats(row: tuple) -> tuple:
        values = (None if isinstance(value, float) else value for value in row)
        return tuple(
            tuple(value) if isinstance(value, list) else value for value in values
        )

    def extract_floats(rows: Sequence[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: (repr(mask_floats(row)), repr(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, nan_ok=True
    )


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    relation = connect_duckdb(folder).sql(sql)
    assert df.columns == list(relation.columns)
    if ordered:
        assert collect_rows(df) == relation.fetchall()
    else:
        assert_same_rows(collect_rows(df), relation.fetchall())


def assert_numbered_from_one(numbers: Iterable[int]) -> None:
    numbers = sorted(numbers)
    assert numbers == list(range(1, len(numbers) + 1))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_dataframes(
    spark: SparkSession, tables: Mapping[str, Iterable[Mapping]]
) -> dict[str, DataFrame]:
    return {name: make_dataframe(spark, name, rows) for name, rows in tables.items()}


def collect_as_strings(df: DataFrame) -> list[str]:
    """Collect each row as a space-separated string, which also exposes decimal scale."""
    return [" ".join(map(str, row)) for row in df.collect()]


def list_data_files(warehouse: Warehouse) -> set[Path]:
    """Return all table data files. Spark never reuses a file name, so a rewrite changes the set."""
    return set(Path(warehouse.root.removeprefix("file:")).glob("*.parquet/**/part-*"))


def count_scanned_rows(df: DataFrame, table: str) -> int:
    """Run the query and count the rows scanned from the table after Parquet data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.relation().location().rootPaths().head().getName() == f"{table}.parquet"
    )


def get_shuffle_stages(df: DataFrame) -> list:
    """Run the query and return the stages of its final plan that wrote a shuffle."""
    df.collect()
    stages = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
            if node.plan().nodeName() == "Exchange":
                stages.append(node)
        else:
            nodes += map(node.children().apply, range(node.children().size()))
    return stages


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Run the query and sum a metric across its shuffle stages."""
    return sum(
        stage.plan().metrics().apply(metric).value() for stage in get_shuffle_stages(df)
    )
