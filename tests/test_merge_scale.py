"""A merge must shuffle only the changed rows, not the entire target table."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from marketmart.schema import TableSpec
from marketmart.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    list_data_files,
    collect_rows,
    settings,
    sum_shuffle_metric,
)

VISITS = TableSpec(
    "visits", {"id": "bigint", "day": "int"}, partition_by="day", cluster_by="id"
)


def visits(spark, start, end, day_expr):
    return spark.range(start, end, numPartitions=1).withColumn(
        "day", expr(day_expr).cast("int")
    )


@pytest.fixture
def shuffled_by_writes(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each subsequent write."""
    counts = []

    def with_shuffle_count(write):
        def wrapper(writer, *args, **kwargs):
            counts.append(sum_shuffle_metric(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_shuffle_count(getattr(DataFrameWriter, name))
        )
    return counts


def test_merge_does_not_shuffle_unchanged_rows(spark, shuffled_by_writes):
    existing_df = visits(spark, 0, 4000, "20240101 + id % 4 * 100")
    updates_df = visits(spark, 0, 20, "null")
    warehouse = Warehouse(spark)
    warehouse.replace(VISITS, existing_df)
    shuffled_by_writes.clear()
    with settings(spark, NO_BROADCASTS):
        warehouse.merge(VISITS, spark.range(30), updates_df)

    assert 0 < sum(shuffled_by_writes) < 1000
    expected_df = updates_df.union(existing_df.filter("id >= 30"))
    assert_same_rows(collect_rows(warehouse.read(VISITS)), collect_rows(expected_df))


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_merge_replaces_all_matching_rows_and_ignores_null_keys(spark, kind):
    existing_rows = [(key, 20240101) for key in (1, 1, 2, 2, None)]
    warehouse = Warehouse(spark)
    warehouse.replace(VISITS, spark.createDataFrame(existing_rows, VISITS.ddl))
    keys_df = spark.createDataFrame([(1,), (1,), (None,)], f"id {kind}")
    with settings(spark, NO_BROADCASTS):
        warehouse.merge(VISITS, keys_df, visits(spark, 1, 2, "20240102"))
    assert_same_rows(
        collect_rows(warehouse.read(VISITS)), [(1, 20240102), *existing_rows[2:]]
    )


def test_merge_preserves_false_positives_from_saturated_key_filter(spark, monkeypatch):
    monkeypatch.setattr("marketmart.operators.key_sets._MAX_WORDS", 4)
    warehouse = Warehouse(spark)
    warehouse.replace(VISITS, visits(spark, 0, 1000, "20240101"))
    with settings(spark, NO_BROADCASTS):
        warehouse.merge(VISITS, spark.range(100), visits(spark, 0, 0, "null"))
    assert sorted(key for key, _ in collect_rows(warehouse.read(VISITS))) == list(
        range(100, 1000)
    )


def test_merge_compacts_small_files_in_month_partition(spark):
    warehouse = Warehouse(spark)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        warehouse.replace(VISITS, visits(spark, 0, 12, "20240101"))
    assert len(list_data_files(warehouse)) == 12
    warehouse.merge(VISITS, spark.range(1), visits(spark, 0, 1, "20240102"))
    assert len(list_data_files(warehouse)) == 1 and warehouse.read(VISITS).count() == 12
