"""End-to-end CLI tests, from loading exports to producing reports."""

import pyarrow.parquet as pq
import pytest

from marketmart.cli import QUERIES, main
from marketmart.session import SQL_DEFAULTS
from tests.shop import line, shop_tables, update
from tests.support import collect_as_strings, settings, write_exports, write_tables


@pytest.fixture(autouse=True)
def restored_settings(spark):
    """Restore the shared session's config after each test, since commands apply their defaults."""
    with settings(spark, SQL_DEFAULTS):
        yield


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_rejected_load_fails_and_logs_violated_constraint(spark, tmp_path, caplog):
    tables = shop_tables()
    tables["order_items"].append(line("o4", 1, "p1", "s9", None, 1, 1))
    assert run("load", write_exports(tmp_path, tables), tmp_path / "warehouse") == 1
    assert "fk_order_items_seller_id" in caplog.text


def test_rerunning_gate_uploads_stores_each_valid_upload_once(
    spark, rough, tmp_path, capsys
):
    for _ in range(2):
        assert run("gate-uploads", rough, tmp_path) == 0
    assert "missing_files" in capsys.readouterr().out
    stored_df = spark.read.parquet(str(tmp_path / "uploaded_order_items.parquet"))
    rejected_df = spark.read.parquet(str(tmp_path / "refused_uploads.parquet"))
    assert (
        stored_df.count()
        == stored_df.select("upload_id", "record_no").distinct().count()
        > 0
    )
    assert stored_df.join(rejected_df, "upload_id").isEmpty()


def test_dimensions_are_extended_in_target_warehouse(spark, tmp_path):
    tables = shop_tables()
    star_folder = tmp_path / "star"
    initial_folder = write_tables(tmp_path / "before", tables)
    tables["sellers"].append({"seller_id": "s0"})
    assert run("query", "dim_seller", initial_folder, "--target", star_folder) == 0
    assert (
        run(
            "extend-dimensions",
            star_folder,
            "--base",
            write_tables(tmp_path / "after", tables),
        )
        == 0
    )
    sellers_df = spark.read.parquet(str(star_folder / "d_seller.parquet"))
    assert collect_as_strings(
        sellers_df.filter("seller_key = 3").select("seller_id")
    ) == ["s0"]
    assert spark.read.parquet(str(star_folder / "d_date.parquet")).count() == 42
    assert (
        run("query", "monthly_gmv_base", initial_folder, "--target", star_folder) == 1
    )


def test_list_describes_every_query(capsys):
    assert run("list") == 0
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_unknown_table_exits_with_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("load", tmp_path, tmp_path, "--file", "orders=orders.csv")
