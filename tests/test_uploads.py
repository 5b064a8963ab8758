"""Test upload validation with one injected error per upload. The invalid records are synthetic."""

import logging

import pytest

from marketmart.schema.base import EXPORT_FILES, SELLERS
from marketmart.sources.warehouse import Warehouse
from marketmart.uploads import checks, loads
from marketmart.uploads.records import build_upload_table_spec
from tests.support import collect_as_strings, make_dataframe, collect_rows

ORDER = ("market_orders", "o1,,,,,,,")

# Each case pairs an upload's records with its expected status, failed files and loaded row count.
UPLOAD_CASES = [
    ([], "loaded None 0"),
    ([ORDER, ("order_items", '"o1",+01,,,,1.005,')], "loaded None 2"),
    ([("sellers", "s1,,,SP   "), ("sellers", "S1,,,")], "loaded None 2"),
    ([("sellers", "s1,,, SP")], "load_failed sellers 0"),
    ([("sellers", "s1,,,"), ("sellers", '"s1",,,')], "load_failed sellers 0"),
    (
        [("order_items", "o9,1,,,,,"), ("order_items", "o9,01,,,,,")],
        "load_failed order_items 0",
    ),
    (
        [("order_reviews", ",,,,,,"), ("customers", "c1")],
        "load_failed customers,order_reviews 0",
    ),
    ([ORDER, ("order_items", 'o1,1,"",,,,')], "orphans order_items 0"),
    # The payment references an order from a different upload.
    ([("order_payments", "o1,1,,,")], "orphans order_payments 0"),
    # The orphan is the older version of the review, so deduplication drops it before the check.
    (
        [
            ORDER,
            ("order_reviews", "r,o9,,,,,"),
            ("order_reviews", "r,o1,,,,,2024-01-01 00:00:00"),
        ],
        "loaded None 2",
    ),
]


def make_csv_records(spark, uploads, files=EXPORT_FILES):
    rows = [
        {
            "upload_id": upload_id,
            "file_name": file_name,
            "record_no": record_no,
            "record_text": text,
        }
        for upload_id, records in enumerate(uploads)
        for record_no, (file_name, text) in [
            *((0, (f.name, "header")) for f in files),
            *enumerate(records, 1),
        ]
    ]
    return make_dataframe(
        spark, "csv_records", [row | {"record_id": i} for i, row in enumerate(rows)]
    )


def test_load_reports_status_and_stores_valid_uploads(spark):
    records_df = make_csv_records(spark, [records for records, _ in UPLOAD_CASES])
    target = Warehouse(spark)
    status_df = (
        loads.load_valid_uploads(records_df, target)
        .orderBy("upload_id")
        .drop("upload_id")
    )
    assert collect_as_strings(status_df) == [expected for _, expected in UPLOAD_CASES]
    loaded_tables = {
        spec.name: target.read(build_upload_table_spec("uploaded", spec))
        for spec in EXPORT_FILES
    }
    assert collect_as_strings(loaded_tables["order_items"]) == [
        "1 2 o1 1 None None None 1.01 None"
    ]
    assert collect_rows(
        loaded_tables["order_reviews"].select("upload_id", "order_id")
    ) == [(9, "o1")]


def test_missing_files_take_precedence_over_other_errors(spark):
    records_df = make_csv_records(
        spark, [[("products", '"broken')]], files=EXPORT_FILES[2:]
    )
    status_df = loads.load_valid_uploads(records_df, Warehouse(spark))
    assert collect_as_strings(status_df) == ["0 missing_files customers,sellers 0"]


def test_rejected_file_is_reported_and_valid_files_are_loaded(spark, caplog):
    uploads = [[("sellers", "s1,007,,")], [("sellers", "s2,,,"), ("sellers", "s3,,")]]
    target = Warehouse(spark)
    with caplog.at_level(logging.WARNING):
        loaded_df = loads.load_valid_files(
            make_csv_records(spark, uploads), SELLERS, target
        )
    assert collect_rows(loaded_df) == [(0, 1, "s1", "007", None, None)]
    assert collect_as_strings(spark.read.parquet(target.path("refused_sellers"))) == [
        "1 sellers 2 shape None"
    ]
    assert "refused_sellers" in caplog.text


@pytest.mark.parametrize(("review_id", "checked"), [("r", 1), ("", 2)])
def test_only_reviews_with_an_id_are_deduplicated(spark, review_id, checked):
    records_df = make_csv_records(
        spark, [[("order_reviews", f"{review_id},o9,,,,,")] * 2]
    )
    orphan_counts_df = checks.count_orphans(records_df).filter("orphan_rows > 0")
    assert collect_rows(orphan_counts_df) == [
        (0, "fk_order_reviews_order_id", checked, checked, 1)
    ]
