"""Reports published together must compute shared intermediate results only once."""

from marketmart.plans.publish import publish_reports
from marketmart.schema.star import STAR_TABLES
from marketmart.sources.warehouse import Warehouse
from marketmart.star.storage import open_star
from tests.shop import shop_tables
from tests.support import write_tables


def test_shared_steps_read_source_tables_once(spark, tmp_path, monkeypatch):
    folder = write_tables(tmp_path, shop_tables())
    star = open_star(spark, folder, *STAR_TABLES)
    tables_read = []
    original_read = Warehouse.read

    def record_read(warehouse, spec):
        tables_read.append(spec.name)
        return original_read(warehouse, spec)

    monkeypatch.setattr(Warehouse, "read", record_read)
    assert (
        publish_reports(Warehouse(spark, folder), star, Warehouse(spark)).count() == 10
    )
    assert tables_read.count("order_reviews") == 1
    # Products are joined once to order lines and once to the freight ratio's per-product totals.
    assert tables_read.count("products") == tables_read.count("d_product") == 2
