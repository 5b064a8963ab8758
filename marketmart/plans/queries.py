"""Job entry points that run on the base tables in a folder and return a report.

They write to ``target``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from marketmart.errors import StaleStarError, WarehouseError
from marketmart.plans import lookups
from marketmart.plans.extract import extract_coverage, extract_sample
from marketmart.plans.layout import monthly_fact_totals
from marketmart.plans.publish import publish_reports
from marketmart.plans.star_build import (
    build_star_layer,
    refresh_statistics,
    replace_star,
)
from marketmart.quality.profile import column_statistics
from marketmart.schema.star import F_ORDER, F_ORDER_ITEM, STAR_TABLES
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse, open_base
from marketmart.star.storage import open_star, open_star_for_audit


def star_layer_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild and validate the star layer; return the row count of each table."""
    return build_star_layer(
        open_base(spark, folder), CatalogWarehouse(spark, target)
    ).row_counts


def fact_table_layout(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the facts partitioned by month and sorted by order id; return their monthly totals."""
    star = CatalogWarehouse(spark, target, buckets=buckets)
    replace_star(open_base(spark, folder), star)
    return monthly_fact_totals(star)


def base_table_layout(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write five base tables optimized for point lookups; return probe results for each key."""
    base = open_base(spark, folder)
    lookup_warehouse = Warehouse(spark, target)
    if lookup_warehouse.root == base.root:
        raise WarehouseError(
            "The tables cannot be stored in the folder that they are read from"
        )
    lookups.write_lookup_tables(base, lookup_warehouse)
    return lookups.probe_key_lookups(lookup_warehouse)


def star_member_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines of the min, max and most frequent seller, product and customer ids."""
    return lookups.probe_member_lookups(
        open_star(spark, folder, F_ORDER_ITEM, arranged=True)
    )


def star_table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh optimizer statistics for the star layer; return exact statistics for every column."""
    star = CatalogWarehouse(
        spark, open_star_for_audit(spark, folder, *STAR_TABLES).root
    )
    refresh_statistics(star)
    return column_statistics(star, STAR_TABLES)


def business_reports_publish(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the ten reports for both layers; return a comparison of their results.

    An existing star layer in ``folder`` is reused if it is current, and rebuilt first if stale.
    """
    base = open_base(spark, folder)
    try:
        star = open_star(spark, folder, *STAR_TABLES)
    except StaleStarError:
        num_buckets = CatalogWarehouse(spark, folder).stored_buckets(F_ORDER)
        star = CatalogWarehouse(spark, folder, buckets=num_buckets)
        build_star_layer(base, star)
    return publish_reports(base, star, Warehouse(spark, target))


def order_sample_extract(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a referentially consistent 10% sample of the orders; return its per-order coverage."""
    base = open_base(spark, folder)
    extract = Warehouse(spark, target)
    extract_sample(base, extract)
    return extract_coverage(base, extract)
