"""Data quality reports on the tables in a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.quality import audits, profile, reconcile
from marketmart.schema.base import BASE_TABLES
from marketmart.schema.star import F_ORDER, FACTS
from marketmart.sources.warehouse import open_base
from marketmart.star.storage import open_star_for_audit


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile fact table row counts and amounts with the base layer, warning on mismatches."""
    star = open_star_for_audit(spark, folder, *FACTS)
    return reconcile.reconcile(open_base(spark, folder), star)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile fact table row counts with the base layer."""
    star = open_star_for_audit(spark, folder, *FACTS)
    return reconcile.reconcile_counts(open_base(spark, folder), star)


def reconcile_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the order fact table's GMV and payment totals with the base layer."""
    star = open_star_for_audit(spark, folder, F_ORDER)
    return reconcile.reconcile_sums(open_base(spark, folder), star)


def reconcile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly item counts, GMV and freight across the base layer and both fact tables."""
    star = open_star_for_audit(spark, folder, *FACTS)
    return reconcile.reconcile_by_month(open_base(spark, folder), star)


def fact_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders and order items excluded from the fact tables, with the reason for each."""
    return reconcile.find_dropped_rows(open_base(spark, folder))


def audit_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count null dimension keys in the fact tables, using a single scan and no shuffle."""
    return audits.null_keys(open_star_for_audit(spark, folder, *FACTS))


def star_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, distinct and orphan counts for each dimension key in the fact tables."""
    return audits.audit_star_keys(open_star_for_audit(spark, folder, *FACTS))


def order_payment_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose payment total differs from their item prices plus freight."""
    return audits.find_payment_mismatches(open_base(spark, folder))


def order_plausibility_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with anomalies that would distort delivery, revenue or review measures."""
    return audits.find_implausible_orders(open_base(spark, folder))


def order_latest_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest review, flagging orders with none after deduplication by ID."""
    return audits.audit_review_attribution(open_base(spark, folder)["order_reviews"])


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each of the nine base tables."""
    return profile.row_counts(open_base(spark, folder), BASE_TABLES).orderBy(
        "table_name"
    )
