"""Audits for data that passes all constraints but can still distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    when,
)

from marketmart.functions.numbers import MONEY_TOTAL
from marketmart.functions.orders import DELIVERED, is_canceled
from marketmart.functions.reviews import has_valid_score
from marketmart.operators.frames import explode_records, record, union_all
from marketmart.quality.constraints import foreign_key_counts, union_tables
from marketmart.schema import Tables, TableSpec
from marketmart.schema.base import ORDER_LIFECYCLE_TIMESTAMPS
from marketmart.schema.star import FACTS, STAR_TABLES
from marketmart.star.rollups import with_line_totals, with_payment_totals
from marketmart.views import latest_review_scores, latest_review_per_order


def null_keys(star: Tables) -> DataFrame:
    """Return one row per fact table foreign key, with its null count and whether it is required."""

    def count_null_keys(fact_spec: TableSpec) -> DataFrame:
        key_stats = (
            record(
                fact_table=fact_spec.name,
                key_column=foreign_key.column,
                required=foreign_key.column in fact_spec.not_null,
                row_count=count("*"),
                null_keys=count_if(col(foreign_key.column).isNull()),
            )
            for foreign_key in fact_spec.foreign_keys
        )
        return star[fact_spec.name].agg(explode_records(key_stats))

    return union_all(count_null_keys(fact_spec) for fact_spec in FACTS)


def audit_star_keys(star: Tables) -> DataFrame:
    """Extend :func:`null_keys` with each foreign key's distinct count and orphan row count."""
    key_counts = foreign_key_counts(
        union_tables(star, STAR_TABLES), STAR_TABLES
    ).select(
        col("table_name").alias("fact_table"),
        col("column_name").alias("key_column"),
        "distinct_keys",
        "orphan_rows",
    )
    return (
        null_keys(star).join(key_counts, ["fact_table", "key_column"], "left").fillna(0)
    )


def find_payment_mismatches(base: Tables) -> DataFrame:
    """Return orders whose payment total does not exactly equal item prices plus freight."""
    orders = with_line_totals(base["market_orders"], base["order_items"])
    orders = with_payment_totals(orders, base["order_payments"])
    amount_due = (col("gmv_items") + col("freight_total")).cast(MONEY_TOTAL)
    difference = (col("payment_total") - amount_due).cast(MONEY_TOTAL)
    return orders.filter(difference != 0).select(
        "order_id",
        "order_status",
        amount_due.alias("amount_due"),
        col("payment_total").alias("amount_paid"),
        difference.alias("difference"),
        when(col("item_count") == 0, "no_lines")
        .when(col("payment_count") == 0, "no_payments")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
        .alias("kind"),
    )


def find_implausible_orders(base: Tables) -> DataFrame:
    """Return one row per order and violated plausibility ``rule``."""
    is_bad_price = col("price").isNull() | (col("price") <= 0)
    price_flags = (
        base["order_items"]
        .groupBy("order_id")
        .agg(bool_or(is_bad_price).alias("bad_price"))
    )
    payment_flags = (
        base["order_payments"].select("order_id", lit(True).alias("paid")).distinct()
    )
    score_flags = (
        base["order_reviews"]
        .filter(~has_valid_score())
        .select("order_id", lit(True).alias("misscored"))
        .distinct()
    )
    timestamps = array_compact(array(*ORDER_LIFECYCLE_TIMESTAMPS))
    has_delivery_date = col("order_delivered_customer_date").isNotNull()
    rules = {
        "steps_out_of_order": timestamps != sort_array(timestamps),
        "delivered_without_date": (col("order_status") == DELIVERED)
        & ~has_delivery_date,
        "canceled_but_delivered": is_canceled() & has_delivery_date,
        "no_lines": col("bad_price").isNull(),
        "no_payments": col("paid").isNull(),
        "bad_price": col("bad_price"),
        "score_out_of_range": col("misscored"),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        base["market_orders"]
        .join(price_flags, "order_id", "left")
        .join(payment_flags, "order_id", "left")
        .join(score_flags, "order_id", "left")
        .select("order_id", explode(violations).alias("rule"))
        .dropna(subset="rule")
    )


def audit_review_attribution(reviews: DataFrame) -> DataFrame:
    """Return each reviewed order's raw and deduplicated review counts, and its latest review.

    ``has_review`` is false if deduplication by review id assigned all its reviews to other orders.
    """

    def count_per_order(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.dropna(subset="order_id")
            .groupBy("order_id")
            .agg(count("*").alias(count_col))
        )

    return (
        count_per_order(reviews, "raw_rows")
        .join(
            count_per_order(latest_review_scores(reviews), "kept_reviews"),
            "order_id",
            "left",
        )
        .join(latest_review_per_order(reviews), "order_id", "left")
        .select(
            "order_id",
            "raw_rows",
            coalesce("kept_reviews", lit(0)).alias("kept_reviews"),
            col("kept_reviews").isNotNull().alias("has_review"),
            "review_id",
            "review_score",
        )
    )
