"""Star schema: five dimensions, two fact tables and an optional fact at order-seller grain."""

from marketmart.schema.base import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    PRODUCT_MEASURES,
    SELLERS,
)
from marketmart.schema.spec import ForeignKey, TableSpec

FACT_MONEY = "decimal(12,2)"


def _dimension_foreign_keys(
    fact_table: str, **dimensions: str
) -> tuple[ForeignKey, ...]:
    return tuple(
        ForeignKey(f"fk_{fact_table}_{column}", column, dimension)
        for column, dimension in dimensions.items()
    )


D_DATE = TableSpec(
    "d_date",
    {
        "date_key": "int",
        "date": "date",
        "year": "smallint",
        "month": "smallint",
        "quarter": "smallint",
        "month_name": "string",
        "day_name": "string",
        "week_of_year": "smallint",
        "day_of_month": "smallint",
        "day_of_week": "smallint",
        "is_weekend": "boolean",
    },
    primary_key=("date_key",),
    unique=("date",),
    not_null=("date",),
)

D_CUSTOMER = TableSpec(
    "d_customer",
    {"customer_key": "bigint", **CUSTOMERS.columns},
    primary_key=("customer_key",),
    unique=("customer_id",),
    not_null=("customer_id",),
    lookup_by=("customer_id",),
)

D_SELLER = TableSpec(
    "d_seller",
    {"seller_key": "bigint", **SELLERS.columns},
    primary_key=("seller_key",),
    unique=("seller_id",),
    not_null=("seller_id",),
    lookup_by=("seller_id",),
)

D_PRODUCT = TableSpec(
    "d_product",
    {
        "product_key": "bigint",
        "product_id": "string",
        **CATEGORY_TRANSLATION.columns,
        **PRODUCT_MEASURES,
    },
    primary_key=("product_key",),
    unique=("product_id",),
    not_null=("product_id",),
    lookup_by=("product_id",),
)

D_PAYMENT_TYPE = TableSpec(
    "d_payment_type",
    {"payment_type_key": "smallint", "payment_type": "string"},
    primary_key=("payment_type_key",),
    unique=("payment_type",),
    not_null=("payment_type",),
)

F_ORDER = TableSpec(
    "f_order",
    {
        "order_id": "string",
        "customer_key": "bigint",
        "purchase_date_key": "int",
        "delivered_date_key": "int",
        "estimated_delivery_date_key": "int",
        "order_status": "string",
        "item_count": "int",
        "gmv_items": FACT_MONEY,
        "freight_total": FACT_MONEY,
        "payment_total": FACT_MONEY,
        "primary_payment_type_key": "int",
        "has_review": "boolean",
        "review_score": "smallint",
        "delivery_days": "int",
        "late_flag": "boolean",
    },
    primary_key=("order_id",),
    not_null=(
        "customer_key",
        "purchase_date_key",
        "primary_payment_type_key",
        "has_review",
    ),
    foreign_keys=_dimension_foreign_keys(
        "f_order",
        customer_key="d_customer",
        purchase_date_key="d_date",
        delivered_date_key="d_date",
        estimated_delivery_date_key="d_date",
        primary_payment_type_key="d_payment_type",
    ),
    partition_by="purchase_date_key",
    cluster_by="order_id",
)

F_ORDER_ITEM = TableSpec(
    "f_order_item",
    {
        "order_id": "string",
        "order_item_id": "int",
        "customer_key": "bigint",
        "seller_key": "bigint",
        "product_key": "bigint",
        "purchase_date_key": "int",
        "shipping_limit_date_key": "int",
        "order_status": "string",
        "late_flag": "boolean",
        "item_price": FACT_MONEY,
        "freight_value": FACT_MONEY,
        "qty": "int",
    },
    primary_key=("order_id", "order_item_id"),
    not_null=("customer_key", "seller_key", "product_key", "purchase_date_key", "qty"),
    foreign_keys=_dimension_foreign_keys(
        "f_order_item",
        customer_key="d_customer",
        seller_key="d_seller",
        product_key="d_product",
        purchase_date_key="d_date",
        shipping_limit_date_key="d_date",
    ),
    partition_by="purchase_date_key",
    cluster_by="order_id",
    lookup_by=("seller_key", "product_key", "customer_key"),
)

F_ORDER_SELLER = TableSpec(
    "f_order_seller",
    {
        "order_id": "string",
        "seller_id": "string",
        "item_count": "int",
        "gmv_items": "decimal(22,2)",
        "freight_total": "decimal(22,2)",
        "delivery_days": "int",
        "late_flag": "boolean",
    },
    primary_key=("order_id", "seller_id"),
)

DIMENSIONS = (D_DATE, D_CUSTOMER, D_SELLER, D_PRODUCT, D_PAYMENT_TYPE)
FACTS = (F_ORDER, F_ORDER_ITEM)
STAR_TABLES = DIMENSIONS + FACTS
