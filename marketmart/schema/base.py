"""Base layer schemas: nine normalised tables, their source exports and the additional feeds."""

from dataclasses import replace

from marketmart.schema.spec import ForeignKey, TableSpec

MONEY = "decimal(10,2)"
TIMESTAMP = "timestamp_ntz"
STATE_LENGTH = 2

CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    primary_key=("customer_id",),
    max_length={"customer_state": STATE_LENGTH},
)

SELLERS = TableSpec(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    primary_key=("seller_id",),
    max_length={"seller_state": STATE_LENGTH},
)

# The misspelling "lenght" matches the column names in the source exports.
PRODUCT_MEASURES = {
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    "product_weight_g": "int",
    "product_length_cm": "int",
    "product_height_cm": "int",
    "product_width_cm": "int",
}

PRODUCTS = TableSpec(
    "products",
    {"product_id": "string", "product_category_name": "string", **PRODUCT_MEASURES},
    primary_key=("product_id",),
    lookup_by=("product_category_name",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
    primary_key=("product_category_name",),
)

# Order lifecycle timestamps, in expected chronological order.
ORDER_LIFECYCLE_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
ORDER_TIMESTAMPS = (*ORDER_LIFECYCLE_TIMESTAMPS, "order_estimated_delivery_date")

MARKET_ORDERS = TableSpec(
    "market_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMPS, TIMESTAMP),
    },
    primary_key=("order_id",),
    foreign_keys=(ForeignKey("fk_orders_customer_id", "customer_id", "customers"),),
    partition_by="order_purchase_timestamp",
    lookup_by=("customer_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIMESTAMP,
        "price": MONEY,
        "freight_value": MONEY,
    },
    primary_key=("order_id", "order_item_id"),
    foreign_keys=(
        ForeignKey("fk_order_items_order_id", "order_id", "market_orders"),
        ForeignKey("fk_order_items_product_id", "product_id", "products"),
        ForeignKey("fk_order_items_seller_id", "seller_id", "sellers"),
    ),
    partition_by="shipping_limit_date",
    lookup_by=("order_id", "product_id", "seller_id"),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY,
    },
    primary_key=("order_id", "payment_sequential"),
    foreign_keys=(
        ForeignKey("fk_order_payments_order_id", "order_id", "market_orders"),
    ),
    lookup_by=("order_id",),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    primary_key=("review_id",),
    foreign_keys=(
        ForeignKey("fk_order_reviews_order_id", "order_id", "market_orders"),
    ),
    partition_by="review_creation_date",
    lookup_by=("order_id",),
)

# Exports may contain duplicate review IDs; the load deduplicates them by keeping the latest row.
REVIEW_EXPORT = replace(ORDER_REVIEWS, primary_key=(), not_null=("review_id",))

GEOLOCATION_EXPORT = TableSpec(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    max_length={"geolocation_state": STATE_LENGTH},
)

# Geolocation rows have no natural key, so the load assigns a surrogate key.
GEOLOCATION = replace(
    GEOLOCATION_EXPORT,
    columns={"geolocation_id": "bigint", **GEOLOCATION_EXPORT.columns},
    primary_key=("geolocation_id",),
)

_PASSTHROUGH_TABLES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    CATEGORY_TRANSLATION,
    MARKET_ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
)
EXPORT_FILES = (*_PASSTHROUGH_TABLES, REVIEW_EXPORT, GEOLOCATION_EXPORT)
BASE_TABLES = (*_PASSTHROUGH_TABLES, ORDER_REVIEWS, GEOLOCATION)

_VERSION_COLUMNS = {"update_id": "bigint", "updated_at": TIMESTAMP}

# Change feeds with full-row updates to orders and order lines. `removed` marks a deleted line.
ORDER_UPDATES = TableSpec(
    "order_updates", {**_VERSION_COLUMNS, **MARKET_ORDERS.columns}
)
ORDER_ITEM_UPDATES = TableSpec(
    "order_item_updates",
    {**_VERSION_COLUMNS, "removed": "boolean", **ORDER_ITEMS.columns},
)

# Stored orders and order lines, with version columns identifying each row's source update. Files
# written by a load lack both version columns, so they read as null.
VERSIONED_ORDERS = replace(MARKET_ORDERS, columns=ORDER_UPDATES.columns)
VERSIONED_LINES = replace(
    ORDER_ITEMS, columns={**_VERSION_COLUMNS, **ORDER_ITEMS.columns}
)

# Tombstones that prevent a late-arriving older update from restoring a deleted order line.
LINE_REMOVALS = TableSpec(
    "order_item_removals",
    {**_VERSION_COLUMNS, "order_id": "string", "order_item_id": "int"},
)

# Raw, unvalidated uploads from other shops, one row per CSV record.
CSV_RECORDS = TableSpec(
    "csv_records",
    {
        "record_id": "bigint",
        "upload_id": "bigint",
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
    primary_key=("record_id",),
)

FEEDS = (ORDER_UPDATES, ORDER_ITEM_UPDATES, CSV_RECORDS)
