"""Point lookups that avoid full table scans, and probe queries that exercise them.

Tables are written sorted and with Bloom filters on their ``lookup_by`` keys, so a plain filter
skips most of their data, and there is no separate index to maintain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from marketmart.concurrency import map_concurrently
from marketmart.functions.numbers import MONEY_TOTAL, money_total
from marketmart.operators.frames import create_literal_df, union_all
from marketmart.schema import Tables, TableSpec
from marketmart.schema.base import BASE_TABLES, ORDER_REVIEWS
from marketmart.schema.star import D_CUSTOMER, D_PRODUCT, D_SELLER, F_ORDER_ITEM
from marketmart.sources.warehouse import Warehouse
from marketmart.star.facts import with_natural_keys
from marketmart.views import latest_reviews

LOOKUP_TABLES = tuple(spec for spec in BASE_TABLES if spec.lookup_by)
MEMBER_KINDS = {"seller": D_SELLER, "product": D_PRODUCT, "customer": D_CUSTOMER}

_AMOUNT_COLUMNS = {"order_items": "price", "order_payments": "payment_value"}
_KEY_PROBE_SCHEMA = (
    "table_name string, key_column string, probe string, key_value string, found_rows bigint, "
    f"found_amount {MONEY_TOTAL}, table_rows bigint"
)


def write_lookup_tables(base: Tables, target: Warehouse) -> None:
    """Overwrite the base tables that have lookup keys, deduplicating reviews by review id."""

    def write_table(spec: TableSpec) -> None:
        df = base[spec.name]
        target.replace(spec, latest_reviews(df) if spec is ORDER_REVIEWS else df)

    map_concurrently(target.spark, write_table, LOOKUP_TABLES)


def lookup_member_lines(star: Warehouse, member_kind: str, member_id: str) -> DataFrame:
    """Return the line fact rows for one seller, product or customer; empty if the id is unknown."""
    return with_natural_keys(
        star, F_ORDER_ITEM, _find_lines_by_surrogate_key(star, member_kind, member_id)
    )


def probe_key_lookups(warehouse: Warehouse) -> DataFrame:
    """Look up the min, max and most frequent value of each lookup key and aggregate the matches."""

    def probe_key(job: tuple[TableSpec, str]) -> list[DataFrame]:
        spec, key_col = job
        df = warehouse.read(spec)
        amount = (
            money_total(_AMOUNT_COLUMNS[spec.name])
            if spec.name in _AMOUNT_COLUMNS
            else lit(None)
        )
        row_count = df.count()
        return [
            warehouse.find(spec, key_col, value).agg(
                lit(spec.name).alias("table_name"),
                lit(key_col).alias("key_column"),
                lit(probe).alias("probe"),
                lit(value).alias("key_value"),
                count("*").alias("found_rows"),
                amount.alias("found_amount"),
                lit(row_count).alias("table_rows"),
            )
            for probe, value in _select_probe_values(
                df.groupBy(key_col).count(), key_col
            ).items()
            if value is not None
        ]

    jobs = [(spec, key_col) for spec in LOOKUP_TABLES for key_col in spec.lookup_by]
    results = (
        df for dfs in map_concurrently(warehouse.spark, probe_key, jobs) for df in dfs
    )
    return union_all(
        [create_literal_df(warehouse.spark, [], _KEY_PROBE_SCHEMA), *results]
    )


def probe_member_lookups(star: Warehouse) -> DataFrame:
    """Return :func:`lookup_member_lines` rows for each kind's min, max and most frequent id."""

    def probe_dimension(kind: str) -> DataFrame:
        dimension = MEMBER_KINDS[kind]
        (natural_key,), (surrogate_key,) = dimension.unique, dimension.primary_key
        line_counts = (
            star.read(F_ORDER_ITEM)
            .groupBy(surrogate_key)
            .count()
            .join(star.read(dimension), surrogate_key)
        )
        return union_all(
            _find_lines_by_surrogate_key(star, kind, member_id).select(
                lit(kind).alias("member_kind"), lit(probe).alias("probe"), "*"
            )
            for probe, member_id in _select_probe_values(
                line_counts, natural_key
            ).items()
        )

    lines = union_all(map_concurrently(star.spark, probe_dimension, MEMBER_KINDS))
    return with_natural_keys(star, F_ORDER_ITEM, lines).drop(
        "shipping_limit_date_key", "qty"
    )


def _find_lines_by_surrogate_key(
    star: Warehouse, member_kind: str, member_id: str | None
) -> DataFrame:
    # Collect the surrogate key first: the fact table's Bloom filters only work with literals.
    dimension = MEMBER_KINDS[member_kind]
    (natural_key,), (surrogate_key,) = dimension.unique, dimension.primary_key
    member = star.find(dimension, natural_key, member_id).select(surrogate_key).first()
    return star.find(
        F_ORDER_ITEM, surrogate_key, member[surrogate_key] if member else None
    )


def _select_probe_values(key_counts: DataFrame, key: str) -> dict[str, str | None]:
    """Return the min, max and most frequent key value; ties on ``count`` go to the smallest."""
    most_frequent = min_by(key, struct(-col("count"), key))
    agg_exprs = (
        F.min(key).alias("first"),
        F.max(key).alias("last"),
        most_frequent.alias("busiest"),
    )
    return key_counts.dropna(subset=key).agg(*agg_exprs).first().asDict()
