"""Incremental dimension loads that preserve the keys already referenced by fact tables."""

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from marketmart.functions.dates import date_key
from marketmart.functions.numbers import checked_cast
from marketmart.operators.keys import add_surrogate_keys
from marketmart.schema import Tables, TableSpec
from marketmart.schema.star import D_DATE, DIMENSIONS
from marketmart.scratch import staged
from marketmart.sources.warehouse import Warehouse
from marketmart.star.dimensions import calendar_days, order_span, payment_types
from marketmart.views import translated_products

_MEMBER_SOURCES = {
    "d_customer": lambda base: base["customers"],
    "d_seller": lambda base: base["sellers"],
    "d_product": translated_products,
    "d_payment_type": payment_types,
}


def extend_dimensions(base: Tables, star: Warehouse) -> None:
    """Append new members and dates from the base tables to all five dimensions."""
    for dimension in DIMENSIONS:
        extend_dimension(base, star, dimension)


def extend_dimension(base: Tables, star: Warehouse, dimension: TableSpec) -> None:
    if dimension is D_DATE:
        extend_calendar(star, base["market_orders"])
    else:
        add_members(star, dimension, _MEMBER_SOURCES[dimension.name](base))


def add_members(star: Warehouse, dimension: TableSpec, members: DataFrame) -> DataFrame:
    """Insert new members with the next available surrogate keys and return the stored dimension.

    Existing members are left unchanged, so the load is idempotent.
    """
    (natural_key,), (key_col,) = dimension.unique, dimension.primary_key

    def assign_keys(df: DataFrame, offset: int) -> DataFrame:
        keyed_df = add_surrogate_keys(df, natural_key, key_col, offset)
        return keyed_df.withColumn(
            key_col, checked_cast(key_col, dimension.columns[key_col])
        )

    if dimension.name not in star:
        return star.replace(dimension, assign_keys(members, offset=0))
    existing = star.read(dimension)
    max_key = existing.agg(F.max(key_col)).first()[0] or 0
    star.append(
        dimension,
        assign_keys(members.join(existing, natural_key, "anti"), offset=max_key),
    )
    return star.read(dimension)


def extend_calendar(star: Warehouse, orders: DataFrame) -> None:
    """Extend the date dimension to cover the given orders, without gaps."""
    star.create_if_absent(D_DATE)
    existing = star.read(D_DATE)
    date_ranges = existing.select(
        col("date").alias("min_date"), col("date").alias("max_date")
    )
    bounds = date_ranges.unionByName(order_span(orders)).agg(
        F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date")
    )
    is_after_max = col("date_key") > lit(existing.agg(F.max("date_key")).first()[0])
    with staged(
        calendar_days(bounds).join(existing, "date_key", "anti"), "new-days"
    ) as dates:
        key_bounds = dates.groupBy(is_after_max).agg(
            array(F.min("date_key"), F.max("date_key"))
        )
        if ranges := [key_range for _, key_range in key_bounds.collect()]:
            PendingDateRanges(star).add(ranges)
            star.append(D_DATE, dates)


class PendingDateRanges:
    """Dates added to the date dimension since the fact tables last resolved their date keys.

    They are persisted as ``ranges`` of date keys, so none are lost if a job is interrupted between
    extending the dimension and refreshing the facts.
    """

    _NOTE = "new_days"

    def __init__(self, star: Warehouse):
        self._star = star
        self.ranges: list[list[int]] = json.loads(star.read_note(self._NOTE) or "[]")

    def add(self, ranges: list[list[int]]) -> None:
        self._save(self.ranges + ranges)

    def clear(self) -> None:
        if self.ranges:
            self._save([])

    def include(self, date: Column) -> Column:
        return reduce(
            or_, (date_key(date).between(*key_range) for key_range in self.ranges)
        )

    def _save(self, ranges: list[list[int]]) -> None:
        self.ranges = ranges
        self._star.write_note(self._NOTE, json.dumps(ranges))
