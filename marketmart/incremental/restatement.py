"""Restatement of past months' GMV caused by late-arriving order and line updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, zeroifnull

from marketmart.functions.numbers import money_or_zero, money_total
from marketmart.functions.orders import purchase_month
from marketmart.incremental.lines import LINE_KEY, get_latest_line_versions
from marketmart.incremental.orders import latest_version_ordering
from marketmart.operators.frames import explode_records, record
from marketmart.operators.ranking import first_per_group
from marketmart.schema import Tables

_MEASURES = (
    "gmv_before",
    "added",
    "dropped",
    "moved_in",
    "moved_out",
    "repriced",
    "gmv_after",
)


def gmv_restatement(base: Tables) -> DataFrame:
    """Return GMV per purchase month before and after both feeds, with a breakdown of the change.

    A line counts toward GMV only if its order has a purchase timestamp. ``added`` lines count only
    after the updates and ``dropped`` lines only before. Any other line that changes month is
    reported at its old price in ``moved_out`` and ``moved_in``. Price changes are reported as
    ``repriced`` in the new month.
    """
    old_month = col("old_month")
    new_month = col("new_month")
    old_gmv = when(old_month.isNotNull(), col("old_price"))
    new_gmv = when(new_month.isNotNull(), col("new_price"))
    moved_gmv = when(new_gmv.isNotNull() & (old_month != new_month), old_gmv)
    entries = [
        _build_restatement_entry(
            old_month,
            old_gmv,
            gmv_before=old_gmv,
            dropped=when(new_gmv.isNull(), old_gmv),
            moved_out=moved_gmv,
        ),
        _build_restatement_entry(
            new_month,
            new_gmv,
            gmv_after=new_gmv,
            added=when(old_gmv.isNull(), new_gmv),
            moved_in=moved_gmv,
            repriced=new_gmv - old_gmv,
        ),
    ]
    return (
        _get_old_and_new_prices(base)
        .join(_get_old_and_new_months(base), "order_id")
        .select(explode_records(entries))
        .dropna(subset="purchase_month")
        .groupBy("purchase_month")
        .agg(*(money_total(measure).alias(measure) for measure in _MEASURES))
    )


def _build_restatement_entry(month: Column, price: Column, **amounts: Column) -> Column:
    """Build a struct of contributions to a month's measures; the month is null if ``price`` is."""
    measures = {name: money_or_zero(amounts.get(name, lit(0))) for name in _MEASURES}
    return record(purchase_month=when(price.isNotNull(), month), **measures)


def _get_old_and_new_prices(base: Tables) -> DataFrame:
    """Sum old and new prices per order, separately for inserted, deleted and retained lines."""
    price = zeroifnull("price")
    before = base["order_items"].select(*LINE_KEY, price.alias("old"))
    updates = get_latest_line_versions(base["order_item_updates"]).select(
        *LINE_KEY, "removed", "price"
    )
    new_price = when(isnull("removed"), col("old")).when(~col("removed"), price)
    return (
        before.join(updates, LINE_KEY, "full")
        .groupBy(
            "order_id", isnull("old").alias("came"), new_price.isNull().alias("went")
        )
        .agg(F.sum("old").alias("old_price"), F.sum(new_price).alias("new_price"))
    )


def _get_old_and_new_months(base: Tables) -> DataFrame:
    before = base["market_orders"].select(
        "order_id", purchase_month().alias("old_month")
    )
    updates = first_per_group(
        base["order_updates"], ["order_id"], latest_version_ordering()
    )
    updates = updates.select(
        "order_id", struct(purchase_month().alias("month")).alias("update")
    )
    new_month = when(isnull("update"), col("old_month")).otherwise(col("update.month"))
    return before.join(updates, "order_id", "full").withColumn("new_month", new_month)
