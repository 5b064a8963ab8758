"""The physical layout of the fact tables, used in place of database indexes.

Both fact tables are always partitioned by purchase month and sorted by ``order_id``, so month
filters benefit from partition pruning. They can optionally be bucketed by ``order_id`` as well,
which avoids a shuffle in joins between them and in per-order aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from marketmart.functions.numbers import money_total
from marketmart.schema import Tables
from marketmart.views import with_purchase_month


def monthly_fact_totals(star: Tables) -> DataFrame:
    """Aggregate orders and their lines by month, using the join that the layout optimizes."""
    line_totals = (
        star["f_order_item"]
        .groupBy("order_id")
        .agg(count("*").alias("lines"), F.sum("item_price").alias("item_gmv"))
    )
    orders = star["f_order"].join(line_totals, "order_id", "left")
    return (
        with_purchase_month(orders, star)
        .groupBy("purchase_month")
        .agg(
            count("*").alias("orders"),
            count("lines").alias("orders_with_lines"),
            coalesce(F.sum("lines"), lit(0)).alias("lines"),
            money_total("item_gmv").alias("item_gmv"),
        )
    )
