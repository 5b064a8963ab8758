"""Weekly unit demand forecast per category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
)

from marketmart.functions.orders import has_purchase_time, purchase_day
from marketmart.schema import Tables
from marketmart.views import categorized_lines

CUTOFF = date(2024, 7, 1)

# Half-life of the exponential decay used to weight past weeks.
HALF_LIFE_WEEKS = 26
# Ridge penalty: halves a slope fitted on about 12 weeks, but barely affects one fitted on a year.
SLOPE_PENALTY = 120


def category_demand_forecast(
    base: Tables, cutoff: date = CUTOFF, weeks: int = 8
) -> DataFrame:
    """Return forecast and actual units per category for ``weeks`` weeks starting at ``cutoff``.

    The forecast extrapolates a weighted least-squares trend fitted to the category's full history.
    After the category's first sale, weeks without sales count as 0. Week 0 is the first forecast
    week.
    """
    week, units = col("week"), col("units")
    weekly_sales = (
        categorized_lines(base)
        .groupBy("order_id", "category")
        .agg(count("*").alias("units"))
        .join(base["market_orders"].filter(has_purchase_time()), "order_id")
        .groupBy(
            "category", floor(datediff(purchase_day(), lit(cutoff)) / 7).alias("week")
        )
        .agg(F.sum(units).alias("units"))
    )
    weighted_past_units = when(week < 0, units * _recency_weight(week))
    actuals = (
        F.sum(when(week == offset, units).otherwise(0)) for offset in range(weeks)
    )
    category_stats = (
        weekly_sales.groupBy("category")
        .agg(
            F.min(week).alias("first_week"),
            F.sum(weighted_past_units).alias("total"),
            F.sum(weighted_past_units * week).alias("moment"),
            array(*actuals).alias("actuals"),
        )
        .filter(col("first_week") < 0)
        .withColumns(
            {f"weeks_{power}": _weighted_week_power_sum(power) for power in range(3)}
        )
    )

    mean_week = col("weeks_1") / col("weeks_0")
    week_sum_squares = col("weeks_2") - mean_week * col("weeks_1")
    slope = (col("moment") - mean_week * col("total")) / (
        week_sum_squares + SLOPE_PENALTY
    )
    forecast = col("total") / col("weeks_0") + slope * (week - mean_week)
    return category_stats.select(
        "*", posexplode("actuals").alias("week", "actual_units")
    ).select(
        "category",
        date_add(lit(cutoff), week * 7).alias("week_start"),
        "actual_units",
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    )


def _recency_weight(week: Column) -> Column:
    return F.pow(2, week / HALF_LIFE_WEEKS)


def _weighted_week_power_sum(power: int) -> Column:
    """Return the weighted sum of ``week ** power`` over past weeks, with or without sales."""
    return aggregate(
        sequence("first_week", lit(-1)),
        lit(0.0),
        lambda acc, week: acc + _recency_weight(week) * F.pow(week, power),
    )
