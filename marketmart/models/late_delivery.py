"""Late delivery prediction from features available at purchase time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    log,
    log1p,
    month,
    when,
    zeroifnull,
)

from marketmart.functions.orders import (
    delivery_day,
    delivery_days,
    estimated_day,
    late_flag,
    purchase_day,
)
from marketmart.models.classifier import fit_predict_probability
from marketmart.operators.frames import broadcast_if_small
from marketmart.schema import Tables
from marketmart.scratch import materialize

CUTOFF = date(2024, 3, 1)

# Categorical features, target-encoded in order. Each is fitted to the residual of the earlier ones.
DELAY_FACTORS = (
    "customer_state",
    "crosses_states",
    "season",
    "seller_state",
    "seller_id",
)

# Smoothing strength: at this many deliveries, the group mean and global mean have equal weight.
PRIOR_DELIVERIES = 10


def predict_late_deliveries(base: Tables, cutoff: date = CUTOFF) -> DataFrame:
    """Return ``late_probability`` and the actual ``late_flag`` for orders on or after ``cutoff``.

    Fits a logistic regression on the promised delivery time and the delays by destination, season
    and seller among orders delivered before the cutoff. Scoring uses only an order's purchase
    time, estimated delivery date, customer and sellers.
    """
    shipments = _build_shipment_features(base, cutoff)
    for factor in DELAY_FACTORS:
        shipments = _with_delay_target_encoding(shipments, factor)

    features = [
        F.max("log_promised_days"),
        log(count("*")),
        *(F.max(f"{factor}_delay") for factor in DELAY_FACTORS),
    ]
    orders = materialize(
        shipments.groupBy("order_id", "is_history", "late_flag").agg(
            array(*(zeroifnull(value.cast("double")) for value in features)).alias(
                "features"
            )
        ),
        "late-features",
    ).withColumns({"features": array_to_vector("features"), "label": col("late_flag")})
    predictions = fit_predict_probability(
        orders.filter("is_history"),
        orders.filter(~col("is_history")),
        LogisticRegression(regParam=1e-4, maxIter=50),
        "late_probability",
    )
    return predictions.select("order_id", "late_flag", "late_probability")


def _log_days(days: Column) -> Column:
    return log1p(when(days < 0, 0).otherwise(days))


def _build_shipment_features(base: Tables, cutoff: date) -> DataFrame:
    """Build one row per order and seller, with log durations centred on the historical mean.

    ``delay`` is set only for training rows: orders purchased and delivered before the cutoff.
    """
    is_history = (
        (purchase_day() < cutoff) & (delivery_day() < cutoff) & late_flag().isNotNull()
    )
    orders = base["market_orders"].filter(is_history | (purchase_day() >= cutoff))
    history = orders.filter(is_history)
    log_actual = _log_days(delivery_days())
    log_promised = _log_days(datediff(estimated_day(), purchase_day()))
    order_sellers = (
        base["order_items"].select("order_id", "seller_id").dropna().distinct()
    )
    shipments = (
        orders.join(base["customers"], "customer_id", "left")
        .join(
            order_sellers.join(base["sellers"], "seller_id", "left"), "order_id", "left"
        )
        .select(
            "order_id",
            is_history.alias("is_history"),
            late_flag().alias("late_flag"),
            (log_promised - history.agg(avg(log_promised)).scalar()).alias(
                "log_promised_days"
            ),
            when(is_history, log_actual - history.agg(avg(log_actual)).scalar()).alias(
                "delay"
            ),
            "customer_state",
            (col("customer_state") != col("seller_state")).alias("crosses_states"),
            month(purchase_day()).alias("season"),
            "seller_state",
            "seller_id",
        )
    )
    return materialize(shipments, "shipments")


def _with_delay_target_encoding(shipments: DataFrame, factor: str) -> DataFrame:
    """Add the group's smoothed mean delay as ``<factor>_delay`` and subtract it from ``delay``.

    Uses leave-one-out encoding: each training row is excluded from its own group's mean to prevent
    target leakage.
    """
    group_stats = shipments.groupBy(factor).agg(
        F.sum("delay").alias("group_delay"), count("delay").alias("group_size")
    )
    delay = col("delay")
    loo_count = col("group_size") - delay.isNotNull().cast("int")
    encoding = zeroifnull(
        (col("group_delay") - zeroifnull(delay)) / (loo_count + PRIOR_DELIVERIES)
    )
    return (
        shipments.join(
            broadcast_if_small(materialize(group_stats, "delays")), factor, "left"
        )
        .withColumns({f"{factor}_delay": encoding, "delay": delay - encoding})
        .drop("group_delay", "group_size")
    )
