"""Linear regression of freight cost on weight, volume and route."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.views import customer_orders

FEATURES = ("weight_kg", "volume_l", "cross_state")


@dataclass(frozen=True)
class Tariff:
    """Linear pricing model with a base fee (intercept) and a rate (coefficient) per feature."""

    base_fee: float
    rates: dict[str, float]

    def price(self) -> Column:
        charges = (col(name).cast("double") * rate for name, rate in self.rates.items())
        return sum(charges, start=lit(self.base_fee))


def expected_freight(base: Tables) -> DataFrame:
    """Predict freight for each order line with a positive freight value and no null features."""
    order_lines = materialize(freight_features(base), "freight-features")
    return order_lines.withColumn("expected_freight", fit_tariff(order_lines).price())


def freight_features(base: Tables) -> DataFrame:
    length, height, width = (
        col(f"product_{dim}_cm").cast("double") for dim in ("length", "height", "width")
    )
    return (
        base["order_items"]
        .filter(col("freight_value") > 0)
        .join(base["products"], "product_id")
        .join(base["sellers"], "seller_id")
        .join(customer_orders(base), "order_id")
        .select(
            "order_id",
            "order_item_id",
            "freight_value",
            (col("product_weight_g") / 1000).alias("weight_kg"),
            (length * height * width / 1000).alias("volume_l"),
            (col("seller_state") != col("customer_uf")).alias("cross_state"),
        )
        .dropna(subset=FEATURES)
    )


def fit_tariff(order_lines: DataFrame) -> Tariff:
    """Fit a tariff by ordinary least squares, using one aggregation of means and covariances.

    The normal equations are solved by pseudo-inverse, which stays exact for constant or collinear
    features, where MLlib would fall back to an iterative approximation.
    """
    variables = [col(name).cast("double") for name in (*FEATURES, "freight_value")]
    row_count, means, covariances = order_lines.agg(
        count("*"),
        array(*map(avg, variables)),
        array(*(array(*(covar_pop(x, y) for y in variables)) for x in variables[:-1])),
    ).first()
    if row_count == 0:
        return Tariff(0.0, dict.fromkeys(FEATURES, 0.0))
    feature_cov, target_cov = np.hsplit(np.array(covariances), [len(FEATURES)])
    # Standardize so that small singular values indicate collinearity rather than feature scale.
    stddev = np.sqrt(np.diag(feature_cov))
    stddev[stddev == 0] = 1
    correlations = feature_cov / np.outer(stddev, stddev)
    rates = (
        np.linalg.pinv(correlations, rcond=1e-12)
        @ (target_cov.ravel() / stddev)
        / stddev
    )
    return Tariff(
        float(means[-1] - rates @ means[:-1]), dict(zip(FEATURES, rates.tolist()))
    )
