"""Zip prefix locations and the effect of shipping distance on freight and delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, when

from marketmart.functions.geo import great_circle_km
from marketmart.functions.numbers import mean, true_rate
from marketmart.functions.orders import late_flag
from marketmart.operators.kmeans import centre_position, nearest_centre, weighted_kmeans
from marketmart.operators.quantiles import medians
from marketmart.operators.ranking import first_per_group
from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.views import customer_orders

_ZIP_PREFIX_COLUMN = "zip_code_prefix"
_COORDINATE_COLUMNS = ["lat", "lng"]


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the count of distinct ``points`` and their median ``lat`` and ``lng`` per zip prefix.

    The median is robust to outliers, such as flipped signs, that would distort the mean.
    """
    points = (
        _filter_valid_coordinates(geolocation)
        .select(_ZIP_PREFIX_COLUMN, *_COORDINATE_COLUMNS)
        .distinct()
    )
    coordinates = points.unpivot(
        _ZIP_PREFIX_COLUMN, _COORDINATE_COLUMNS, "axis", "degrees"
    )
    return (
        medians(coordinates, [_ZIP_PREFIX_COLUMN, "axis"], "degrees")
        .groupBy(_ZIP_PREFIX_COLUMN)
        .agg(
            F.max("size").alias("points"),
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(axis)
                for axis in _COORDINATE_COLUMNS
            ),
        )
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Enrich :func:`zip_locations` with each prefix's row count and most common city and state."""
    city_counts = (
        _filter_valid_coordinates(geolocation)
        .groupBy(_ZIP_PREFIX_COLUMN, "city", "state")
        .count()
    )
    city_counts = materialize(city_counts, "places")

    def get_most_frequent(column: str) -> DataFrame:
        value_counts = (
            city_counts.dropna(subset=column)
            .groupBy(_ZIP_PREFIX_COLUMN, column)
            .agg(F.sum("count").alias("n"))
        )
        return first_per_group(
            value_counts, [_ZIP_PREFIX_COLUMN], [desc("n"), column]
        ).drop("n")

    return (
        city_counts.groupBy(_ZIP_PREFIX_COLUMN)
        .agg(F.sum("count").alias("source_rows"))
        .join(zip_locations(geolocation), _ZIP_PREFIX_COLUMN)
        .join(get_most_frequent("city"), _ZIP_PREFIX_COLUMN, "left")
        .join(get_most_frequent("state"), _ZIP_PREFIX_COLUMN, "left")
    )


def freight_by_distance(base: Tables, band_km: int = 250) -> DataFrame:
    """Compute line count, mean freight and late rate per seller-to-customer distance band.

    Lines whose seller or customer has no coordinates are grouped in the null band.
    """
    locations = materialize(
        zip_locations(base["geolocation"]).select(
            _ZIP_PREFIX_COLUMN, *_COORDINATE_COLUMNS
        ),
        "locations",
    )

    def add_coordinates(df: DataFrame, role: str) -> DataFrame:
        role_locations = locations.toDF(
            *(f"{role}_{column}" for column in locations.columns)
        )
        return df.join(role_locations, f"{role}_{_ZIP_PREFIX_COLUMN}", "left")

    distance = great_circle_km(
        col("seller_lat"), col("seller_lng"), col("customer_lat"), col("customer_lng")
    )
    return (
        base["order_items"]
        .join(add_coordinates(customer_orders(base), "customer"), "order_id")
        .join(add_coordinates(base["sellers"], "seller"), "seller_id")
        .groupBy((floor(distance / band_km) * band_km).cast("int").alias("band_km"))
        .agg(
            count("*").alias("lines"),
            mean("freight_value", 2).alias("avg_freight"),
            true_rate(late_flag()).alias("late_rate"),
        )
    )


def cluster_delivery_hubs(
    base: Tables, num_hubs: int = 8, iterations: int = 10
) -> DataFrame:
    """Return each geolocated customer zip prefix with its order count and nearest proposed hub.

    Hubs are fitted by k-means weighted by order count, initialized at the prefixes with the most
    orders.
    """
    order_counts = (
        base["market_orders"]
        .groupBy("customer_id")
        .count()
        .join(base["customers"], "customer_id")
        .groupBy(col("customer_zip_code_prefix").alias(_ZIP_PREFIX_COLUMN))
        .agg(F.sum("count").alias("orders"))
    )
    zip_demand = materialize(
        order_counts.join(zip_locations(base["geolocation"]), _ZIP_PREFIX_COLUMN),
        "demand",
    )
    initial_centres = (
        zip_demand.orderBy(desc("orders"), _ZIP_PREFIX_COLUMN)
        .select(*_COORDINATE_COLUMNS)
        .take(num_hubs)
    )
    centres = weighted_kmeans(
        zip_demand,
        _COORDINATE_COLUMNS,
        "orders",
        list(map(tuple, initial_centres)),
        iterations,
    )
    cluster_index = col("site")
    return zip_demand.withColumn(
        "site", nearest_centre(_COORDINATE_COLUMNS, centres)
    ).select(
        _ZIP_PREFIX_COLUMN,
        "orders",
        (cluster_index + 1).alias("hub"),
        centre_position(centres, cluster_index, 0).alias("hub_lat"),
        centre_position(centres, cluster_index, 1).alias("hub_lng"),
    )


def _filter_valid_coordinates(geolocation: DataFrame) -> DataFrame:
    """Keep rows with a zip prefix and valid coordinates; strip ``geolocation_`` from columns."""
    renamed = geolocation.toDF(
        *(name.removeprefix("geolocation_") for name in geolocation.columns)
    )
    is_in_range = col("lat").between(-90, 90) & col("lng").between(-180, 180)
    return renamed.filter(col(_ZIP_PREFIX_COLUMN).isNotNull() & is_in_range)
