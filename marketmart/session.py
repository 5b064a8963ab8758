"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"

# Applied unless overridden by the cluster configuration or spark-submit.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    _CODEC_CONF_KEY: "zstd",
}


def create_session(app_name: str = "marketmart") -> SparkSession:
    """Get or create the session. The master and resource settings come from ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec for any session, falling back to the library default.

    Spark's default, Snappy, barely compresses IDs, which make up most of the data.
    """
    return spark.conf.get(_CODEC_CONF_KEY, SQL_DEFAULTS[_CODEC_CONF_KEY])
