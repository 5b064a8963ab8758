"""Helpers for reading file streams and starting streaming jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketmart.schema import TableSpec
from marketmart.sources.warehouse import Warehouse

# State is unbounded without a watermark, so it is kept on disk rather than on the heap.
# Values set on the session take precedence over these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming job.

    Attributes:
        every: Processing-time trigger interval, such as "1 minute"; the job runs until stopped. By
            default it processes available data and exits, and the next run resumes from there.
        state_partitions: Number of state store partitions, which Spark fixes on the first run.
            Defaults to the session's number of shuffle partitions.
        key_shards: Number of salt buckets per key in a stream-stream join, where Spark cannot
            handle skew automatically. Also fixed on the first run.
    """

    every: str | None = None
    state_partitions: int | None = None
    key_shards: int = 4


AVAILABLE_NOW = StreamOptions()


def read_file_stream(
    spark: SparkSession, spec: TableSpec, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, using the table's schema."""
    return (
        spark.readStream.schema(spec.ddl)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files modified more than a week before the newest file.
        .option("maxFileAge", "36500d")
        .parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, target: Warehouse, job: str, options: StreamOptions
) -> StreamingQuery:
    """Start or resume a job, storing its checkpoint in the warehouse alongside its output."""
    spark = target.spark
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    # A query copies the session's settings when it starts.
    with _override_spark_conf(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{target.root}/_streams/{job}"
        )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
