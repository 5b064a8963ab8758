"""Streaming ingestion of uploaded CSV records and reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from marketmart.concurrency import map_concurrently
from marketmart.filesystem import size_in_bytes
from marketmart.incremental.upsert import upsert
from marketmart.operators.frames import union_all
from marketmart.schema import TableSpec
from marketmart.schema.base import EXPORT_FILES, ORDER_REVIEWS
from marketmart.scratch import staged
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from marketmart.streaming.sinks import BatchTable
from marketmart.uploads.records import (
    QUARANTINE,
    filter_malformed,
    filter_by_file,
    parse_records,
    build_upload_table_spec,
    filter_well_formed,
)
from marketmart.views import latest_reviews, latest_review_ordering

STAGING_TABLES = {
    file.name: build_upload_table_spec("staging", file) for file in EXPORT_FILES
}
STAGING_QUARANTINE = replace(QUARANTINE, name="staging_quarantine")

# Change log of reviews awaiting compaction. A replayed batch may leave duplicates here.
REVIEW_CHANGES = TableSpec("order_review_changes", ORDER_REVIEWS.columns)
COMPACTION_THRESHOLD_RATIO = 0.1


def start_csv_ingest(
    records: DataFrame, target: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append well-formed records to their typed staging tables and quarantine malformed ones."""
    quarantine = BatchTable(target, STAGING_QUARANTINE)
    staging = {name: BatchTable(target, spec) for name, spec in STAGING_TABLES.items()}
    map_concurrently(target.spark, BatchTable.open, [quarantine, *staging.values()])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "parsed", "file_name") as parsed_df:
            writes = [(quarantine, filter_malformed(parsed_df))]
            writes += [
                (staging[f.name], filter_by_file(filter_well_formed(parsed_df), f))
                for f in EXPORT_FILES
            ]
            map_concurrently(
                target.spark, lambda job: job[0].write(batch_id, job[1]), writes
            )

    # Keep the raw text only for quarantined records.
    malformed_text = when(col("reason").isNotNull(), col("record_text"))
    parsed_records = parse_records(records).withColumn("record_text", malformed_text)
    return start(
        parsed_records.writeStream.foreachBatch(process_batch),
        target,
        "csv_ingest",
        options,
    )


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Return staged and quarantined counts and the first bad record number per upload and file."""
    staged_dfs = (
        warehouse.read(spec).select("upload_id", lit(name).alias("file_name"))
        for name, spec in STAGING_TABLES.items()
    )
    quarantined_df = warehouse.read(STAGING_QUARANTINE).select(
        "upload_id", "file_name", col("record_no").alias("bad_record")
    )
    return (
        union_all([quarantined_df, *staged_dfs])
        .groupBy("upload_id", "file_name")
        .agg(
            count_if(col("bad_record").isNull()).alias("staged_rows"),
            count("bad_record").alias("quarantined_rows"),
            F.min("bad_record").alias("first_bad_record"),
        )
    )


def start_reviews_upsert(
    reviews: DataFrame, target: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert reviews so that :func:`read_current_reviews` returns the latest row per review ID.

    Merging a few rows can rewrite many monthly partitions, so each batch appends to a change log,
    which is compacted once it reaches ``COMPACTION_THRESHOLD_RATIO`` of the table size. This keeps
    write amplification constant as history grows, while a small table is compacted on every batch.
    """
    for spec in (ORDER_REVIEWS, REVIEW_CHANGES):
        target.create_if_absent(spec)

    def get_size(spec: TableSpec) -> int:
        return size_in_bytes(target.spark, target.path(spec.name))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        target.finish_merge(ORDER_REVIEWS)
        target.append(REVIEW_CHANGES, latest_reviews(batch_df))
        if get_size(REVIEW_CHANGES) >= COMPACTION_THRESHOLD_RATIO * get_size(
            ORDER_REVIEWS
        ):
            compact_review_changes(target)

    return start(
        reviews.writeStream.foreachBatch(process_batch),
        target,
        "reviews_upsert",
        options,
    )


def compact_review_changes(warehouse: Warehouse) -> None:
    """Merge the change log into the review table. Retrying never loses or duplicates rows."""
    upsert(
        warehouse,
        ORDER_REVIEWS,
        warehouse.read(REVIEW_CHANGES),
        latest_review_ordering(),
    )
    warehouse.clear(REVIEW_CHANGES)


def read_current_reviews(warehouse: Warehouse) -> DataFrame:
    """Read the review table with pending changes applied (merge-on-read)."""
    existing = warehouse.read(ORDER_REVIEWS)
    changes = warehouse.read(REVIEW_CHANGES)
    candidates = existing.join(changes, "review_id", "semi").unionByName(changes)
    return existing.join(changes, "review_id", "anti").unionByName(
        latest_reviews(candidates)
    )
