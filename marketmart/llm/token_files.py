"""Read and write a corpus as one token stream, ordered by ``doc_id``, in bit-packed shards.

Tasks write their shards (see :mod:`marketmart.llm.token_shard`) directly to the target folder,
using file names unique to each task attempt. The manifest lists only shards from committed tasks,
and readers rely on the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from marketmart.filesystem import exists, qualify_path
from marketmart.llm.arrays import to_binary
from marketmart.llm.token_shard import ShardReader, ShardWriter, bits_per_id
from marketmart.llm.tokenizer import TOKEN_ID, encoder_for
from marketmart.llm.workers import map_batches, iter_text_slices
from marketmart.operators.running import running_sums
from marketmart.scratch import staged

MANIFEST = "manifest.parquet"
# Soft limit: a shard is closed after the block that brings it to at least this many tokens.
TOKENS_PER_SHARD = 2**27


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, and return the manifest.

    The manifest lists each shard's ``file``, ``start`` (global token offset), ``n_tokens`` and
    ``n_documents``. Null ``doc_id`` values sort last, and ties are broken by a hash of the text.
    The folder must be accessible to both Spark and PyArrow. Raises ``FileExistsError`` if it
    already contains a manifest.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds token files already")
    folder_uri = _folder_uri(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_path)
        partition_id = TaskContext.get().partitionId()
        bit_width = bits_per_id(max(encoder.vocabulary_size, end_id + 1))
        fs, root = FileSystem.from_uri(folder_uri)
        fs.create_dir(root)
        blocks = (
            (batch["doc_id"][row_slice], *encoder.encode(texts, end_id))
            for batch in batches
            for row_slice, texts in iter_text_slices(batch["text"])
        )
        for shard_index, block in enumerate(blocks):
            file_name = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}.tok"
            with fs.open_output_stream(f"{root}/{file_name}") as file:
                writer = ShardWriter(file, bit_width)
                writer.add_block(*block)
                while writer.n_tokens < shard_tokens and (block := next(blocks, None)):
                    writer.add_block(*block)
                writer.finish()
            counts = {"n_tokens": writer.n_tokens, "n_documents": writer.n_documents}
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "file": file_name, **counts}]
            )

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "part long, file string, n_tokens long, n_documents long"
    with staged(map_batches(sorted_df, write_shards, schema), "shards") as shards_df:
        offsets_df = running_sums(shards_df, {"end": col("n_tokens")}, "part", ["file"])
        start = (col("end") - col("n_tokens")).alias("start")
        manifest_df = offsets_df.select("file", start, "n_tokens", "n_documents")
        manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian 32-bit integers and include the end-of-document token.
    """
    folder_uri = _folder_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(f"{root}/{entry['file']}") as file:
                    yield from _iter_document_batches(ShardReader(file), entry["start"])

    # The manifest is tiny, so without an explicit partition count Spark would use a single task.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards_df = read_manifest(spark, folder).repartition(n_partitions, "start")
    return map_batches(
        shards_df, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Return the token ids at stream offsets ``[start, stop)``, reading only the bytes needed."""
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    fs, root = FileSystem.from_uri(_folder_uri(spark, folder))
    chunks = [np.empty(0, TOKEN_ID)]
    for entry in (
        read_manifest(spark, folder).filter(overlaps).orderBy("start").collect()
    ):
        with fs.open_input_file(f"{root}/{entry.file}") as file:
            chunks.append(
                ShardReader(file).tokens(start - entry.start, stop - entry.start)
            )
    return np.concatenate(chunks)


def _folder_uri(spark: SparkSession, folder: str) -> str:
    return quote(qualify_path(spark, folder), safe=":/@")


def _iter_document_batches(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise(
        np.searchsorted(shard.document_offsets, shard.block_offsets)
    ):
        offsets = shard.document_offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:stop],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(
                    shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
