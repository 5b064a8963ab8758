"""Pack documents into few training sequences, splitting only those longer than a sequence.

The whole corpus is a single bin packing problem. It is solved on the histogram of chunk lengths,
which has at most ``capacity`` rows (see :mod:`marketmart.llm.bin_plan`). Each chunk is then assigned
a position based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketmart.llm.arrays import lengths_to_offsets, run_ids_and_positions, to_binary
from marketmart.llm.bin_plan import PlacementRun, plan_bins
from marketmart.llm.documents import pack_row
from marketmart.llm.tokenizer import encoder_for
from marketmart.llm.workers import map_batches, iter_text_slices
from marketmart.operators.running import running_sums
from marketmart.scratch import materialize

# Chunks of the same length are ranked in this many hash slices to avoid skew on common lengths.
RANK_SLICES = 1024


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it every ``capacity`` tokens.

    Returns one row per ``doc_id`` and ``piece`` (the zero-based chunk index), with the chunk's token
    offset in the document as ``start``, its ``length``, and its token ``ids`` as little-endian
    32-bit integers. An empty or null text yields one chunk containing only the EOS token.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                token_ids, offsets = encoder_for(tokenizer_path).encode(texts, eos_id)
                n_tokens = np.diff(offsets)
                text_idx, chunk_idx = run_ids_and_positions(-(-n_tokens // capacity))
                lengths = np.minimum(
                    n_tokens[text_idx] - chunk_idx * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(text_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * capacity,
                        "length": lengths,
                        "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Each ``length`` must be between 1 and ``capacity``; other values are rejected. Duplicate rows
    are placed separately, and existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    sort_key = xxhash64("*").alias("order")
    materialized = materialize(chunks.select(pack_row(), "length", sort_key), "pieces")
    histogram = dict(materialized.groupBy("length").count().collect())
    runs = _with_start_ranks(chunks.sparkSession, plan_bins(histogram, capacity))
    salted = materialized.withColumn("slice", pmod("order", lit(RANK_SLICES)))
    ranked = running_sums(salted, {"rank": lit(1)}, "slice", ["order"], ["length"])

    index = col("rank") - col("first_rank")
    per_bin = col("per_bin")
    in_run = (
        (col("length") == col("size"))
        & (index >= 0)
        & (index < col("n_bins") * per_bin)
    )
    output_row = (
        col("row")
        .withField(
            "sequence_id", col("first_bin") + call_function("div", index, per_bin)
        )
        .withField("offset", col("offset") + index % per_bin * col("size"))
    )
    # Broadcast the plan: it has only a few runs per length, regardless of the number of chunks.
    return (
        ranked.join(broadcast(runs), in_run)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id`` with ``doc_ids``, ``offsets`` and ``ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _with_start_ranks(spark: SparkSession, runs: list[PlacementRun]) -> DataFrame:
    """Return the runs, each with the rank of its first chunk among chunks of the same length."""
    assigned_counts, rows = Counter(), []
    for run in runs:
        rows.append(run._asdict() | {"first_rank": assigned_counts[run.size] + 1})
        assigned_counts[run.size] += run.n_bins * run.per_bin
    schema = pa.schema(dict.fromkeys([*PlacementRun._fields, "first_rank"], pa.int64()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
