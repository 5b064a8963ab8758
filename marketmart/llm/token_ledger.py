"""Incrementally maintain token totals by source, language and tokenizer version.

A *delta* adds signed ``documents`` and ``tokens`` counts to one group. Totals are additive, so a
batch processes only its own rows plus one row per group, without rereading earlier batches.
Deltas may arrive out of order; a total can be temporarily negative if a delete precedes its insert.
"""

import uuid
from pathlib import PurePath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from marketmart.filesystem import get_filesystem_and_path, write_note
from marketmart.llm.tokenizer import token_count
from marketmart.operators.frames import create_literal_df

GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, version: str | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its grouping columns and ``n_tokens``.

    ``version`` defaults to the tokenizer file name without its extension.
    """
    return documents.select(
        "doc_id",
        "source",
        "lang",
        lit(version or PurePath(tokenizer_path).stem).alias("tokenizer"),
        token_count(documents.sparkSession, "text", tokenizer_path).alias("n_tokens"),
    )


def insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas that add these counts. Rows are not deduplicated, and a null count is 0."""
    return _signed_deltas(counts_df, 1)


def delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas that reverse :func:`insert_deltas` for these counts."""
    return _signed_deltas(counts_df, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace ``before`` with ``after``, even if a document changes group."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def _signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    return counts_df.select(
        *(col(name).cast("string") for name in GROUP),
        lit(sign).cast("long").alias("documents"),
        (sign * zeroifnull("n_tokens").cast("long")).alias("tokens"),
    )


class _Commit(NamedTuple):
    """The fields of a commit marker's file name. The batch id is hex-encoded."""

    number: str
    batch: str
    snapshot: str


class TokenLedger:
    """File-backed token totals, supporting a single writer and concurrent readers.

    Each batch writes a new snapshot, then commits by creating an empty marker file whose name
    links the batch id to the snapshot. A failure before the commit leaves the ledger unchanged,
    and replaying a committed batch is a no-op. ``commit`` can be passed to ``foreachBatch``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def commit(self, deltas_df: DataFrame, batch_id: str | int) -> bool:
        """Apply the deltas and return True, or return False if the batch is already committed."""
        if self._find(batch_id):
            return False
        latest_commit = self._find()
        commit_number = int(latest_commit.number) + 1 if latest_commit else 0
        commit = _Commit(
            f"{commit_number:012d}", _encode_batch_id(batch_id), uuid.uuid4().hex
        )
        totals_df = (
            self._read(latest_commit)
            .unionByName(deltas_df.select(*GROUP, "documents", "tokens"))
            .groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter((col("documents") != 0) | (col("tokens") != 0))
        )
        totals_df.write.parquet(f"{self._folder}/totals/{commit.snapshot}")
        write_note(self._spark, f"{self._folder}/commits/{'-'.join(commit)}", "")
        return True

    def totals(self, after_batch: str | int | None = None) -> DataFrame:
        """Return ``documents`` and ``tokens`` per group as of ``after_batch`` (default: latest).

        Null is a valid source or language. Groups whose totals are both zero are omitted.
        """
        commit = self._find(after_batch)
        if commit is None and after_batch is not None:
            raise KeyError(f"No batch {after_batch!r} was committed")
        return self._read(commit)

    def _find(self, batch_id: str | int | None = None) -> _Commit | None:
        """Return the commit for ``batch_id``, or the latest commit if no id is given."""
        batch_glob = "*" if batch_id is None else _encode_batch_id(batch_id)
        fs, pattern = get_filesystem_and_path(
            self._spark, f"{self._folder}/commits/*-{batch_glob}-*"
        )
        sorted_statuses = fs.globStatus(pattern)
        if not sorted_statuses:
            return None
        return _Commit(
            *sorted_statuses[len(sorted_statuses) - 1].getPath().getName().split("-")
        )

    def _read(self, commit: _Commit | None) -> DataFrame:
        if commit is None:
            return create_literal_df(self._spark, [], TOTALS_SCHEMA)
        snapshot_path = f"{self._folder}/totals/{commit.snapshot}"
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(snapshot_path)


def _encode_batch_id(batch_id: str | int) -> str:
    return str(batch_id).encode().hex()
