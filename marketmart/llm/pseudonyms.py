"""Replace PII with format-preserving pseudonyms.

Card and account numbers, phone and Social Security numbers, IP addresses, dates and email local
parts are replaced using a keyed permutation (see :mod:`marketmart.llm.personal_formats`). The
mapping is deterministic and one-to-one across all documents, and needs no lookup table or shuffle.
Values that fail format validation and null texts are left unchanged.

Anyone with the key can restore the original values, so the output is only as secure as the key.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from marketmart.llm.documents import pack_row, unpack_row_with_text
from marketmart.llm.feistel import KeyedPermutation
from marketmart.llm.personal_formats import find_replacements
from marketmart.llm.workers import make_text_udf

_RESULT_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in each document's text with pseudonyms."""
    return unpack_row_with_text(
        _rewrite_documents(documents, KeyedPermutation(key)), col("text")
    )


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize`. Only the zero-padding of days and months may differ."""
    return unpack_row_with_text(
        _rewrite_documents(documents, KeyedPermutation(key, inverse=True)), col("text")
    )


def pseudonym_report(documents: DataFrame, key: bytes) -> DataFrame:
    """Return each ``doc_id`` with its pseudonymized ``text``, ``n_replaced`` and ``spans``.

    Each span holds the PII type (``kind``) and the ``start`` and ``end`` code point offsets of a
    pseudonym in the output text.
    """
    return _rewrite_documents(documents, KeyedPermutation(key)).select(
        "row.doc_id", "text", size("spans").cast("long").alias("n_replaced"), "spans"
    )


def _rewrite_documents(
    documents: DataFrame, permutation: KeyedPermutation
) -> DataFrame:
    rewrite_udf = make_text_udf(
        documents.sparkSession, partial(_rewrite_batch, permutation), _RESULT_SCHEMA
    )
    # Every PII format contains a digit or "@", so prefilter to keep all other texts in the JVM.
    candidate_text = when(col("text").rlike("[0-9@]"), col("text"))
    return documents.select(
        pack_row(), rewrite_udf(candidate_text).alias("new")
    ).select("row", coalesce("new.text", "row.text").alias("text"), "new.spans")


def _rewrite_batch(permutation: KeyedPermutation, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_rewrite_text(text, permutation) for text in texts.to_pylist()], _RESULT_TYPE
    )


def _rewrite_text(text: str, permutation: KeyedPermutation) -> dict:
    """Return the rewritten text (None if nothing was replaced) and the replacement spans."""
    parts = []
    spans = []
    position = 0
    length_delta = 0
    for match, pseudonym in find_replacements(text, permutation):
        parts += [text[position : match.start()], pseudonym]
        start = match.start() + length_delta
        spans.append(
            {"kind": match.lastgroup, "start": start, "end": start + len(pseudonym)}
        )
        position = match.end()
        length_delta = length_delta + len(pseudonym) - len(match[0])
    return {
        "text": "".join([*parts, text[position:]]) if spans else None,
        "spans": spans,
    }
