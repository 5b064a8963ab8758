"""Per-document text statistics for detecting short or repetitive text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from marketmart.llm.arrays import to_struct_array
from marketmart.llm.words import TokenizedTexts
from marketmart.llm.workers import make_text_udf

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

_RESULT_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct column of counts, all 0 for null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: characters matching ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.
    """
    return make_text_udf(spark, _compute_text_counts, _RESULT_SCHEMA)(text)


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        n_symbols=pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        n_dup_lines=np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary())), np.int64
        ),
        n_repeat_words=words.per_text(words.in_repeated_window(REPEAT_WINDOW)),
    )


def _count_duplicate_lines(text: pa.BinaryScalar) -> int:
    lines = [line for line in text.as_py().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
