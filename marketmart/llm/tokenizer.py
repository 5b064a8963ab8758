"""Batch encoding with a ``tokenizers`` vocabulary file, several times faster than per-text calls.

Texts are split at boundaries that no token can span, mostly between words. Only distinct fragments
missing from the worker's cache are tokenized, and the ids match those of the unsplit text. Special
tokens are never added, and special-token strings in the input are treated as ordinary text.
"""

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from marketmart.llm.arrays import from_binary, to_binary
from marketmart.llm.workers import make_text_udf

# Token ids are passed between operators as binary values with this dtype.
TOKEN_ID = np.dtype("<u4")
# Per-worker cache limits: the number of fragments, and the size of each fragment in bytes.
MAX_REMEMBERED, MAX_REMEMBERED_BYTES = 600_000, 32

# Covers every kind of split boundary, in the contexts where tokenizers handle it differently.
_PROBE = "It's  one\ttest,two: 3rd.\nNew(line)\n\n  is_a b2b élan x-ray [é]. \n ΟΔΟΣ ends\n! ?"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder`` (default: ``TOKENIZER_DIR``).

    The file must be available at the same path on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes batches of texts, falling back to whole texts if splitting changes the token ids."""

    def __init__(self, path: str):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._cuts_texts = True
        probe_ids, _ = self.encode(pa.array([_PROBE]))
        self._cuts_texts = [probe_ids.tobytes()] == self._tokenize([_PROBE])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = from_binary(texts, np.uint8)
        split_mask = (
            _safe_split_mask(data)
            if self._cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        fragments = to_binary(data, split_offsets).dictionary_encode()
        encodings = self._look_up(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, fragment_offsets = from_binary(encodings.take(fragments.indices), TOKEN_ID)
        offsets = fragment_offsets[np.searchsorted(split_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, fragments: list[bytes]) -> pa.Array:
        ids = list(map(self._remembered.get, fragments))
        misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            misses, self._tokenize([fragments[i].decode() for i in misses])
        ):
            ids[index] = encoded
            if len(fragments[index]) <= MAX_REMEMBERED_BYTES:
                self._remembered[fragments[index]] = encoded
        if len(self._remembered) > MAX_REMEMBERED:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._remembered) > MAX_REMEMBERED * 3 // 4:
                self._remembered.popitem()
        return pa.array(ids, pa.large_binary())

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the process-wide encoder, whose fragment cache is reused across tasks."""
    return Encoder(path)


def token_count(spark: SparkSession, text: Column | str, path: str) -> Column:
    """Return a column with the token count of each text, or 0 for null text."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder_for(path).encode(texts)[1]))

    return make_text_udf(spark, count_tokens, "long")(text)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split offsets in UTF-8 text: one per byte, plus one for the end."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(ord("!")) < 94
    # These are the lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    starts_visible_char = is_visible | (data - np.uint8(0xC3) < 29)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    split_mask[:-2] |= (data[:-1] == ord(" ")) & starts_visible_char[1:]
    split_mask[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return split_mask
