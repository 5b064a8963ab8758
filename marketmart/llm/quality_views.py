"""Two separate views of a document for co-training, each a compact feature vector.

- ``content`` describes the text itself: word frequencies, character-class bigrams and repetition
  ratios.
- ``metadata`` describes crawl-level properties: host, language, size in bytes, words and lines, and
  compression ratio.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from marketmart.llm.arrays import from_binary, to_binary
from marketmart.llm.text_statistics import REPEAT_WINDOW
from marketmart.llm.words import TokenizedTexts
from marketmart.llm.workers import map_batches, iter_text_slices
from marketmart.scratch import materialize

# Byte classes. Unlisted bytes, such as lowercase letters and non-ASCII, share a default class.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_SLOTS = 128
_HOST_SLOTS = 64
_LANGUAGE_SLOTS = 16
# Sizes and ratios are thermometer-encoded against these thresholds, so any range can be weighted.
_STEPS = {
    "bytes": np.geomspace(32, 2**17, 7),
    "bytes_per_line": np.geomspace(16, 2**12, 9),
    "bytes_per_word": np.linspace(3, 12, 19),
    "compressed_share": np.linspace(0.1, 1, 10),
}
_FEATURE_DTYPE = np.dtype("<f2")

# The number of features in each view.
VIEWS = {
    "content": _WORD_SLOTS + _NUM_BYTE_CLASSES**2 + 3,
    "metadata": _HOST_SLOTS + _LANGUAGE_SLOTS + sum(map(len, _STEPS.values())),
}


def document_views(documents: DataFrame) -> DataFrame:
    """Materialize both views for each ``doc_id``. A null source or language is its own category."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                words = TokenizedTexts.of(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "content": _pack_features(
                            _extract_content_features(texts, words)
                        ),
                        "metadata": _pack_features(
                            _metadata(batch[row_slice], texts, words.counts)
                        ),
                    }
                )

    inputs = documents.select(
        col("doc_id").cast("long"),
        "text",
        xxhash64("source").alias("host"),
        xxhash64("lang").alias("language"),
    )
    schema = "doc_id long, content binary, metadata binary"
    return materialize(map_batches(inputs, extract_features, schema), "quality-views")


def view_matrix(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Decode a :func:`document_views` column into a matrix with one row per document."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        from_binary(vectors, _FEATURE_DTYPE)[0]
        .reshape(-1, VIEWS[view])
        .astype(np.float32)
    )


def _pack_features(features: list[np.ndarray]) -> pa.Array:
    matrix = np.column_stack(features).astype(_FEATURE_DTYPE)
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _extract_content_features(
    texts: pa.Array, words: TokenizedTexts
) -> list[np.ndarray]:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES, 1):
        class_by_byte[list(byte_values)] = class_id
    data, offsets = from_binary(texts, np.uint8)
    byte_classes = class_by_byte[data]
    previous_classes = np.append(np.uint8(0), byte_classes)
    previous_classes[offsets] = class_by_byte[ord("\n")]
    n_words = np.maximum(words.counts, 1)
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return [
        _sqrt_frequencies(
            words.hashes().view(np.int64) % _WORD_SLOTS, words.counts, _WORD_SLOTS
        ),
        _sqrt_frequencies(
            previous_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes,
            np.diff(offsets),
            _NUM_BYTE_CLASSES**2,
        ),
        words.distinct().counts / n_words,
        words.per_text(is_consecutive_repeat) / n_words,
        words.per_text(words.in_repeated_window(REPEAT_WINDOW)) / n_words,
    ]


def _sqrt_frequencies(
    buckets: np.ndarray, lengths: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency in each consecutive run."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_buckets, lengths) + buckets
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_buckets).reshape(
        -1, n_buckets
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _metadata(
    batch: pa.RecordBatch, texts: pa.Array, n_words: np.ndarray
) -> list[np.ndarray]:
    codec = pa.Codec("lz4_raw")
    n_bytes = pc.binary_length(texts).to_numpy()
    compressed_sizes = np.array(
        [codec.compress(text.as_buffer()).size for text in texts]
    )
    metrics = {
        "bytes": n_bytes,
        "bytes_per_line": n_bytes / (pc.count_substring(texts, "\n").to_numpy() + 1),
        "bytes_per_word": n_bytes / np.maximum(n_words, 1),
        "compressed_share": compressed_sizes / np.maximum(n_bytes, 1),
    }
    return [
        _hashes_to_unit_vectors(batch["host"], _HOST_SLOTS),
        _hashes_to_unit_vectors(batch["language"], _LANGUAGE_SLOTS),
        *(metrics[name][:, None] > thresholds for name, thresholds in _STEPS.items()),
    ]


def _hashes_to_unit_vectors(hashes: pa.Array, n_dims: int) -> np.ndarray:
    """Encode each hash's bits as a unit vector. Distinct values are nearly orthogonal."""
    bits = hashes.to_numpy()[:, None] >> np.arange(n_dims) & 1
    return (2 * bits - 1) / np.sqrt(n_dims)
