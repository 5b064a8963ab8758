"""Vectorised word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketmart.llm.arrays import run_ids_and_positions

# An odd multiplier for polynomial hashes: 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that every output bit depends on every input bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_BASE
    return hashes ^ (hashes >> np.uint64(32))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, flattened in text order.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of each word.
        owners: The index of the text containing each word.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        text_ids = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[non_empty]
        encoded = words.filter(non_empty).dictionary_encode()
        counts = np.bincount(text_ids, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_ids, counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)

    def distinct(self) -> Self:
        """Deduplicate the words within each text. Word order is not preserved."""
        vocabulary_size = max(len(self.vocabulary), 1)
        pair_keys = np.sort(self.owners * vocabulary_size + self.codes)
        text_ids, codes = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocabulary_size
        )
        counts = np.bincount(text_ids, minlength=len(self.counts))
        return type(self)(self.vocabulary, codes, text_ids, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``size`` words within each text.

        A non-empty text with fewer than ``size`` words produces a single n-gram.
        """
        padded_indices = np.arange(len(self.codes)) + self.owners * (size - 1)
        length = len(self.codes) + len(self.counts) * (size - 1)
        padded_hashes = np.zeros(length + size, np.uint64)
        padded_hashes[padded_indices] = self.hashes()
        ngram_hashes = np.zeros(length, np.uint64)
        for shift in range(size):
            ngram_hashes *= HASH_BASE
            ngram_hashes += padded_hashes[shift : shift + length]
        _, positions = run_ids_and_positions(self.counts)
        starts = np.flatnonzero(
            positions <= np.maximum(self.counts - size, 0)[self.owners]
        )
        return starts, mix_hashes(ngram_hashes[padded_indices[starts]])

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        starts, hashes = self.windows(size)
        hashes += self.owners[starts].astype(np.uint64)
        _, inverse, occurrences = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        repeated_starts = starts[occurrences[inverse] > 1]
        is_covered = np.zeros(len(self.codes), bool)
        for shift in range(size):
            is_covered[repeated_starts + shift] = True
        return is_covered
