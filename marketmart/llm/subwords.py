"""Represent texts as bags of hashed subwords: whole words and their character n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmart.llm.arrays import from_binary, run_ids_and_positions
from marketmart.llm.words import HASH_BASE, TokenizedTexts, mix_hashes

BUCKETS = 2**20
NGRAM_SIZES = range(3, 7)

# Stripped from both ends of a word. Internal punctuation is kept, as it may replace a letter.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"


@dataclass(frozen=True)
class SubwordBags:
    """Sparse text-to-word and word-to-subword mappings.

    Words are deduplicated per text so that repeated benign words do not dilute the others. Mapping
    through the vocabulary avoids recomputing a common word's subwords for every text.

    Attributes:
        words: The distinct lowercased words of each text.
        subword_words: The index in ``words.vocabulary`` of each subword's source word.
        subwords: The hash bucket of each subword.
    """

    words: TokenizedTexts
    subword_words: np.ndarray
    subwords: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.Array]) -> Self:
        """Build bags for the texts in all ``batches``, tokenizing one batch at a time."""
        words = _merge_word_batches([_distinct_words(texts) for texts in batches])
        return cls(words, *_extract_subwords(words.vocabulary))

    def only(self, buckets: np.ndarray) -> Self:
        """Filter the bags to ``buckets``, reindexing each bucket by its position in that array."""
        new_bucket_ids = np.full(BUCKETS, -1, np.int32)
        new_bucket_ids[buckets] = np.arange(len(buckets))
        selected_indices = np.flatnonzero((new_bucket_ids >= 0)[self.subwords])
        words = self.words
        vocabulary_mask = (
            np.bincount(
                self.subword_words[selected_indices], minlength=len(words.vocabulary)
            )
            > 0
        )
        word_mask = vocabulary_mask[words.codes]
        counts = words.per_text(word_mask)
        filtered_words = TokenizedTexts(
            words.vocabulary, words.codes[word_mask], words.owners[word_mask], counts
        )
        return type(self)(
            filtered_words,
            self.subword_words[selected_indices],
            new_bucket_ids[self.subwords[selected_indices]],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over each text's subwords."""
        words = self.words
        word_sums = np.bincount(
            self.subword_words, values[self.subwords], len(words.vocabulary)
        )
        return np.bincount(words.owners, word_sums[words.codes], len(words.counts))

    def spread(self, values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Sum the per-text ``values`` into each bucket (the transpose of :meth:`sums`)."""
        words = self.words
        word_sums = np.bincount(
            words.codes, values[words.owners], len(words.vocabulary)
        )
        return np.bincount(self.subwords, word_sums[self.subword_words], n_buckets)

    def sizes(self) -> np.ndarray:
        """Return each bag's subword count, clamped to at least 1 so an empty bag averages to 0."""
        subword_counts = np.bincount(
            self.subword_words, minlength=len(self.words.vocabulary)
        )
        return np.maximum(self.words.per_text(subword_counts[self.words.codes]), 1)


def _distinct_words(texts: pa.Array) -> TokenizedTexts:
    raw_words = TokenizedTexts.of(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_words.vocabulary), _PUNCTUATION
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[raw_words.codes]
    return TokenizedTexts(
        normalized.dictionary, codes, raw_words.owners, raw_words.counts
    ).distinct()


def _merge_word_batches(batches: list[TokenizedTexts]) -> TokenizedTexts:
    if len(batches) == 1:
        return batches[0]
    encoded = pa.chunked_array(
        batch.vocabulary for batch in batches
    ).dictionary_encode()
    chunks = iter(encoded.chunks)
    codes = [
        next(chunks).indices.to_numpy()[batch.codes]
        for batch in batches
        if len(batch.codes)
    ]
    counts = np.concatenate([batch.counts for batch in batches])
    vocabulary = encoded.chunk(0).dictionary if codes else batches[0].vocabulary
    text_ids = np.repeat(np.arange(len(counts)), counts)
    return TokenizedTexts(
        vocabulary, np.concatenate([batches[0].codes[:0], *codes]), text_ids, counts
    )


def _extract_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every whole word and n-gram of ``<word>``."""
    delimited = pc.binary_join_element_wise("<", vocabulary, ">", "")
    concatenated = from_binary(delimited, np.uint8)[0].tobytes().decode()
    code_points = np.frombuffer(
        concatenated.encode("utf-32-le") + bytes(4 * NGRAM_SIZES[-1]), "<u4"
    )
    lengths = pc.utf8_length(delimited).to_numpy()
    char_word_ids, positions = run_ids_and_positions(lengths)
    remaining_chars = (lengths[char_word_ids] - positions).astype(np.int32)
    char_word_ids = char_word_ids.astype(np.int32)
    word_ids = np.arange(len(vocabulary), dtype=np.int32)
    word_bucket_pairs = [
        (
            word_ids,
            _hash_to_bucket(
                TokenizedTexts(vocabulary, word_ids, word_ids, lengths).hashes()
            ),
        )
    ]
    rolling_hashes = np.zeros(len(char_word_ids), np.uint64)
    for size in range(1, NGRAM_SIZES.stop):
        rolling_hashes *= HASH_BASE
        rolling_hashes += code_points[size - 1 : size - 1 + len(char_word_ids)]
        if size in NGRAM_SIZES:
            word_bucket_pairs.append(
                (
                    char_word_ids[remaining_chars >= size],
                    _hash_to_bucket(rolling_hashes[remaining_chars >= size]),
                )
            )
    return tuple(map(np.concatenate, zip(*word_bucket_pairs)))


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix_hashes(hashes) & np.uint64(BUCKETS - 1)).astype(np.int32)
