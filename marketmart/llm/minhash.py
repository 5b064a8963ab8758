"""MinHash signatures, LSH banding and exact Jaccard similarity for word n-gram sets."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmart.llm.arrays import lengths_to_offsets, to_struct_array
from marketmart.llm.words import HASH_BASE, TokenizedTexts, mix_hashes
from marketmart.llm.workers import iter_text_slices

SKETCH_FIELDS = "n_shingles long, bands array<long>"

# Number of n-grams per matrix product when computing intersection sizes.
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all ``rows`` match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Find the most selective banding within ``max_hashes`` with ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every lowercased word n-gram."""
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    starts, hashes = words.windows(size)
    return words.owners[starts], hashes


def sketch(texts: pa.Array, size: int, banding: Banding) -> pa.Array:
    """Compute each text's ``n_shingles`` and hashed ``bands``. Texts without words have none."""
    text_idx, hashes = shingles(texts, size)
    counts = np.bincount(text_idx, minlength=len(texts))
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (mix_hashes(seeds).astype(np.uint32) | 1).reshape(
        banding.bands, banding.rows
    )
    values = hashes.astype(np.uint32) | 1
    permuted = np.empty_like(values)
    bands = np.tile(seeds[: banding.bands, None], len(starts))
    for band, band_multipliers in zip(bands, multipliers):
        for multiplier in band_multipliers:
            band *= HASH_BASE
            band += np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
    offsets = pa.array(lengths_to_offsets((counts > 0) * banding.bands), pa.int32())
    flat_bands = bands.T.ravel().view(np.int64)
    return to_struct_array(
        n_shingles=counts, bands=pa.ListArray.from_arrays(offsets, flat_bands)
    )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingles`, but deduplicated within each text and sorted by hash."""
    batches = [
        (rows.start, *shingles(batch, size)) for rows, batch in iter_text_slices(texts)
    ]
    text_idx = np.concatenate([offset + local_idx for offset, local_idx, _ in batches])
    hashes = np.concatenate([batch_hashes for _, _, batch_hashes in batches])
    order = np.argsort(hashes, kind="stable")
    text_idx, hashes = text_idx[order], hashes[order]
    distinct = np.ones(len(hashes), bool)
    distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[distinct], hashes[distinct]


def jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Compute exact n-gram Jaccard similarities between texts at indices ``left`` and ``right``."""
    text_idx, hashes = shingle_sets(texts, size)
    is_new_ngram = np.append(True, hashes[1:] != hashes[:-1])
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    # Only n-grams that occur in multiple texts can contribute to an intersection.
    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    text_idx = text_idx[is_shared]
    columns = np.cumsum(is_new_ngram[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((len(texts), columns[batch][-1] - start + 1), np.float32)
        incidence[text_idx[batch], columns[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
