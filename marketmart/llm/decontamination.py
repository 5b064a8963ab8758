"""Detect benchmark contamination in training documents using spaced seeds in pure Spark SQL.

A *seed* hashes the words at the 1 positions of a mask and skips those at the 0 positions, so it
tolerates substitutions that would break every contiguous n-gram. Seeds are generated at every word
on both sides and used as the join key, then each match is verified by comparing its context words.

The search scans the corpus once. Corpus seeds are prefiltered with a Bloom filter of the benchmark
seeds, whose size is fixed regardless of benchmark size, so only likely matches are shuffled.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from marketmart.llm.bloom import CELLS, BloomFilter
from marketmart.llm.documents import row_key, pack_row
from marketmart.scratch import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"

# Sentinels that pad both ends of a text. Each side uses its own so that padding never matches.
_CORPUS_PADDING, _BENCHMARK_PADDING = 0, 1


@dataclass(frozen=True)
class OverlapRule:
    """Overlap detection settings. Words are runs of letters and digits, compared in lowercase.

    Attributes:
        window: Number of consecutive document words aligned with a benchmark item.
        min_matches: Minimum matching words per window. Shorter items need the same proportion.
        min_item_words: Items shorter than this are ignored; by default, single-word items.
        masks: Spaced seed masks. The defaults tolerate any three substitutions in sixteen words.
        filter_cells: Maximum number of 64-bit rows in the broadcast Bloom filter. Fewer than one
            per five benchmark words slows down the join but does not change the result.
        min_inexact_words: Items shorter than this require an exact match.
        short_masks: Lower-weight masks for items where ``masks`` could miss an overlap.
    """

    window: int = 16
    min_matches: int = 13
    min_item_words: int = 2
    masks: tuple[str, ...] = ("1110111", "110100000111")
    filter_cells: int = CELLS
    min_inexact_words: int = 8
    short_masks: tuple[str, ...] = ("110111", "11001011")

    @property
    def reach(self) -> int:
        """Maximum offset of a seed, in words, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def needed(self, length: int) -> int:
        """Return the required match count for an item that spans ``length`` words of a window."""
        if length < min(self.min_inexact_words, self.window):
            return length
        return math.ceil(self.min_matches * length / self.window)

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return masks guaranteed to detect every overlap with an item of ``length`` words."""
        max_mismatches = length - self.needed(length)
        for masks in (self.masks, self.short_masks):
            if _masks_cover_substitutions(masks, length, max_mismatches):
                return masks
        # Mismatches split the matching words into runs, and the longest is at least the mean length.
        return ("1" * math.ceil(self.needed(length) / (max_mismatches + 1)),)


def _masks_cover_substitutions(
    masks: tuple[str, ...], length: int, n_substitutions: int
) -> bool:
    """Check that for any ``n_substitutions`` in ``length`` words, some mask avoids them all."""
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in masks
        for start in range(length - len(mask) + 1)
    ]
    return all(
        any(placement.isdisjoint(substituted) for placement in placements)
        for substituted in combinations(range(length), n_substitutions)
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag each ``doc_id`` as ``contaminated`` if it overlaps a benchmark row (item_id, text).

    ``item_ids`` lists the non-null ids of the overlapping items. ``matched_words`` is the match
    count of the best window, or 0 for a clean document. Null texts never match.
    """
    return (
        documents.select(row_key("text"))
        .join(_find_overlaps(documents, benchmark, rule), "key", "left")
        .select(
            "key.doc_id",
            isnotnull("matched_words").alias("contaminated"),
            zeroifnull("matched_words").alias("matched_words"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, shuffling only Bloom filter hits."""
    rows = documents.select(row_key("text"), pack_row())
    overlaps = _find_overlaps(documents, benchmark, rule)
    bloom_filter = BloomFilter(overlaps, "key", rule.filter_cells)
    false_positives = bloom_filter.possible_members(rows).join(
        overlaps, "key", "left_anti"
    )
    return bloom_filter.others(rows).unionByName(false_positives).select("row.*")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    # Each mask adds one seed per corpus word, so use only the masks that the items require.
    lengths = benchmark.select(least(size(_words()), lit(rule.window)).alias("length"))
    lengths = lengths.filter(col("length") >= rule.min_item_words).distinct().collect()
    masks = {length: rule.masks_for(length) for (length,) in lengths}
    rule = replace(
        rule, masks=tuple(sorted(set().union(*masks.values()))) or rule.masks
    )
    benchmark_seeds = _build_benchmark_seeds(benchmark, masks, rule)
    corpus_seeds = _build_seeds(
        documents.select(row_key("text"), "text"), _CORPUS_PADDING, rule
    )
    overlaps = (
        BloomFilter(benchmark_seeds, "seed", rule.filter_cells)
        .possible_members(corpus_seeds)
        .join(benchmark_seeds, "seed")
        .withColumn(
            "matched", _max_window_matches(col("context"), col("item_context"), rule)
        )
        .filter(col("matched") >= col("needed"))
        .groupBy("key")
        .agg(
            F.max("matched").alias("matched_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return materialize(overlaps, "overlaps")


def _build_benchmark_seeds(
    benchmark: DataFrame, masks: dict[int, tuple[str, ...]], rule: OverlapRule
) -> DataFrame:
    """Build each item's seeds from the ``masks`` for its length, with the ``needed`` match count."""
    lengths = range(rule.window + 1)
    length = least("n_words", lit(rule.window))
    enabled = array(
        *(lit([mask in masks.get(n, ()) for mask in rule.masks]) for n in lengths)
    )
    seeds = _build_seeds(benchmark.select("item_id", "text"), _BENCHMARK_PADDING, rule)
    return seeds.filter(get(get(enabled, length), "mask")).select(
        "item_id",
        "seed",
        col("context").alias("item_context"),
        get(lit([rule.needed(n) for n in lengths]), length).alias("needed"),
    )


def _build_seeds(texts: DataFrame, padding: int, rule: OverlapRule) -> DataFrame:
    """Return one row per word and mask, with its ``seed`` and nearby word hashes as ``context``."""
    word_hashes = transform(_words(), _word_hash)
    left_pad, right_pad = (
        array_repeat(lit(padding).cast("long"), count)
        for count in (rule.reach, rule.window)
    )
    words, position = col("words"), col("place")
    n_words = size(words) - rule.reach - rule.window
    seeds = [
        xxhash64(
            lit(mask_idx),
            *(
                get(words, position + rule.reach + i)
                for i, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask_idx, mask in enumerate(rule.masks)
    ]
    return (
        texts.filter(isnotnull("text"))
        .withColumn("words", concat(left_pad, word_hashes, right_pad))
        .withColumn("place", explode(sequence(lit(0), n_words)))
        .select("*", posexplode(array(*seeds)).alias("mask", "seed"))
        .withColumn("context", F.slice(words, position + 1, rule.reach + rule.window))
        .withColumn("n_words", n_words)
        .drop("text", "words", "place")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD), 0)


def _word_hash(word: Column) -> Column:
    return xxhash64(word)


def _max_window_matches(
    context: Column, item_context: Column, rule: OverlapRule
) -> Column:
    """Return the highest match count of any window starting up to ``reach`` words before the seed."""

    def max_window_sum(matches: Column) -> Column:
        def window_sum(start: Column) -> Column:
            return reduce(
                add, (get(matches, start + offset) for offset in range(rule.window))
            )

        return array_max(transform(sequence(lit(0), lit(rule.reach)), window_sum))

    # Avoid capturing columns in lambdas: Spark can lose the reference and then push a filter on
    # the result down to the side of the join that lacks the column.
    matches = zip_with(
        context, item_context, lambda left, right: (left == right).cast("int")
    )
    return get(transform(array(matches), max_window_sum), 0)
