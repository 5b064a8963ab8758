"""Test bin packing against exhaustive search, and chunking against the reference tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketmart.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_instance
from marketmart.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from marketmart.llm.queries import WORD_VOCABULARY, packed_pieces
from marketmart.llm.tokenizer import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows, get_sample_folder


@cache
def fewest_bins(
    sizes: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(rooms)
    candidates = [(*rooms, capacity - sizes[0])]
    candidates += [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(c)))
        for c in candidates
        if min(c) >= 0
    )


def expand_size_counts(counts: np.ndarray) -> tuple[int, ...]:
    return tuple(np.repeat(np.arange(len(counts)), counts)[::-1].tolist())


def generate_packing_instances(count: int, max_items: int):
    rng = random.Random(6)
    for _ in range(count):
        min_size = rng.choice([1, 5, 8])
        n_items = rng.randint(1, max_items)
        sizes = [rng.randint(min_size, rng.choice([14, 30])) for _ in range(n_items)]
        yield np.bincount(sizes, minlength=31)


def compute_bin_loads(placements, capacity: int) -> list[int]:
    """Return bin loads from (bin, offset, size) tuples, asserting contiguous bins and offsets."""
    loads = defaultdict(int)
    for bin_id, offset, size in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    assert list(loads) == list(range(len(loads))) and max(loads.values()) <= capacity
    return list(loads.values())


def expand_placements(runs):
    return [
        (run.first_bin + bin_index, run.offset + slot * run.size, run.size)
        for run in runs
        for bin_index in range(run.n_bins)
        for slot in range(run.per_bin)
    ]


def test_reduction_preserves_optimal_bin_count():
    pattern_lengths = Counter()
    for counts in generate_packing_instances(400, 10):
        fixed_patterns, remaining_counts = reduce_instance(counts)
        pattern_lengths.update(len(sizes) for sizes, _ in fixed_patterns)
        total_bins = sum(n_bins for _, n_bins in fixed_patterns) + fewest_bins(
            expand_size_counts(remaining_counts), 30
        )
        assert total_bins == fewest_bins(expand_size_counts(counts), 30)
    assert set(pattern_lengths) == {1, 2, 3}


def test_reduction_can_use_fewer_bins_than_best_fit_alone():
    def count_bins(runs) -> int:
        return len(compute_bin_loads(expand_placements(runs), 30))

    assert any(
        count_bins(plan_bins(Counter(expand_size_counts(counts)), 30))
        < count_bins(best_fit_decreasing(counts))
        for counts in generate_packing_instances(300, 40)
    )


def test_bulk_best_fit_matches_per_item_best_fit():
    for counts in generate_packing_instances(200, 80):
        loads = []
        for size in expand_size_counts(counts):
            best_load = max((load for load in loads if load + size <= 30), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            compute_bin_loads(expand_placements(best_fit_decreasing(counts)), 30)
        ) == sorted(loads)


def test_plan_size_is_bounded_for_large_item_counts():
    histogram = {size: 10**12 // size for size in range(1, 4097)}
    runs = plan_bins(histogram, 4096)
    packed_counts = Counter()
    for run in runs:
        packed_counts[run.size] += run.n_bins * run.per_bin
    assert packed_counts == histogram and len(runs) < 10 * 4096


def expected_pieces(rows: list[dict], capacity: int) -> list[tuple]:
    return [
        (row["doc_id"], chunk_index, start, len(chunk), chunk.tobytes())
        for row, ids in zip(rows, reference_token_ids(WORD_VOCABULARY, rows))
        for chunk_index, start in enumerate(range(0, len(ids) + 1, capacity))
        for chunk in [np.array([*ids[start : start + capacity], 1][:capacity], "<u4")]
    ]


def test_sample_packing_is_near_optimal(spark, many_partitions):
    packed_rows = packed_pieces(spark, get_sample_folder("sf0.01")).collect()
    expected = expected_pieces(read_sample_rows("documents"), 4096)
    expected_with_checksums = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected_with_checksums)
    loads = compute_bin_loads(
        ((row.sequence_id, row.offset, row.length) for row in packed_rows), 4096
    )
    assert len(loads) <= sum(loads) // 4096 + 2


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, EDGE_CASE_ROWS), vocabulary_path(WORD_VOCABULARY), 1, 128
    )
    packed_df = pack_chunks(
        chunks_df.withColumns({"offset": lit("x"), "rank": lit("x")}), 128
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], expected_pieces(EDGE_CASE_ROWS, 128)
    )
    compute_bin_loads(
        ((row.sequence_id, row.offset, row.length) for row in packed_rows), 128
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input_produces_no_chunks(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), vocabulary_path(WORD_VOCABULARY), 1, 128
    )
    assert collect_rows(pack_chunks(chunks_df, 128)) == []


@pytest.mark.parametrize("size", [None, 0, 31])
def test_rejects_invalid_item_size(size):
    with pytest.raises(ValueError, match="from 1 to 30"):
        plan_bins({size: 1}, 30)
