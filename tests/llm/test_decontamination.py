"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from marketmart.llm import decontamination
from marketmart.llm.decontamination import (
    OverlapRule,
    decontaminate,
    find_contamination,
)
from marketmart.llm.queries import benchmark_overlaps
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    replace_words,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    get_sample_folder,
)

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size))
    for n, size in enumerate([40, 25, 16, 13, 9, 8, 7])
]
# Minimum number of matching words by item length. Longer items require 13.
REQUIRED_MATCHES = {
    2: 2,
    3: 3,
    4: 4,
    5: 5,
    6: 6,
    7: 7,
    8: 7,
    9: 8,
    10: 9,
    11: 9,
    12: 10,
    13: 11,
    14: 12,
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def max_window_matches(text: str, item: str) -> int:
    match_matrix = np.equal.outer(
        *(re.findall(r"\w+", content.lower()) for content in (text, item))
    )
    diagonals = (
        match_matrix.diagonal(offset)
        for offset in range(1 - match_matrix.shape[0], match_matrix.shape[1])
    )
    return max(
        (
            np.convolve(diagonal, [1] * 16).max()
            for diagonal in diagonals
            if diagonal.any()
        ),
        default=0,
    )


def test_seed_masks_tolerate_any_three_substitutions():
    rule = OverlapRule()
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for start in range(rule.window - len(mask) + 1)
    ]
    for changed_positions in combinations(
        range(rule.window), rule.window - rule.min_matches
    ):
        assert any(placement.isdisjoint(changed_positions) for placement in placements)


@pytest.mark.parametrize("filter_cells", [1, 2**20])
def test_overlaps_match_brute_force(spark, filter_cells):
    rng, texts = random.Random(8), []
    for n in range(250):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 1, 4]) :]
        substitutions = {
            i: "other" for i in range(len(words)) if rng.random() < n % 4 / 10
        }
        passage = rng.choice([str, str.upper])(
            replace_words(" ".join(words), substitutions)
        )
        parts = [
            generate_text(n, rng.choice([0, 2, 20])),
            passage,
            generate_text(-n, rng.choice([0, 20])),
        ]
        texts.append(" ".join(parts).replace(" ", rng.choice([" ", ",\n"])))
    expected = []
    min_matches = {
        n: REQUIRED_MATCHES.get(len(item.split()), 13) for n, item in BENCHMARK_ITEMS
    }
    for doc_id, text in enumerate(texts):
        scores = {n: max_window_matches(text, item) for n, item in BENCHMARK_ITEMS}
        overlaps = {n: score for n, score in scores.items() if score >= min_matches[n]}
        expected.append(
            (
                doc_id,
                bool(overlaps),
                max(overlaps.values(), default=0),
                sorted(overlaps),
            )
        )
    rule = OverlapRule(filter_cells=filter_cells)
    result_df = find_contamination(
        documents(spark, make_documents(texts)), benchmark(spark), rule
    )
    assert 50 < sum(row[1] for row in expected) < 200
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("filter_cells", [1, 2**20])
def test_removes_only_contaminated_rows(spark, filter_cells):
    contaminated_rows = [
        make_document(None, BENCHMARK_ITEMS[0][1]),
        make_document(6, f"{generate_text(0, 100_000)} {BENCHMARK_ITEMS[1][1]}"),
    ]
    edge_case_items = [
        *BENCHMARK_ITEMS[1:],
        *BENCHMARK_ITEMS[1:],
        (None, BENCHMARK_ITEMS[0][1]),
        (8, None),
        (9, ""),
        (10, "one"),
    ]
    input_df = documents(
        spark,
        EDGE_CASE_ROWS
        + contaminated_rows
        + make_documents([BENCHMARK_ITEMS[2][1]] * 99),
    )
    decontaminated_df = decontaminate(
        input_df,
        benchmark(spark, edge_case_items),
        OverlapRule(filter_cells=filter_cells),
    )
    assert_same_rows(
        collect_rows(decontaminated_df), collect_rows(documents(spark, EDGE_CASE_ROWS))
    )


def test_detects_short_items_with_substitutions_at_any_position(spark):
    items = [(n, generate_text(f"short {n}", n)) for n in range(2, 16)]
    texts = []
    expected = []
    for size, item in items:
        max_substitutions = size - REQUIRED_MATCHES.get(size, 13)
        for count in range(max_substitutions + 2):
            for changed_positions in combinations(range(size), count):
                expected_overlap = (
                    (True, size - count, [size])
                    if count <= max_substitutions
                    else (False, 0, [])
                )
                expected.append((len(texts), *expected_overlap))
                # The modified passages are synthetic test data.
                passage = replace_words(item, dict.fromkeys(changed_positions, "other"))
                texts.append(
                    f"{'before ' * (len(texts) % 3)}{passage}{' after' * (size % 2)}"
                )
    result_df = find_contamination(
        documents(spark, make_documents(texts)), benchmark(spark, items)
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, EDGE_CASE_ROWS[:5]), benchmark(spark, [])
        ).count()
        == 5
    )
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []


def test_detects_sample_contamination_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "materialize", lambda df, _: df)
    result_df = benchmark_overlaps(spark, get_sample_folder("sf0.01"))
    items = [row["text"] for row in read_sample_rows("benchmark")]
    assert {row.doc_id: row.contaminated for row in result_df.collect()} == {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in read_sample_rows("documents")
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(result_df)
    )
