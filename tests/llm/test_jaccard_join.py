"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmart.llm import jaccard_join as join_module
from marketmart.llm.cliques import similarity_lower_bounds, majority_shingles
from marketmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from marketmart.llm.minhash import Banding, sketch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    generate_text,
    read_sample_rows,
    replace_words,
)
from tests.support import assert_same_rows, collect_rows


def word_shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_jaccard_join(rows: list[dict]) -> list[tuple]:
    shingles = [word_shingles(row["text"]) for row in rows]
    degrees, labels = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = (
            len(shingles[a] & shingles[b])
            if 4 * len(shingles[a]) <= 5 * len(shingles[b])
            else 0
        )
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    doc_ids = [row["doc_id"] for row in rows]
    min_id_by_label = dict(
        sorted(
            (
                (label, doc_id)
                for label, doc_id in zip(labels, doc_ids)
                if doc_id is not None
            ),
            reverse=True,
        )
    )
    return [
        (doc_id, min_id_by_label.get(label), degree)
        for doc_id, label, degree in zip(doc_ids, labels, degrees)
    ]


def make_near_duplicate_documents() -> list[dict]:
    """Build a large cluster with many pairs above and below the threshold, a chain, and edge cases."""
    rng = random.Random(3)
    base_text = generate_text("group", 110)
    chain_words = generate_text("chain", 400).split()
    texts = [
        replace_words(
            base_text, {rng.randrange(110): f"x{n}" for _ in range(rng.randint(1, 3))}
        )
        for n in range(150)
    ]
    texts += [base_text] * 30 + [
        " ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)
    ]
    # The first pair shares 40 of 50 shingles (exactly 0.8); the second is just below the threshold.
    texts += [
        generate_text("edge", 54),
        generate_text("edge", 44),
        generate_text("under", 54),
        generate_text("under", 43),
    ]
    texts += ["two words", "Two\n WORDS", "two words more"]
    rng.shuffle(texts)
    return [make_document(100 + n, text) for n, text in enumerate(texts)] + [
        make_document(None, base_text)
    ]


def test_finds_all_pairs_in_cluster_spanning_many_blocks(spark, many_partitions):
    rows = make_near_duplicate_documents() + EDGE_CASE_ROWS
    result_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(block_shingles=4096)
    )
    assert_same_rows(collect_rows(result_df), brute_force_jaccard_join(rows))


def test_clique_members_are_not_replicated_across_tiles(spark, monkeypatch):
    base_text = generate_text("crowd", 200)
    clique = [replace_words(base_text, {n % 200: f"x{n}"}) for n in range(400)]
    outliers = [
        replace_words(base_text, dict.fromkeys(range(n, 200, 50), "y"))
        for n in range(20, 25)
    ]
    rows = [
        make_document(n, text) for n, text in enumerate(clique + clique[:7] + outliers)
    ]
    original_verify = join_module._verify
    tile_row_counts = []

    def verify_spy(tiles_df, config):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, config)

    monkeypatch.setattr(join_module, "_verify", verify_spy)
    result_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(block_shingles=4096)
    )
    assert_same_rows(collect_rows(result_df), brute_force_jaccard_join(rows))
    # The clique fills 25 blocks. The outlier block is paired with each of them and with itself.
    assert tile_row_counts == [len(clique) + len(outliers) * (25 + 1)]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.sampled_from("abcdefgh"), min_size=1), min_size=2, max_size=8)
)
def test_similarity_lower_bounds_hold_for_all_pairs(word_sets):
    texts = pa.array(" ".join(words) for words in word_sets)
    lower_bounds = similarity_lower_bounds(texts, majority_shingles(texts[:3], 1), 1)
    for (left, left_bound), (right, right_bound) in combinations(
        zip(word_sets, lower_bounds), 2
    ):
        assert len(left & right) / len(left | right) >= min(left_bound, right_bound)


@pytest.mark.parametrize("is_empty", [False, True])
def test_clusters_and_degrees_match_brute_force(spark, is_empty):
    rows = [] if is_empty else read_sample_rows("documents")
    assert_same_rows(
        collect_rows(jaccard_join(documents(spark, rows))),
        brute_force_jaccard_join(rows),
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    rows = make_near_duplicate_documents() + EDGE_CASE_ROWS[3:10]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    representative_ids = [
        (cluster_id,)
        for cluster_id in {
            row[1] for row in brute_force_jaccard_join(make_near_duplicate_documents())
        }
    ]
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [*representative_ids, (4,), (None,), (None,), (5,), (6,), (6,)],
    )


def test_selects_banding_for_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    assert Banding.for_recall(0.8, 0.9, 192) == Banding(bands=16, rows=9)
    with pytest.raises(ValueError, match="cannot give"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    texts = pa.array(generate_text(n, size) for n in range(1500) for size in (54, 44))
    bands = np.array(sketch(texts, 5, Banding(8, 6)).field("bands").to_pylist())
    collisions = bands[0::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.015)
    assert collisions.any(axis=1).mean() == pytest.approx(
        Banding(8, 6).recall(0.8), abs=0.025
    )
