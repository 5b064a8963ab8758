"""Tests for the toxicity and quality classifiers on held-out data. The insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketmart.llm.cotraining import CoTrainingConfig, co_train, score_quality
from marketmart.llm.labels import clean_labels
from marketmart.llm.quality_views import document_views
from marketmart.llm.queries import quality_scores, toxicity_scores
from marketmart.llm.subwords import SubwordBags
from marketmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    generate_text,
    read_sample_rows,
    replace_words,
)
from tests.support import assert_same_rows, collect_rows, get_sample_folder

EDGE_CASE_LABELS = [
    (1, 0),
    (2, 1),
    (4, None),
    (5, 1),
    (5, 1),
    (6, 0),
    (7, 0),
    (7, 1),
    (None, 1),
    (99, 1),
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("query", "column", "rare_label", "least_f1"),
    [(toxicity_scores, "toxic", 1, 0.9), (quality_scores, "quality", 0, 0.95)],
)
def test_held_out_accuracy(spark, query, column, rare_label, least_f1):
    ground_truth = {
        row["doc_id"]: row[column] for row in read_sample_rows("labels", "sf0.1")
    }
    scored = query(spark, get_sample_folder("sf0.1")).collect()
    assert len(scored) == len(read_sample_rows("documents", "sf0.1"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    held_out_pairs = [
        (r.score, ground_truth[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in ground_truth
    ]
    scores, actual = np.array(held_out_pairs).T
    predicted_rare = (scores >= 0.5) == rare_label
    actual_rare = actual == rare_label
    assert (
        2
        * (predicted_rare & actual_rare).sum()
        / (predicted_rare.sum() + actual_rare.sum())
        > least_f1
    )
    assert scores.mean() == pytest.approx(actual.mean(), abs=0.02)


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query):
    flipped_labels = [
        row
        | {
            name: 1 - row[name]
            for name in ("toxic", "quality")
            if is_held_out(row["doc_id"])
        }
        for row in read_sample_rows("labels", "sf0.001")
    ]
    for name, rows in (
        ("labels", flipped_labels),
        ("documents", read_sample_rows("documents", "sf0.001")),
    ):
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{name}.parquet")
    original = collect_rows(query(spark, get_sample_folder("sf0.001")))
    assert_same_rows(collect_rows(query(spark, str(tmp_path))), original)


def test_drops_invalid_and_conflicting_labels(spark):
    cleaned = clean_labels(labels(spark, [*EDGE_CASE_LABELS, (3, 2)]))
    assert_same_rows(collect_rows(cleaned), [(1, 0), (2, 1), (5, 1), (6, 0), (99, 1)])


@pytest.mark.parametrize(
    ("rows", "known"),
    [(EDGE_CASE_ROWS, EDGE_CASE_LABELS), (EDGE_CASE_ROWS, []), ([], EDGE_CASE_LABELS)],
)
def test_scores_all_edge_case_rows(spark, rows, known):
    input_df = documents(spark, rows)
    views = document_views(documents(spark, rows))
    toxicity = score_toxicity(
        input_df, train_toxicity_model(input_df, labels(spark, known))
    ).collect()
    quality = score_quality(views, co_train(views, labels(spark, known))).collect()
    for scored in (toxicity, quality):
        assert_same_rows(
            [(row.doc_id,) for row in scored], [(row["doc_id"],) for row in rows]
        )
        assert all(0 <= row.score <= 1 for row in scored)
    if not known:
        assert not any(row.predicted for row in toxicity) and all(
            row.kept for row in quality
        )


def test_subword_bags_deduplicate_words_and_ngrams():
    bags = SubwordBags.of(
        [pa.array(["Café, CAFÉ!"]), pa.array([""]), pa.array(["a café"])]
    )
    # "<café>" has 4 + 3 + 2 + 1 n-grams of three to six characters, and "<a>" has one.
    assert bags.sizes().tolist() == [11, 1, 13]


def test_unseen_misspellings_are_toxic():
    rng = random.Random(2)
    insults = ["nincompoop", "dunderhead", "blockhead"]
    toxic = np.arange(600) % 4 == 0
    replacements = [{9: rng.choice(insults)} if is_toxic else {} for is_toxic in toxic]
    texts = [
        replace_words(generate_text(n), replacement)
        for n, replacement in enumerate(replacements)
    ]
    model = ToxicityModel.fit(pa.array(texts), toxic.astype(int))
    misspellings = [
        "nincompooop",
        "dunderheads",
        "blokhead",
        "NINKOMPOOP!!",
        "dund3rhead",
    ]
    new_texts = [
        replace_words(generate_text(word, 40), {3: word, 30: misspellings[0]})
        for word in misspellings
    ]
    assert model.scores(pa.array(new_texts)).min() > 0.5
    assert (
        model.scores(
            pa.array(["", *(generate_text(word, 40) for word in misspellings)])
        ).max()
        < 0.1
    )


def test_toxicity_model_learns_hundreds_of_unrelated_insults():
    # The insults are synthetic random strings. Each appears in ten training texts.
    rng = random.Random(3)
    insults = ["".join(rng.choices("abcdefghiklmnoprstu", k=9)) for _ in range(300)]
    toxic = np.arange(7200) % 2
    replacements = [
        {9: insults[n // 2 % 300]} if is_toxic else {}
        for n, is_toxic in enumerate(toxic)
    ]
    texts = [
        replace_words(generate_text(n), replacement)
        for n, replacement in enumerate(replacements)
    ]
    model = ToxicityModel.fit(pa.array(texts[:6000]), toxic[:6000])
    predicted = model.scores(pa.array(texts[6000:])) >= 0.5
    actual = toxic[6000:] == 1
    assert predicted[actual].mean() > 0.97
    assert actual[predicted].mean() > 0.9


def test_co_training_learns_unlabeled_spam_pattern(spark):
    """Only uppercase spam is labeled; co-training also learns numeric spam from the same host."""

    def generate_uppercase_text(seed: int) -> str:
        return generate_text(seed).upper()

    def generate_numeric_text(seed: int) -> str:
        return generate_text(seed).translate(str.maketrans("abcdefghik", "0123456789"))

    rows = [make_document(n, generate_text(n), "library") for n in range(200)]
    rows += [
        make_document(n, generate_uppercase_text(n), "spam") for n in range(200, 240)
    ]
    rows += [
        make_document(n, generate_numeric_text(n), "spam") for n in range(240, 400)
    ]
    views = document_views(documents(spark, rows))
    seed_labels = labels(spark, [(n, int(n < 200)) for n in range(160, 240)])
    new_host_rows = [
        make_document(n, generate_numeric_text(n), "new") for n in range(20)
    ]
    new_host_views = document_views(documents(spark, new_host_rows))

    baseline, co_trained = (
        co_train(views, seed_labels, CoTrainingConfig(rounds=rounds))
        for rounds in (0, 2)
    )
    assert (
        min(
            row.content_score
            for row in score_quality(new_host_views, baseline).collect()
        )
        > 0.5
    )
    assert (
        max(
            row.content_score
            for row in score_quality(new_host_views, co_trained).collect()
        )
        < 0.1
    )
    assert min(co_trained.labels_given.values()) > 100
