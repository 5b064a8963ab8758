"""Test line frequencies and text statistics against a pure Python reference implementation."""

import re
from collections import Counter, defaultdict

import pytest

from marketmart.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    evaluate_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    replace_words,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def normal(line: str) -> str:
    return re.sub("[0-9]+", "0", "".join(filter(str.isalnum, line))).lower()


def reference_quality_results(rows: list[dict]) -> list[tuple]:
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for row in (row for row in rows if row["text"] is not None):
        texts_by_host[row["source"]].add(row["text"])
        for line in filter(normal, row["text"].split("\n")):
            texts_by_host_line[row["source"], normal(line)].add(row["text"])
    results = []
    for row in rows:
        text, host = row["text"] or "", row["source"]
        words, lines = WORD_PATTERN.findall(text), list(
            filter(WORD_PATTERN.search, text.split("\n"))
        )
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        n_repeated_words = len(
            {start + offset for start in repeat_starts for offset in range(8)}
        )
        max_frequency = max(10, 0.005 * len(texts_by_host[host]))
        removed_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normal(line)]) > max_frequency
        ]
        n_removed_words = len(WORD_PATTERN.findall(" ".join(removed_lines)))
        failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
        too_short_after_cleaning = n_removed_words > 0 and len(
            words
        ) - n_removed_words < max(20, len(words) / 4)
        counts = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
        outcome = (
            failed,
            not failed and not too_short_after_cleaning,
            too_short_after_cleaning,
            len(removed_lines),
            n_removed_words,
        )
        results.append(
            (
                row["doc_id"],
                *counts,
                len(lines) - len(set(lines)),
                n_repeated_words,
                *outcome,
            )
        )
    return results


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_quality_results_match_brute_force(spark, corpus):
    rows = {
        "sample": read_sample_rows("documents"),
        "odd": EDGE_CASE_ROWS,
        "empty": [],
    }[corpus]
    assert_same_rows(
        collect_rows(evaluate_documents(documents(spark, rows))),
        reference_quality_results(rows),
    )


def test_boilerplate_removal_is_scoped_to_host(spark):
    rows = [
        make_document(n, f"Page {n} of 12: HOME\n{generate_text(n)}\n\n---")
        for n in range(11)
    ]
    rows.append(make_document(11, f"page 7, of 9 - home!\n{generate_text(11, 19)}"))
    rows.append(
        make_document(12, f"Page 1 of 12: HOME\n{generate_text(12)}", source="b")
    )
    rows += [
        make_document(n, generate_text("copied"), source=None) for n in range(20, 40)
    ]
    input_df = documents(spark, rows)
    result_df = apply_quality_rules(input_df)

    expected = [(n, f"{generate_text(n)}\n\n---") for n in range(11)]
    expected += [(row["doc_id"], row["text"]) for row in rows[12:]]
    assert result_df.dtypes == input_df.dtypes
    assert get_final_plan(result_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text", "n_chars", "kept")),
        [(doc_id, text, len(text), "extra") for doc_id, text in expected],
    )


def test_line_removal_requires_exceeding_both_thresholds(spark):
    rows = [
        make_document(n, f"{generate_text(n)}\n{'often' if n < 6 else 'seldom'}")
        for n in range(10)
    ]
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=0.4)
    results = (
        evaluate_documents(documents(spark, rows), thresholds)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed_lines for row in results] == [1] * 6 + [0] * 4


def test_removes_boilerplate_but_preserves_near_duplicates_on_large_host(spark):
    """Of 10,000 documents, 0.2% share one boilerplate line and 0.4% are near-duplicates."""
    footers = (
        ["Subscribe to our letter"] * 20 + ["Share this"] * 11 + ["Thank you"] * 10
    )
    texts = [f"{generate_text(n)}\n{footer}" for n, footer in enumerate(footers)]
    texts += [
        f"{generate_text('body', 200)}\n{replace_words(generate_text('end'), {n: 'other'})}"
        for n in range(40)
    ]
    texts += [generate_text(n, 20) for n in range(len(texts), 10_000)]
    rows = [*make_documents(texts), make_document(10_000, texts[0], source="b")]
    input_df = documents(spark, rows)

    modified_ids_df = (
        evaluate_documents(input_df).filter("n_removed_lines > 0").select("doc_id")
    )
    assert_same_rows(collect_rows(modified_ids_df), [(n,) for n in range(31)])
    assert_same_rows(
        collect_rows(apply_quality_rules(input_df).select("doc_id", "text")),
        [
            (n, generate_text(n) if n < 31 else row["text"])
            for n, row in enumerate(rows)
        ],
    )
