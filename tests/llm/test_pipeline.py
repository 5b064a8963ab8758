"""Test the pipeline end to end on known cases. The email address and texts are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketmart.llm.queries import WORD_VOCABULARY
from marketmart.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_document,
    documents,
    reference_token_ids,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, collect_rows

QUESTION = generate_text("question", 30)


@pytest.fixture
def tables(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tables):
    rows = [
        make_document(n, f"Accept our cookies\n{generate_text(n)}")
        for n in range(100, 112)
    ]
    rows += [
        make_document(200, generate_text("original", 200)),
        make_document(
            201, replace_words(generate_text("original", 200), {50: "changed"})
        ),
        make_document(
            202,
            f"{generate_text(202)} {replace_words(QUESTION, {8: 'a', 16: 'b', 24: 'c'})}",
        ),
        make_document(203, f"{generate_text(203)} write to jo.07@example.com"),
        make_document(204, "again and again " * 20),
    ]
    input_df = documents(spark, rows + EDGE_CASE_ROWS)
    results = [input_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tables), name))
    _, filtered_df, deduplicated_df, decontaminated_df, pseudonymized_df, packed_df = (
        results
    )

    assert all(result_df.dtypes == input_df.dtypes for result_df in results[:-1])
    final_ids = [*range(100, 112), 200, 203, None, None, 5, 6, 6, 2**63 - 1]
    for result_df, extra_ids in zip(
        (filtered_df, deduplicated_df, decontaminated_df, pseudonymized_df),
        ([5, 201, 202], [202], [], []),
    ):
        assert_same_rows(
            collect_rows(result_df.select("doc_id")),
            [(n,) for n in final_ids + extra_ids],
        )
    texts = dict(collect_rows(pseudonymized_df.select("doc_id", "text")))
    assert texts[100] == generate_text(100)
    assert texts[203].endswith("@example.com") and "jo.07" not in texts[203]
    (chunk,) = packed_df.filter("doc_id = 203").collect()
    (expected_ids,) = reference_token_ids(WORD_VOCABULARY, [{"text": texts[203]}])
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [*expected_ids, 1]


def test_empty_input_produces_no_sequences(spark, tables):
    assert corpus_pipeline.run(spark, tables).collect() == []
