"""Test that incremental ledger totals match a full recount of the current documents."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from marketmart.llm import token_ledger
from marketmart.llm.queries import BYTE_VOCABULARY
from marketmart.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from marketmart.llm.tokenizer import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids
from tests.support import assert_same_rows, collect_rows

COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(token_ledger.GROUP, pa.string()) | {"n_tokens": pa.int64()}
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def counts(spark, rows):
    records = [dict(zip(COUNTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, COUNTS_SCHEMA))


def expected_token_counts(rows) -> list[tuple]:
    groups = defaultdict(list)
    for *group_key, n_tokens in rows:
        groups[tuple(group_key)].append(n_tokens or 0)
    return [
        (*group_key, len(token_counts), sum(token_counts))
        for group_key, token_counts in groups.items()
    ]


def test_totals_reflect_inserts_deletes_and_updates(spark, ledger):
    rng = random.Random(1)
    current_rows = []
    history = {}

    def generate_rows(count: int) -> list[tuple]:
        choices = ["a", "b", None], ["en", None], ["v1", "v2"], [None, 0, 5, 2**40]
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    for batch_id in [0, "1", "a/*-b", "", 10]:
        rng.shuffle(current_rows)
        inserted = generate_rows(9)
        deleted = current_rows[:3]
        before_update = current_rows[3:7]
        after_update = generate_rows(len(before_update))
        current_rows = [*current_rows[7:], *inserted, *after_update]
        deltas_df = insert_deltas(counts(spark, inserted)).union(
            delete_deltas(counts(spark, deleted))
        )
        deltas_df = deltas_df.union(
            update_deltas(counts(spark, before_update), counts(spark, after_update))
        )
        assert ledger.commit(deltas_df, batch_id)
        history[batch_id] = deltas_df, expected_token_counts(current_rows)

    for batch_id, (deltas_df, expected_totals) in history.items():
        assert not ledger.commit(deltas_df, batch_id)
        assert_same_rows(
            collect_rows(ledger.totals(after_batch=batch_id)), expected_totals
        )
    assert_same_rows(collect_rows(ledger.totals()), expected_token_counts(current_rows))


def test_batch_retried_after_failed_commit_is_counted_once(spark, ledger, monkeypatch):
    def fail_write(*_):
        raise InterruptedError

    deltas_df = insert_deltas(counts(spark, [("a", "en", "v1", 5)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_ledger, "write_note", fail_write)
        ledger.commit(deltas_df, 1)
    assert collect_rows(ledger.totals()) == []
    with pytest.raises(KeyError):
        ledger.totals(after_batch=1)
    assert ledger.commit(deltas_df, 1)
    assert collect_rows(ledger.totals()) == [("a", "en", "v1", 1, 5)]


def test_handles_out_of_order_delete_and_insert(spark, ledger):
    counts_df = counts(spark, [("a", "en", "v1", 5)])
    ledger.commit(delete_deltas(counts_df), "delete")
    assert collect_rows(ledger.totals()) == [("a", "en", "v1", -1, -5)]
    ledger.commit(insert_deltas(counts_df), "insert")
    assert collect_rows(ledger.totals()) == []


def test_edge_case_token_counts_match_reference_tokenizer(spark, ledger):
    for batch_id, rows in enumerate([[], EDGE_CASE_ROWS]):
        counts_df = count_tokens(
            documents(spark, rows), vocabulary_path(BYTE_VOCABULARY)
        )
        ledger.commit(insert_deltas(counts_df), batch_id)
    expected = [
        (row["source"], row["lang"], "byte_bpe_50k", len(ids))
        for row, ids in zip(
            EDGE_CASE_ROWS, reference_token_ids(BYTE_VOCABULARY, EDGE_CASE_ROWS)
        )
    ]
    assert_same_rows(collect_rows(ledger.totals()), expected_token_counts(expected))
