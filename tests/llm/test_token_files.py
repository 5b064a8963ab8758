"""Test write/read round trips for bit-packed token files."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest

from marketmart.llm.queries import BYTE_VOCABULARY, stored_token_ids
from marketmart.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from marketmart.llm.token_shard import (
    ShardReader,
    ShardWriter,
    bits_per_id,
    pack_bits,
    unpack_bits,
)
from marketmart.llm.tokenizer import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows, get_sample_folder


@pytest.mark.parametrize(
    ("size", "bits"), [(1, 1), (2, 1), (32000, 15), (65536, 16), (65537, 17)]
)
def test_uses_minimum_bit_width_for_vocabulary(size, bits):
    assert bits_per_id(size) == bits


def test_bit_packing_matches_little_endian_integer():
    for width in range(1, 33):
        for count in (0, 1, 7, 8, 9, 100):
            ids = np.random.default_rng(count).integers(0, 2**width, count, np.uint32)
            expected_int = sum(
                token_id << width * i for i, token_id in enumerate(ids.tolist())
            )
            packed = pack_bits(ids, width)
            assert packed == expected_int.to_bytes(-(-count * width // 8), "little")
            assert unpack_bits(packed, width, count).tolist() == ids.tolist()


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def test_reads_any_token_range_from_shard():
    ids = np.arange(100, 140, dtype=np.uint32) * 50
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 13)
    for block in np.split(ids, [1, 19, 27]):
        writer.add_block(pa.array([len(block)]), block, np.array([0, len(block)]))
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    for start in range(42):
        for stop in range(42):
            assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="no complete token shard"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_sample_token_stream_is_contiguous_and_ordered_by_doc_id(
    spark, many_partitions
):
    rows = sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    token_ids = [
        np.array([*tokens, 0], "<u4")
        for tokens in reference_token_ids(BYTE_VOCABULARY, rows)
    ]
    expected = [
        (row["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for row, tokens, start in zip(
            rows, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert_same_rows(
        collect_rows(stored_token_ids(spark, get_sample_folder("sf0.01"))), expected
    )


def test_round_trips_edge_case_rows_and_ignores_orphaned_shards(
    spark, tmp_path, many_partitions
):
    output_dir = tmp_path / "token files"
    end_id = 70_000
    write_args = (
        documents(spark, EDGE_CASE_ROWS),
        str(output_dir),
        vocabulary_path(BYTE_VOCABULARY),
        end_id,
    )
    assert write_token_files(*write_args, shard_tokens=1).count() > 2
    (output_dir / "0000000-00000-lost.tok").write_text(
        "made up for the test: half of a shard"
    )

    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = zip(EDGE_CASE_ROWS, reference_token_ids(BYTE_VOCABULARY, EDGE_CASE_ROWS))
    doc_ids = [row.doc_id for row in stored_rows]
    assert_same_rows(
        list(zip(doc_ids, token_ids)),
        [(row["doc_id"], [*tokens, end_id]) for row, tokens in expected],
    )
    assert doc_ids == [*sorted(doc_ids[:-3]), None, None, None]
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, token_ids[:-1]), initial=0)
    )
    assert (
        read_token_range(spark, str(output_dir), 3, 900).tolist()
        == list(chain(*token_ids))[3:900]
    )
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path(BYTE_VOCABULARY), 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert len(read_token_range(spark, str(tmp_path), 0, 5)) == 0
