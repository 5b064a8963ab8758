"""Test reading and writing CSV files. The malformed records here are synthetic."""

import gzip
import random
import re
from decimal import Decimal

import pytest

from marketmart.errors import MalformedRecordError
from marketmart.schema import TableSpec
from marketmart.schema.base import EXPORT_FILES
from marketmart.sources.csv_files import (
    read_csv,
    reporting_malformed_records,
    write_csv,
)
from marketmart.sources.warehouse import Warehouse
from tests.rough_data import csv_field
from tests.support import assert_same_rows, get_final_plan, collect_rows, settings

NOTES = TableSpec("notes", {"id": "int", "text": "string", "price": "decimal(10,2)"})


def read_text(spark, tmp_path, content: str) -> list[tuple]:
    path = tmp_path / "notes.csv"
    path.write_bytes(content.encode())
    with reporting_malformed_records():
        return collect_rows(read_csv(spark, str(path), NOTES))


@pytest.mark.parametrize("spec", EXPORT_FILES, ids=lambda spec: spec.name)
def test_round_trip_preserves_values(spark, rough, tmp_path, spec):
    original_df = Warehouse(spark, rough).read(spec)
    write_csv(original_df.repartition(3), str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), spec)
    assert reloaded_df.dtypes == original_df.dtypes
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


@pytest.mark.parametrize("marks", ['a ,"\\#\0é\t\ufeff', 'a ,"\\\n\r'])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, marks):
    rng = random.Random(5)
    texts = ["".join(rng.choices(marks, k=rng.randrange(5))) for _ in range(3000)] + [
        None
    ]
    rows = list(zip(texts, reversed(texts))) + [('"' * 30_000, None), (None, None)]
    spec = TableSpec("texts", {"a": "string", "b": "string"})
    write_csv(spark.createDataFrame(rows, spec.ddl), str(tmp_path / "out"))
    assert_same_rows(collect_rows(read_csv(spark, str(tmp_path / "out"), spec)), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_can_span_file_splits(spark, tmp_path, line_end):
    rng = random.Random(2)
    tokens = ["word", '"', ",", "\n", "\n\n", "\r\n", "1,x,2.00\n"]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 4, 200]))) for _ in range(150)
    ]
    rows = [(i, text, Decimal("1.50")) for i, text in enumerate(texts)]
    lines = ['"the\nid",text,price', *(",".join(map(csv_field, row)) for row in rows)]
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "300"}
    with settings(spark, small_split_conf):
        assert_same_rows(read_text(spark, tmp_path, line_end.join(lines)), rows)


def test_columns_are_resolved_by_position(spark, tmp_path):
    assert read_text(
        spark, tmp_path, '\ufeffprice,id,text\r\n1,"",2.005\r\n"2",,\r\n'
    ) == [
        (1, "", Decimal("2.01")),
        (2, None, None),
    ]


@pytest.mark.parametrize("content", ["", "id,text,price\n", "another header"])
def test_file_without_data_records_returns_no_rows(spark, tmp_path, content):
    assert read_text(spark, tmp_path, content) == []


def test_reads_compressed_files(spark, tmp_path):
    path = tmp_path / "notes.csv.gz"
    path.write_bytes(gzip.compress(b'id,text,price\n1,"a\nb",3\n'))
    assert collect_rows(read_csv(spark, str(path), NOTES)) == [(1, "a\nb", Decimal(3))]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("2,b", "expected 3 fields: 2,b"),
        ("2,b,3,", "expected 3 fields"),
        ("", "expected 3 fields"),
        ('2,b"c"d,3', "expected 3 fields"),
        ('2,"never closed,3', "expected 3 fields"),
        ("2,b,n/a", r"price is no decimal\(10,2\): n/a"),
        ('2,b,"12,50"', "price is no decimal"),
        ('"",b,3', "id is no int"),
        ('x,"b\nc",3', "id is no int: x"),
    ],
)
def test_malformed_record_raises_error(spark, tmp_path, record, complaint):
    with pytest.raises(MalformedRecordError, match=f"in notes, {complaint}"):
        read_text(spark, tmp_path, f"id,text,price\n1,a,2\n{record}\n3,c,4\n")


def test_distant_unescaped_quotes_raise_short_error_with_location(spark, tmp_path):
    records = [f"{i},pipe,1" for i in range(50_000)]
    records[3], records[-2] = '3,12" pipe,1', '4,5" pipe,1'
    with pytest.raises(
        MalformedRecordError, match=r"line (5|50000) of .*notes.csv"
    ) as exc_info:
        read_text(spark, tmp_path, "\n".join(["id,text,price", *records]))
    assert len(str(exc_info.value)) < 300


@pytest.mark.parametrize("other_record", ["3,c,4", '3,"c\nd",4'])
def test_bare_carriage_return_is_not_a_record_delimiter(spark, tmp_path, other_record):
    with pytest.raises(MalformedRecordError, match="line 2 of"):
        read_text(spark, tmp_path, f"id,text,price\n1,a,2\r2,b,3\n{other_record}\n")


def test_only_multiline_record_fragments_are_shuffled(spark, tmp_path):
    for content, expected_shuffles in (("1,a,2", 0), ('1,a,2\n2,"b\nc",3', 1)):
        path = tmp_path / f"{expected_shuffles}.csv"
        path.write_text(f"id,text,price\n{content}\n")
        plan = get_final_plan(read_csv(spark, str(path), NOTES))
        assert (
            re.findall(r"hashpartitioning\(file\S+ (span)?", plan)
            == ["span"] * expected_shuffles
        )
