"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketmart.llm.tokenizer import vocabulary_path
from tests.support import get_sample_folder

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use themselves, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row statistics kept n_words host line digest node seed words label score new spans length "
    "order rank offset ids n_tokens tokenizer content a.b"
).split() + ["two words"]


def generate_text(seed: int | str, n_words: int = 60) -> str:
    rng = random.Random(seed)
    letters = (
        rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)) for _ in range(n_words)
    )
    words = map("".join, letters)
    return " ".join(words)


def replace_words(text: str, replacements: dict[int, str]) -> str:
    return " ".join(
        replacements.get(position, word)
        for position, word in enumerate(text.split(" "))
    )


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "a", lang="en"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def documents(
    spark: SparkSession, rows: Iterable[dict], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA))
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_columns).repartition(num_partitions)


EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \n\t\x0b\x0c\r "),
    make_document(4, "one"),
    make_document(None, generate_text("no id")),
    make_document(None, generate_text("no id either"), None, None),
    make_document(5, generate_text("repeated row")),
    make_document(5, generate_text("repeated row")),
    make_document(6, generate_text("one id")),
    make_document(6, generate_text("two texts"), None),
    make_document(
        -(2**63), "nul\0 no break 📦 é İ <|endoftext|> $5 & <b>\r\nx\r\nx\r\n\n\nx"
    ),
    make_document(2**63 - 1, generate_text("very long", 250_000)),
    make_document(7, "x" * 20_000),
    dict.fromkeys(DOCUMENTS_SCHEMA.names),
]


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_folder(scale)}/{table}.parquet").to_pylist()


def reference_token_ids(vocabulary: str, rows: Iterable[dict]) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        for row in rows
    ]
