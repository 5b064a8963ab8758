"""Run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). Vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from marketmart.llm.cotraining import co_train, score_quality
from marketmart.llm.decontamination import find_contamination
from marketmart.llm.jaccard_join import jaccard_join
from marketmart.llm.labels import is_held_out
from marketmart.llm.packing import tokenize_and_chunk, pack_chunks
from marketmart.llm.pseudonyms import pseudonym_report
from marketmart.llm.quality_rules import evaluate_documents
from marketmart.llm.quality_views import document_views
from marketmart.llm.token_files import read_token_files, write_token_files
from marketmart.llm.tokenizer import vocabulary_path
from marketmart.llm.toxicity import score_toxicity, train_toxicity_model
from marketmart.scratch import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
SEQUENCE_TOKENS = 4096

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.marketmart.pseudonym.secret"
_DEMO_KEY = "for trials only"

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from ``PSEUDONYM_KEY_CONF``, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or _DEMO_KEY).encode()


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a sequence, with token IDs and their checksum."""
    chunks = tokenize_and_chunk(
        documents, vocabulary_path(WORD_VOCABULARY), WORD_END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics and whether it passes after boilerplate removal."""
    return evaluate_documents(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = build_training_chunks(read_table(spark, folder, "documents"))
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality probability, training without the 20% holdout labels."""
    views = document_views(read_table(spark, folder, "documents"))
    model = co_train(views, _read_training_labels(spark, folder, "quality"))
    return score_quality(views, model).withColumn("held_out", is_held_out())


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    output_path = scratch_path(spark, "token-files")
    documents = read_table(spark, folder, "documents")
    write_token_files(
        documents, output_path, vocabulary_path(BYTE_VOCABULARY), BYTE_END_ID
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark passage."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the 20% holdout labels."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        documents, _read_training_labels(spark, folder, "toxic")
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and replacement spans."""
    return pseudonym_report(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and its count of similar documents."""
    return jaccard_join(read_table(spark, folder, "documents"))


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))
