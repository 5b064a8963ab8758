"""Quality rules: remove per-host boilerplate lines and filter out low-quality documents.

Menus, notices and signatures appear as lines shared by many documents from one host (``source``).
Lines are compared by a hash that ignores case, punctuation, whitespace and digit values.

Exact duplicates count as one document, so heavily duplicated text is left for deduplication instead
of being stripped from every copy. For lines found in only a small fraction of a host's documents,
near-duplicates also count as one. A null source is treated as its own host. Lines with no
alphanumeric characters are never removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marketmart.llm.bloom import BloomFilter
from marketmart.llm.documents import row_key, pack_row, unpack_row_with_text
from marketmart.llm.jaccard_join import jaccard_join
from marketmart.llm.text_statistics import text_statistics
from marketmart.scratch import materialize, staged


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents.

    Attributes:
        max_line_documents: A line is removed if its per-host document count exceeds this and
            ``max_line_share`` is also exceeded.
        max_line_share: Threshold on the fraction of a host's documents that contain the line.
        max_line_originals: A line is removed regardless of that fraction if its per-host document
            count exceeds this when each near-duplicate class is counted once.
        min_words: Minimum word count per document, both before and after line removal.
        min_share_left: Minimum fraction of a document's words remaining after line removal.
        max_repeat_percent: Maximum percentage of a document that may repeat its own content.
    """

    max_line_documents: int = 10
    max_line_share: float = 0.005
    min_words: int = 20
    min_share_left: float = 0.25
    max_repeat_percent: int = 30
    max_line_originals: int = 10


def evaluate_documents(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each ``doc_id`` with its :func:`text_statistics`, removal counts and quality flags.

    ``base_failed`` flags text that is null, too short or too repetitive before line removal.
    ``depleted`` flags text with too few words left after dropping ``n_removed_lines`` lines
    (``n_removed_words`` words). ``kept`` is true if neither flag is set. Text is shuffled only for
    near-duplicate candidates that affect a line's document count.
    """
    return _evaluate_rules(documents, thresholds).select(
        "key.doc_id",
        "statistics.*",
        "base_failed",
        "kept",
        "depleted",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def apply_quality_rules(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_documents`, with frequent lines removed."""
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    retained_lines = transform(retained_indices, lambda index: get("lines", index))
    cleaned = (
        _evaluate_rules(documents, thresholds)
        .filter("kept")
        .withColumn("lines", split("row.text", "\n"))
        .select("row", array_join(retained_lines, "\n").alias("cleaned"))
    )
    return unpack_row_with_text(cleaned, col("cleaned"))


def _evaluate_rules(documents: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    n_words = col("statistics.n_words")
    n_removed_words = zeroifnull("n_removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("statistics.n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    min_remaining_words = greatest(
        lit(thresholds.min_words), thresholds.min_share_left * n_words
    )
    too_short_after_removal = (n_removed_words > 0) & (
        n_words - n_removed_words < min_remaining_words
    )
    statistics = text_statistics(documents.sparkSession, "text").alias("statistics")
    # The removals grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    # sorting the texts.
    removals = _find_lines_to_remove(documents, thresholds).hint("shuffle_hash")
    return (
        documents.select(row_key("source", "text"), pack_row(), statistics)
        .join(removals, "key", "left")
        .withColumns(
            {
                "removed_lines": coalesce("removed_lines", array()),
                "n_removed_words": n_removed_words,
                "base_failed": base_failed,
                "depleted": too_short_after_removal,
                # Spark would split an AND predicate across the join and count the words twice.
                "kept": ~greatest(base_failed, too_short_after_removal),
            }
        )
    )


def _find_lines_to_remove(
    documents: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the indices and total word count of the frequent lines in each affected document."""
    with staged(_explode_lines(documents), "lines") as lines:
        removals = (
            lines.join(_find_frequent_lines(documents, lines, thresholds), "line")
            .select("key", "number", "n_words")
            .distinct()
            .groupBy("key")
            .agg(
                collect_list("number").alias("removed_lines"),
                F.sum("n_words").alias("n_removed_words"),
            )
        )
        return materialize(removals, "removed-lines")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per line.

    ``line`` is a hash of the host and normalized line, or null if the normalized line is empty.
    """
    exploded = documents.select(
        row_key("source", "text"),
        xxhash64("source").alias("host"),
        posexplode(split("text", "\n")).alias("number", "raw"),
    )
    return exploded.withColumn("normal", _normalize_line(col("raw"))).select(
        "key",
        "host",
        "number",
        when(col("normal") != "", xxhash64("host", "normal")).alias("line"),
        regexp_count("raw", lit(r"\S+")).alias("n_words"),
    )


def _normalize_line(line: Column) -> Column:
    return lower(
        regexp_replace(regexp_replace(line, r"[^\p{L}\p{N}]+", ""), r"\d+", "0")
    )


def _find_frequent_lines(
    documents: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    # Spark partitions a distinct count by the counted value, so hot hosts or lines cause no skew.
    n_documents = count_distinct("key.content")
    line_doc_count = col("with_line")
    host_counts = materialize(
        lines.groupBy("host").agg(n_documents.alias("in_host")), "hosts"
    )
    is_widespread = (line_doc_count > thresholds.max_line_documents) & (
        line_doc_count > thresholds.max_line_share * col("in_host")
    )
    repeated_lines = materialize(
        lines.filter(isnotnull("line"))
        .groupBy("host", "line")
        .agg(n_documents.alias("with_line"))
        .filter(
            line_doc_count
            > min(thresholds.max_line_documents, thresholds.max_line_originals)
        )
        .join(host_counts, "host")
        .filter(is_widespread | (line_doc_count > thresholds.max_line_originals))
        .select("line", is_widespread.alias("widespread")),
        "repeated-lines",
    )
    frequent_lines = repeated_lines.filter("widespread").select("line")
    candidate_lines = repeated_lines.filter(~col("widespread")).select("line")
    if candidate_lines.isEmpty():
        return frequent_lines
    confirmed_lines = _count_duplicate_classes(
        documents, lines.join(candidate_lines, "line")
    ).filter(col("originals") > thresholds.max_line_originals)
    return materialize(
        frequent_lines.unionByName(confirmed_lines.select("line")), "frequent-lines"
    )


def _count_duplicate_classes(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the near-duplicate classes that contain each ``line``, as ``originals``.

    Only documents containing one of these lines are clustered, keyed by their content hash.
    """
    line_documents = materialize(
        lines.select("line", col("key.content").alias("doc_id")), "holders"
    )
    texts = documents.select(
        row_key("source", "text")["content"].alias("doc_id"), "text"
    )
    duplicate_classes = jaccard_join(
        BloomFilter(line_documents, "doc_id").possible_members(texts)
    )
    return (
        line_documents.distinct()
        .join(duplicate_classes.select("doc_id", "class_id").distinct(), "doc_id")
        .groupBy("line")
        .agg(count_distinct("class_id").alias("originals"))
    )
