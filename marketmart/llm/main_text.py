"""Extract the main content of web pages using a CRF over each page's DOM tree.

Each node is *boilerplate*, *content*, or *mixed* if its subtree contains both. Message passing
between parents and children lets a short line among paragraphs be classified as content, and a long
one in a comment thread as boilerplate. Pages are independent, so extraction needs no shuffle.
"""

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, length, xxhash64

from marketmart.llm.page_features import FEATURES, PageBatch
from marketmart.llm.page_tree import parse_page
from marketmart.llm.tree_crf import TreeCrf
from marketmart.llm.workers import make_text_udf

BOILERPLATE, CONTENT, MIXED = STATES = range(3)
BLOCK_SEPARATOR = "\n\n"

_BLOCK = pa.struct({"text": pa.string(), "marginal": pa.float64()})


def train_content_model(labelled_pages: DataFrame, max_pages: int = 500) -> TreeCrf:
    """Train on up to ``max_pages`` rows of ``html`` and ground-truth ``main_text``, sampled by hash.

    Blocks in ``main_text`` are separated by a blank line. Rows with nulls are dropped, and a model
    trained on no pages extracts nothing.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    sample = (
        valid_pages.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect()
    )
    batch = PageBatch.of([parse_page(row.html) for row in sample])
    is_content = np.zeros(len(batch.nodes), bool)
    for row, (start, end) in zip(sample, pairwise(batch.offsets)):
        true_blocks = {
            " ".join(block.split()) for block in row.main_text.split(BLOCK_SEPARATOR)
        }
        is_content[start:end] = [
            node.text in true_blocks for node in batch.nodes[start:end]
        ]
    is_leaf = np.array([bool(node.text) for node in batch.nodes], bool)
    has_content = batch.forest.subtree_sums(is_leaf & is_content) > 0
    has_boilerplate = batch.forest.subtree_sums(is_leaf & ~is_content) > 0
    states = np.select(
        [has_content & has_boilerplate, has_content], [MIXED, CONTENT], BOILERPLATE
    )
    return TreeCrf.fit(batch.forest, batch.features, states, (FEATURES, len(STATES)))


def score_blocks(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Return ``page_id``, ``url`` and ``blocks``: each block's ``text`` and content ``marginal``."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score(htmls: pa.Array) -> pa.Array:
        return _score_html_batch(htmls, broadcast_model.value)

    score_udf = make_text_udf(
        pages.sparkSession, score, "array<struct<text string, marginal double>>"
    )
    return pages.select("page_id", "url", score_udf("html").alias("blocks"))


def extract_main_text(
    pages: DataFrame, model: TreeCrf, threshold: float = 0.5
) -> DataFrame:
    """Return each ``page_id`` and ``url`` with the extracted ``text`` and its length, ``n_chars``.

    Blocks scoring above ``threshold`` are concatenated in page order. The text is empty if no block
    qualifies or ``html`` is null.
    """
    content = F.filter("blocks", lambda block: block["marginal"] > threshold)
    return (
        score_blocks(pages, model)
        .select(
            "page_id", "url", array_join(content["text"], BLOCK_SEPARATOR).alias("text")
        )
        .withColumn("n_chars", length("text").cast("long"))
    )


def _score_html_batch(htmls: pa.Array, model: TreeCrf) -> pa.Array:
    batch = PageBatch.of([parse_page(html) for html in htmls.to_pylist()])
    marginals, _ = model.marginals(batch.forest, batch.features)
    texts = [node.text for node in batch.nodes]
    is_leaf = np.fromiter(map(bool, texts), bool)
    # A leaf block cannot be mixed, so renormalize over the other two states.
    p_content = marginals[is_leaf, CONTENT]
    p_boilerplate = marginals[is_leaf, BOILERPLATE]
    probs = p_content / np.maximum(p_content + p_boilerplate, np.finfo(float).tiny)
    leaf_texts = pa.array(compress(texts, texts), pa.string())
    blocks = pa.StructArray.from_arrays([leaf_texts, probs], fields=list(_BLOCK))
    leaf_offsets = np.append(0, np.cumsum(is_leaf))[batch.offsets]
    return pa.ListArray.from_arrays(pa.array(leaf_offsets, pa.int32()), blocks)
