"""Self-join documents on the Jaccard similarity of their word n-gram sets.

1. Exact duplicates are collapsed into one text with a count.
2. Texts are hashed into LSH *buckets*, one per MinHash band. Texts that share no bucket stop here.
3. The rest form *groups* of similar texts, which are partitioned into *blocks* of bounded size.
4. In a multi-block group, each full n-gram set is compared with the group's centre. Texts close to
   it provably form a clique (:mod:`marketmart.llm.cliques`), so they skip pairwise comparison.
5. Every other pair of blocks that share a bucket forms a *tile*. The bucket's texts are shuffled to
   it once, however many bands match. A task compares the full n-gram sets in a tile and emits only
   a link count and one edge towards its cluster per text, so pairs are never materialized as rows.
6. The duplicate clusters are the connected components of these edges.

Words are split on whitespace and compared in lowercase. A text shorter than an n-gram counts as one
n-gram, and a text without words is never linked, even to its exact duplicates.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    min_by,
    pmod,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from marketmart.llm.bloom import BloomFilter
from marketmart.llm.cliques import clique_links, find_cliques
from marketmart.llm.documents import pack_row
from marketmart.llm.minhash import SKETCH_FIELDS, Banding, jaccard_matrix, sketch
from marketmart.llm.workers import make_text_udf
from marketmart.operators.graph import to_bidirectional_arcs, connected_components
from marketmart.operators.ranking import first_per_group
from marketmart.scratch import materialize, staged

# Shorter texts count as this many n-grams, which also bounds the number of texts per block.
_MIN_WEIGHT = 256
# Rounds of pointer jumping over anchors. Reduces the tile count without affecting the links found.
_ANCHOR_JUMPS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and cost limits for the similarity join.

    Attributes:
        shingle_words: Number of words per n-gram.
        threshold: Minimum Jaccard similarity for two texts to be linked.
        recall: Minimum probability of finding a link at the threshold; recall is higher above it.
        max_hashes: Maximum number of MinHash values per text.
        block_shingles: Expected number of n-grams in a full block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_shingles: int = 2**18


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and ``n_links``, its count of other similar rows.

    A cluster contains all transitively linked documents, and its smallest id is the ``class_id``.
    """
    return _cluster_documents(documents, similarity).select(
        "key.doc_id", col("keeper.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per :func:`jaccard_join` cluster, choosing a row with the smallest id."""
    canonical = _cluster_documents(documents, similarity).filter(
        col("key") == col("keeper")
    )
    rows = documents.select(struct("doc_id", _digest()).alias("key"), pack_row())
    deduplicated = first_per_group(rows, ["key"], [xxhash64(col("row").cast("string"))])
    return deduplicated.join(
        canonical.select("key").distinct(), "key", "left_semi"
    ).select("row.*")


def _digest() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def _node_id() -> Column:
    """Return a compact routing id for a text. Collisions only send texts to each other's tiles."""
    return xxhash64("digest").alias("node")


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, its cluster's canonical key as ``keeper``, and ``n_links``."""
    banding = Banding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    sketch_udf = make_text_udf(
        documents.sparkSession,
        partial(sketch, size=similarity.shingle_words, banding=banding),
        SKETCH_FIELDS,
    )
    sketched = documents.select("doc_id", _digest(), sketch_udf("text").alias("sketch"))
    sketches = materialize(sketched.select("doc_id", "digest", "sketch.*"), "sketches")
    texts = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        "texts",
    )
    with staged(_find_candidate_buckets(texts), "buckets") as members:
        links = materialize(
            _find_similarity_links(documents, members, similarity), "links"
        )
    key = struct("doc_id", "digest")
    return sketches.join(
        _resolve_duplicate_classes(texts, links), "digest", "left"
    ).select(
        key.alias("key"),
        coalesce("keeper", key).alias("keeper"),
        zeroifnull("n_links").alias("n_links"),
    )


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return members of buckets with two or more texts, each with its bucket's minimum node id."""
    members = texts.select(_node_id(), "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
        .select("bucket", "leader")
    )
    # Spark can only split a skewed join key if neither side comes directly from an aggregate.
    return members.join(materialize(shared_buckets, "leaders"), "bucket")


def _find_similarity_links(
    documents: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows of ``digest``, ``root`` and ``n_links``, counting each link once per text."""
    groups = _assign_groups(members)
    oversized = _split_large_groups(groups, similarity.block_shingles).filter(
        isnotnull("part")
    )
    cliques = find_cliques(
        _with_texts(oversized, documents),
        similarity.shingle_words,
        similarity.threshold,
    )
    blocks = _split_large_groups(
        _isolate_cliques(groups, cliques), similarity.block_shingles
    ).select("node", "group", "is_clique", xxhash64("group", "part").alias("block"))
    tiles = _with_texts(_assign_tiles(members, blocks), documents)
    return _verify(tiles, similarity).unionByName(clique_links(cliques))


def _assign_groups(members: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``weight`` and a ``group``: its anchor, a nearby node with a low id."""
    weight = greatest(F.max("n_shingles"), lit(_MIN_WEIGHT)).alias("weight")
    initial_anchors = materialize(
        members.groupBy("node").agg(F.min("leader").alias("anchor"), weight), "nearest"
    )
    anchors = initial_anchors
    for _ in range(_ANCHOR_JUMPS):
        next_anchors = initial_anchors.select("node", "anchor").toDF(
            "anchor", "further"
        )
        anchors = anchors.join(next_anchors, "anchor").select(
            "node", col("further").alias("anchor"), "weight"
        )
    return materialize(anchors.withColumnRenamed("anchor", "group"), "groups")


def _split_large_groups(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Add a hash partition number as ``part``, or null if the whole group fits in one block."""
    oversized = (
        groups.groupBy("group")
        .agg(ceil(F.sum("weight") / block_shingles).alias("parts"))
        .filter(col("parts") > 1)
    )
    return groups.join(materialize(oversized, "crowded"), "group", "left").select(
        *groups.columns, pmod(xxhash64("node"), "parts").alias("part")
    )


def _isolate_cliques(groups: DataFrame, cliques: DataFrame) -> DataFrame:
    """Move each clique into its own group, flagged with ``is_clique``."""
    clique_flags = cliques.select(_node_id(), lit(True).alias("is_clique"))
    flagged = groups.join(clique_flags, "node", "left").fillna({"is_clique": False})
    return materialize(
        flagged.withColumn("group", xxhash64("group", "is_clique")), "regrouped"
    )


def _assign_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per ``node`` and tile (``low``, ``high``) in which it shares a bucket."""
    assigned = members.select("bucket", "node").join(blocks, "node")
    bucket_blocks = materialize(assigned.drop("node").distinct(), "present")
    right = bucket_blocks.select("bucket", "group", "block").toDF(
        "bucket", "other_group", "other"
    )
    # Pair groups before blocks to avoid generating block pairs within a clique.
    pairs = (
        bucket_blocks.join(right.drop("other").distinct(), "bucket")
        .filter(~col("is_clique") | (col("group") != col("other_group")))
        .join(right, ["bucket", "other_group"])
        .select("bucket", "block", "other")
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    return (
        assigned.join(pairs, ["bucket", "block"])
        .select("node", "block", low, high)
        .distinct()
    )


def _with_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace ``node`` with ``digest``, ``text`` and ``copies``, shuffling only candidate texts."""
    nodes = materialize(nodes, "wanted")
    candidates = (
        BloomFilter(nodes, "node")
        .possible_members(
            documents.select(_digest(), "text").withColumn("node", _node_id())
        )
        .groupBy("node", "digest")
        .agg(first("text").alias("text"), count("*").alias("copies"))
    )
    return candidates.join(nodes, "node").drop("node")


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the link count and connected component ``root`` of each linked text in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        texts = tile["text"].combine_chunks()
        linked = (
            jaccard_matrix(texts, left, right, similarity.shingle_words)
            >= similarity.threshold
        )
        left_idx, right_idx = np.nonzero(np.triu(linked, 1) if low == high else linked)
        src, dst = left[left_idx], right[right_idx]
        n_links = np.bincount(src, copies[dst], len(tile))
        n_links += np.bincount(dst, copies[src], len(tile))
        roots = tile["digest"].take(_find_component_roots(len(tile), src, dst))
        columns = {
            "digest": tile["digest"],
            "root": roots,
            "n_links": n_links.astype(np.int64),
        }
        return pa.table(columns).filter(n_links > 0)

    schema = "digest binary, root binary, n_links long"
    return tiles.groupBy("low", "high").applyInArrow(verify_tile, schema)


def _find_component_roots(
    n_nodes: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its component, given edges (``one``, ``other``)."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[one] != roots[other]).any():
        one = roots[one[unmerged]]
        other = roots[other[unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _resolve_duplicate_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``keeper`` and ``n_links`` for each text that has a near or exact duplicate."""
    edges = links.filter(col("digest") != col("root")).select("digest", "root")
    components = connected_components(to_bidirectional_arcs(edges, "digest", "root"))
    members = materialize(
        texts.join(
            links.groupBy("digest").agg(F.sum("n_links").alias("others")),
            "digest",
            "left",
        )
        .withColumn("n_links", zeroifnull("others") + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(components.toDF("digest", "component"), "digest", "left")
        .select(
            "doc_id",
            "digest",
            "n_links",
            coalesce("component", "digest").alias("class"),
        ),
        "members",
    )
    key = struct("doc_id", "digest")
    canonical_key = min_by(key, struct(isnull("doc_id"), key)).alias("keeper")
    canonical = materialize(members.groupBy("class").agg(canonical_key), "keepers")
    return members.join(canonical, "class").select("digest", "keeper", "n_links")
