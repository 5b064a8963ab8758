"""Algorithms on undirected graphs.

A graph is represented by its *arcs*: ``source`` and ``target`` rows that list every edge once in
each direction. Intermediate graphs are materialized to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketmart.operators.frames import explode_records, record
from marketmart.scratch import Staging, materialize

# A node's arcs are joined in shards of about this size to spread high-degree nodes across tasks.
ARCS_PER_SHARD = 1000
_ITERATIONS_PER_STORE = 5


def to_bidirectional_arcs(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Expand each edge into one arc per direction, preserving its other columns."""
    src, dst = col(src_col), col(dst_col)
    arcs = explode_records(
        [record(source=src, target=dst), record(source=dst, target=src)]
    )
    return edges.select("*", arcs).drop(src_col, dst_col)


def connected_components(arcs: DataFrame) -> DataFrame:
    """Label each ``node`` that has an arc with its ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-hash node among itself and its neighbours. The graph shrinks by a constant factor per
    step, so long chains need only logarithmically many steps. On alternate steps a node cannot
    choose itself, which merges all the leaves of a hub at once instead of half of them.
    """
    mappings = []
    with Staging(arcs.sparkSession, "arcs") as staging:
        while not mappings or not arcs.isEmpty():
            mappings.append(
                materialize(_lowest_neighbours(arcs, step=len(mappings)), "merges")
            )
            arcs = staging.store(_contract_arcs(arcs, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.toDF("component", "merged_into")
        labels = mapping.join(parent_labels, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def pagerank(
    arcs: DataFrame,
    iterations: int,
    damping: float = 0.85,
    arcs_per_shard: int = ARCS_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with ``links`` (degree), ``strength`` (weighted degree) and ``score``.

    PageRank scores start uniform and always sum to 1. Each node distributes its score in
    proportion to the ``weight`` of its arcs.
    """
    degrees = arcs.groupBy(col("source").alias("node")).agg(
        count("*").alias("links"),
        F.sum("weight").alias("strength"),
        ceil(count("*") / arcs_per_shard).alias("shards"),
    )
    nodes = materialize(degrees, "nodes")
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = materialize(
        arcs.join(nodes, col("source") == col("node"))
        .select(
            "node",
            pmod(xxhash64("target"), "shards").alias("shard"),
            "target",
            (col("weight") / col("strength")).alias("share"),
        )
        .join(nodes.select("node", "shards").toDF("target", "target_shards"), "target"),
        "flows",
    )
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    scores = nodes.select("node", "shards", lit(uniform_score).alias("score"))
    staging = Staging(arcs.sparkSession, "scores")
    for iteration in range(1, iterations + 1):
        scores = (
            scores.select("node", all_shards, "score")
            .join(transitions, ["node", "shard"])
            .groupBy("target", "target_shards")
            .agg(next_score)
            .toDF("node", "shards", "score")
        )
        if iteration % _ITERATIONS_PER_STORE == 0:
            scores = staging.store(scores)
    return nodes.join(scores, "node").select("node", "links", "strength", "score")


def _lowest_neighbours(arcs: DataFrame, step: int) -> DataFrame:
    source, target = (
        record(rank=xxhash64(lit(step), end), node=col(end))
        for end in ("source", "target")
    )
    candidate = target if step % 2 else least(source, target)
    representative = F.min(candidate)["node"].alias("component")
    return arcs.groupBy(col("source").alias("node")).agg(representative)


def _contract_arcs(arcs: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        arcs.join(mapping.toDF("source", "new_source"), "source")
        .join(mapping.toDF("target", "new_target"), "target")
        .select(col("new_source").alias("source"), col("new_target").alias("target"))
        .filter(col("source") != col("target"))
        .distinct()
    )
