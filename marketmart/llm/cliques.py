"""Find mutually similar texts in large groups without pairwise comparisons.

Take any ``c`` n-grams as the group's *centre*. If a text is missing ``m`` of them and has ``e``
extra n-grams, then two texts share at least ``c - m1 - m2`` n-grams out of a union of at most
``c + e1 + e2``. So all texts for which ``(c - 2m) / (c + 2e)`` meets the Jaccard threshold are
pairwise linked. They form a *clique*, whose links can be counted in linear time.

The choice of centre affects only how many texts skip pairwise comparison, never whether two texts
are linked.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketmart.llm.minhash import shingle_sets
from marketmart.llm.workers import prepare_workers
from marketmart.scratch import materialize, staged


def majority_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Return the hashes of the n-grams that occur in more than half of the texts."""
    hashes, doc_freqs = np.unique(shingle_sets(texts, size)[1], return_counts=True)
    return hashes[2 * doc_freqs > len(texts)]


def similarity_lower_bounds(
    texts: pa.Array, centre: np.ndarray, size: int
) -> np.ndarray:
    """Return one bound per text; a pair's Jaccard similarity is at least the lower of its bounds."""
    text_indices, hashes = shingle_sets(texts, size)
    count_per_text = partial(np.bincount, minlength=len(texts))
    in_centre = np.isin(hashes, centre)
    n_missing = len(centre) - count_per_text(text_indices[in_centre])
    n_extra = count_per_text(text_indices[~in_centre])
    return (len(centre) - 2 * n_missing) / np.maximum(len(centre) + 2 * n_extra, 1)


def find_cliques(large_groups: DataFrame, size: int, threshold: float) -> DataFrame:
    """Return the ``group``, ``digest`` and ``copies`` of the texts in each group's clique.

    ``large_groups`` has these columns, plus ``text`` and ``part``, a zero-based partition index
    within the group. A task loads one part at a time, and the centre is computed from part 0.
    """
    prepare_workers(large_groups.sparkSession)

    def compute_centre(part: pa.Table) -> pa.Table:
        centre = majority_shingles(part["text"].combine_chunks(), size)
        return pa.table({"group": part["group"][:1], "centre": [centre.tobytes()]})

    def select_members(part: pa.Table, centre_table: pa.Table) -> pa.Table:
        centre = np.frombuffer(centre_table["centre"][0].as_py() or b"", np.uint64)
        lower_bounds = similarity_lower_bounds(
            part["text"].combine_chunks(), centre, size
        )
        return part.select(["group", "digest", "copies"]).filter(
            lower_bounds >= threshold
        )

    with staged(
        large_groups.select("group", "part", "digest", "copies", "text"), "crowds"
    ) as texts:
        first_parts = texts.filter(col("part") == 0).groupBy("group")
        centres = first_parts.applyInArrow(compute_centre, "group long, centre binary")
        parts = texts.select("group", "part").distinct()
        with staged(parts.join(centres, "group", "left"), "centres") as part_centres:
            cogrouped = texts.groupBy("group", "part").cogroup(
                part_centres.groupBy("group", "part")
            )
            members = cogrouped.applyInArrow(
                select_members, "group long, digest binary, copies long"
            )
            return materialize(members, "cliques")


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's ``digest``, ``root`` (lowest clique digest) and in-clique ``n_links``."""
    totals = cliques.groupBy("group").agg(
        F.min("digest").alias("root"), F.sum("copies").alias("documents")
    )
    return cliques.join(materialize(totals, "clique-totals"), "group").select(
        "digest", "root", (col("documents") - col("copies")).alias("n_links")
    )
