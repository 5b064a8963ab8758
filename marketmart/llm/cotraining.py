"""A quality classifier that learns from a few labels and many unlabelled pages by co-training.

Two classifiers use separate feature views of a document: its text content and its page metadata
(see :mod:`marketmart.llm.quality_views`). In each round both score the whole corpus, and a sample
of each one's high-confidence predictions is added to the other's training set as pseudo-labels.
Finally, both are calibrated and combined on held-out labelled rows.

See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998).
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, when, xxhash64

from marketmart.llm.fitting import Logistic, sigmoid
from marketmart.llm.labels import clean_labels, sample_labels
from marketmart.llm.quality_views import VIEWS, view_matrix
from marketmart.llm.workers import map_batches, prepare_workers
from marketmart.operators.frames import explode_records, record
from marketmart.operators.ranking import first_per_group, top_per_group


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. The first three bound the number of rows held in memory.

    Attributes:
        max_labelled: Maximum number of labelled rows to use; a quarter are held out for calibration.
        rounds: Number of pseudo-labelling rounds.
        labels_per_round: Pseudo-labels per view and round, stratified by the true class proportions.
        confidence: Minimum predicted class probability for a pseudo-label.
        penalty: Ridge penalty of each view's logistic regression.
    """

    max_labelled: int = 12_000
    rounds: int = 3
    labels_per_round: int = 600
    confidence: float = 0.9
    penalty: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and calibrations, their combination, and pseudo-label counts by source."""

    classifiers: Mapping[str, Logistic]
    calibrations: Mapping[str, Logistic]
    combination: Logistic
    labels_given: Mapping[str, int]


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit on materialized ``document_views`` and (doc_id, label) rows, where 1 means high quality.

    With no labels, the model scores every document 0.5.
    """
    sample = sample_labels(clean_labels(labels), views, config.max_labelled)
    labelled = first_per_group(
        views.join(broadcast(sample), "doc_id"), ["doc_id"], list(VIEWS)
    )
    seed_set = labelled.select("doc_id", *VIEWS, "label").toArrow().sort_by("doc_id")
    is_holdout = np.arange(len(seed_set)) % 4 == 3
    train_sets = {view: seed_set.filter(~is_holdout) for view in VIEWS}
    classifiers = _fit_views(train_sets, config.penalty)

    used_id_arrays = [seed_set["doc_id"]]
    pseudo_label_counts = dict.fromkeys(VIEWS, 0)
    positive_rate = pc.mean(seed_set["label"]).as_py()
    for _ in range(config.rounds if len(seed_set) else 0):
        used_ids = views.sparkSession.createDataFrame(
            pa.concat_tables(pa.table({"doc_id": ids}) for ids in used_id_arrays)
        )
        unlabelled = views.join(broadcast(used_ids), "doc_id", "left_anti")
        pseudo_labels = _sample_pseudo_labels(
            unlabelled, classifiers, positive_rate, config
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS)):
            new_examples = pseudo_labels.filter(pc.field("teacher") == teacher).select(
                seed_set.column_names
            )
            train_sets[student] = pa.concat_tables(
                [train_sets[student], new_examples.cast(seed_set.schema)]
            )
            pseudo_label_counts[teacher] += len(new_examples)
        used_id_arrays.append(pseudo_labels["doc_id"])
        classifiers = _fit_views(train_sets, config.penalty)
    return QualityModel(
        classifiers,
        *_calibrate(classifiers, seed_set.filter(is_holdout)),
        pseudo_label_counts,
    )


def score_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Predict each document's probability of being high quality, per view and combined (``score``).

    ``kept`` is true when the combined score is at least 0.5.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = _calibrated_logits(batch, model.classifiers, model.calibrations)
            view_scores = {
                f"{view}_score": sigmoid(logits[:, i]) for i, view in enumerate(VIEWS)
            }
            combined = sigmoid(model.combination.logits(logits))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": combined, **view_scores}
            )

    schema = "doc_id long, score double, " + ", ".join(
        f"{view}_score double" for view in VIEWS
    )
    return map_batches(views, score_batches, schema).withColumn(
        "kept", col("score") >= 0.5
    )


def _fit_views(
    train_sets: Mapping[str, pa.Table], penalty: float
) -> dict[str, Logistic]:
    return {
        view: Logistic.fit(
            view_matrix(rows[view], view), rows["label"].to_numpy(), penalty
        )
        for view, rows in train_sets.items()
    }


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Mapping[str, Logistic],
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Draw a hash-based sample of high-confidence predictions per ``teacher`` and ``label``."""
    prepare_workers(unlabelled.sparkSession)

    def score_view(view: str) -> Column:
        def predict_proba(vectors: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(classifiers[view].logits(view_matrix(vectors, view)))
            )

        return arrow_udf(predict_proba, "double")(view)

    probability = col("chance")
    predictions = (
        unlabelled.select(
            "*", explode_records(record(teacher=v, chance=score_view(v)) for v in VIEWS)
        )
        .filter(greatest(probability, 1 - probability) >= config.confidence)
        .withColumn("label", (probability >= 0.5).cast("int"))
    )
    n_positive, n_negative = (
        math.ceil(config.labels_per_round * rate)
        for rate in (positive_rate, 1 - positive_rate)
    )
    hash_order = [xxhash64("teacher", "doc_id", *VIEWS)]
    ranked = top_per_group(
        predictions,
        ["teacher", "label"],
        hash_order,
        max(n_positive, n_negative),
        "rank",
    )
    pseudo_labels = ranked.filter(
        col("rank") <= when(col("label") == 1, n_positive).otherwise(n_negative)
    )
    return pseudo_labels.toArrow().sort_by(
        [(name, "ascending") for name in ("teacher", "label", "rank")]
    )


def _calibrate(
    classifiers: Mapping[str, Logistic], holdout: pa.Table
) -> tuple[dict[str, Logistic], Logistic]:
    """Fit per-view Platt scaling and combination weights; with few rows both stay near the prior."""
    labels = holdout["label"].to_numpy()
    calibrations = {
        view: Logistic.fit(
            classifier.logits(view_matrix(holdout[view], view))[:, None],
            labels,
            1,
            prior=1,
        )
        for view, classifier in classifiers.items()
    }
    logits = _calibrated_logits(holdout, classifiers, calibrations)
    return calibrations, Logistic.fit(logits, labels, 1, prior=1 / len(VIEWS))


def _calibrated_logits(
    rows: pa.Table | pa.RecordBatch,
    classifiers: Mapping[str, Logistic],
    calibrations: Mapping[str, Logistic],
) -> np.ndarray:
    raw_logits = {
        view: classifiers[view].logits(view_matrix(rows[view], view)) for view in VIEWS
    }
    return np.column_stack(
        [calibrations[view].logits(raw_logits[view][:, None]) for view in VIEWS]
    )
