"""A toxicity classifier using mean-pooled subword embeddings and a linear softmax layer.

The embeddings and softmax layer are trained jointly. An out-of-vocabulary word, such as a new
misspelling of an insult, is scored by the character n-grams it shares with known words.

Only a few words in a toxic text are toxic, so an L1 (lasso) penalty keeps an embedding at zero
unless several texts support it. This prevents overfitting to the other words. The penalty alone
determines the active set size: training continues until no inactive subword's gradient exceeds it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from marketmart.llm.fitting import log_sum_exp, softmax
from marketmart.llm.labels import clean_labels, sample_labels
from marketmart.llm.subwords import BUCKETS, SubwordBags
from marketmart.llm.workers import make_text_udf, iter_text_slices
from marketmart.operators.frames import union_all
from marketmart.scratch import staged

# (vectors, weights, bias)
_Parameters = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and hyperparameters.

    Attributes:
        max_rows_per_class: Maximum number of texts sampled per label. Texts are never truncated.
        max_bytes_per_class: Maximum total size in bytes of the texts sampled per label.
        dimensions: Subword embedding dimension.
        subwords_per_stage: Each stage activates the subwords that best explain the residuals, up
            to this many or the current active set size, whichever is larger.
        epochs: Maximum number of gradient descent steps per stage.
        rate: Initial learning rate, adapted on later steps.
        sparsity: L1 penalty coefficient, scaled by the square root of the minority class size.
        chance_deviations: Minimum penalty, in standard deviations of a subword's gradient noise.
            Frequent subwords can have large gradients by chance alone.
    """

    max_rows_per_class: int = 3000
    max_bytes_per_class: int = 5 * 2**20
    dimensions: int = 8
    subwords_per_stage: int = 100
    epochs: int = 80
    rate: float = 0.1
    sparsity: float = 0.03
    chance_deviations: float = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the active hash ``buckets``, plus the softmax layer parameters."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Fit by minimising the L1-regularised cross-entropy.

        With no toxic examples, the model classifies every text as non-toxic.
        """
        bags = SubwordBags.of([chunk for _, chunk in iter_text_slices(texts)])
        trainer = _Trainer(bags, labels, config)
        trainer.add_subwords()
        trainer.descend()
        while trainer.add_subwords():
            trainer.descend()
        return cls(
            trainer.buckets,
            trainer.vectors * trainer.unit,
            trainer.weights,
            trainer.bias,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. An empty text has a zero mean embedding."""
        bags = SubwordBags.of([texts])
        logit_sums = _logit_sums(bags.only(self.buckets), self.vectors, self.weights)
        return softmax(logit_sums / bags.sizes()[:, None] + self.bias)[:, 1]


def _logit_sums(
    bags: SubwordBags, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the subword logits for each text.

    The linear layer commutes with mean pooling and is cheaper to apply first. Softmax depends
    only on the difference between the two logits, so the first is fixed at 0.
    """
    return np.outer(bags.sums(vectors @ (weights @ [-1, 1])), [0, 1])


class _Trainer:
    """Proximal gradient descent over a growing active set of subwords."""

    def __init__(self, bags: SubwordBags, labels: np.ndarray, config: TrainingConfig):
        self._bags = bags
        self._targets = np.eye(2)[labels]
        self._training = config
        bag_sizes = bags.sizes()
        # Scale embeddings by the median bag size so hyperparameters do not depend on text length.
        self.unit = np.median(bag_sizes) if len(bag_sizes) else 1
        self._shares = (self.unit / bag_sizes)[:, None]
        # Downweight short texts: they carry little signal, but their subwords have large pooling
        # weights and would dominate the gradient.
        self._trust = np.minimum(1 / self._shares, 1)
        self._penalty = config.sparsity * np.sqrt(max(self._targets.sum(0).min(), 1))
        self._noise = np.sqrt(
            bags.spread((self._trust * self._shares)[:, 0] ** 2, BUCKETS) + 1
        )
        self.buckets = np.empty(0, int)
        self.vectors = np.empty((0, config.dimensions))
        self.weights = np.random.default_rng(0).normal(0, 0.2, (config.dimensions, 2))
        # Initialise the bias to favour the non-toxic class.
        self.bias = np.array([2.0, -2.0])
        self._active = bags.only(self.buckets)
        self._penalties = np.empty((0, 1))
        self._rate = config.rate

    def add_subwords(self) -> bool:
        """Activate the top subwords whose gradient exceeds their penalty; return whether any do."""
        residuals = self._misfit(self.vectors, self.weights, self.bias)[1][:, 1:]
        centred = residuals - self._trust * residuals.sum() / max(self._trust.sum(), 1)
        abs_grads = np.abs(self._bags.spread((centred * self._shares)[:, 0], BUCKETS))
        abs_grads[self.buckets] = 0
        residual_std = np.sqrt(
            np.square(centred).sum() / max(np.square(self._trust).sum(), 1)
        )
        noise_floor = self._training.chance_deviations * residual_std * self._noise
        penalties = np.maximum(self._penalty, noise_floor)
        candidates = np.flatnonzero(abs_grads > penalties)
        ranking = np.argsort(
            -abs_grads[candidates] / self._noise[candidates], kind="stable"
        )
        selected = candidates[
            ranking[: max(self._training.subwords_per_stage, len(self.buckets))]
        ]
        self.buckets = np.append(self.buckets, selected)
        self.vectors = np.pad(self.vectors, ((0, len(selected)), (0, 0)))
        self._active, self._penalties = (
            self._bags.only(self.buckets),
            penalties[self.buckets, None],
        )
        return len(selected) > 0

    def descend(self) -> None:
        """Optimise with Nesterov momentum, restarting it whenever the regularised loss rises."""
        params = lookahead = self.vectors, self.weights, self.bias
        prev_loss, streak = np.inf, 0
        for _ in range(self._training.epochs):
            updated, loss = self._step(lookahead)
            streak = streak + 1 if loss <= prev_loss else 0
            lookahead = tuple(
                new + streak / (streak + 3) * (new - old)
                for new, old in zip(updated, params)
            )
            params, improvement, prev_loss = updated, prev_loss - loss, loss
            if streak > 5 and improvement < 1e-5 * loss:
                break
        self.vectors, self.weights, self.bias = params

    def _step(self, params: _Parameters) -> tuple[_Parameters, float]:
        """Take a proximal gradient step and return the new parameters and regularised loss.

        Updating many correlated subwords can overshoot, so a backtracking line search halves the
        step size until the sufficient decrease condition holds.
        """
        vectors, weights, _ = params
        loss, residuals = self._misfit(*params)
        # The residuals of the two classes differ only in sign.
        toxic_grads = self._active.spread(
            (residuals * self._shares)[:, 1], len(self.buckets)
        )
        logit_grads = np.outer(toxic_grads, [-1, 1])
        weight_diff = weights @ [-1, 1]
        grads = logit_grads @ weights.T, vectors.T @ logit_grads, residuals.sum(0)
        n_texts = max(len(residuals), 1)
        scales = self._noise[self.buckets, None] ** -2, 0.01 / n_texts, 1 / n_texts
        l1_grad = np.outer(
            np.sign(weight_diff) * (self._penalties * np.abs(vectors)).sum(0), [-1, 1]
        )
        self._rate *= 1.1
        while True:
            step_sizes = [self._rate * scale for scale in scales]
            updated = [
                old - step * grad for old, step, grad in zip(params, step_sizes, grads)
            ]
            shrinkage = step_sizes[0] * self._penalties * np.abs(weight_diff)
            updated[0] -= np.clip(updated[0], -shrinkage, shrinkage)
            updated[1] -= step_sizes[1] * l1_grad
            loss_bound = loss + sum(
                ((new - old) * (grad + (new - old) / (2 * step))).sum()
                for new, old, grad, step in zip(updated, params, grads, step_sizes)
            )
            new_loss, _ = self._misfit(*updated)
            if new_loss <= loss_bound + 1e-9:
                l1_penalty = (
                    self._penalties * np.abs(updated[0] * (updated[1] @ [-1, 1]))
                ).sum()
                return tuple(updated), new_loss + l1_penalty
            self._rate /= 2

    def _misfit(
        self, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the weighted cross-entropy and its gradient with respect to each text's logits."""
        logits = _logit_sums(self._active, vectors, weights) * self._shares + bias
        log_probs = logits - log_sum_exp(logits)[:, None]
        loss = -(self._trust * self._targets * log_probs).sum()
        return loss, self._trust * (np.exp(log_probs) - self._targets)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents that have a (doc_id, label) row in ``labels``."""
    labels = clean_labels(labels)
    sampled_labels_df = union_all(
        sample_labels(
            labels.filter(col("label") == label), documents, config.max_rows_per_class
        )
        for label in (0, 1)
    )
    texts_df = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
        .select("label", "text", xxhash64("text").alias("order"))
        .distinct()
    )
    with staged(texts_df, "toxicity-sample") as sample_df:
        text_sizes = sample_df.select("order", "label", octet_length("text")).collect()
        remaining_bytes = [config.max_bytes_per_class] * 2
        selected_keys = []
        for text_hash, label, n_bytes in sorted(text_sizes):
            if n_bytes <= remaining_bytes[label]:
                remaining_bytes[label] -= n_bytes
                selected_keys.append({"order": text_hash, "label": label})
        schema = pa.schema({"order": pa.int64(), "label": pa.int32()})
        keys_df = documents.sparkSession.createDataFrame(
            pa.Table.from_pylist(selected_keys, schema)
        )
        table = sample_df.join(broadcast(keys_df), schema.names).toArrow()
    table = table.sort_by([(name, "ascending") for name in schema.names])
    return ToxicityModel.fit(
        table["text"].combine_chunks(), table["label"].to_numpy(), config
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with a text-only ``score`` and ``predicted`` (1 if score >= 0.5)."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    score_col = make_text_udf(documents.sparkSession, score_texts, "double")(
        "text"
    ).alias("score")
    predicted_col = (col("score") >= 0.5).cast("int")
    return documents.select("doc_id", score_col).withColumn("predicted", predicted_col)
