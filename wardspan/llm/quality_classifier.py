"""Document quality scoring with a byte-level convolutional network over the full text."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardspan.llm.byte_cnn import (
    Adam,
    Convolution,
    Windows,
    split_into_windows,
    sample_training_set,
)
from wardspan.llm.text import (
    PackedTexts,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

FILTER_WIDTHS = (1, 2, 4, 6)
CHUNK_BYTES = 256
OVERLAP = 16
HIDDEN_UNITS = 16
TEXTS_PER_LABEL_IN_BATCH = 10
REPEAT_WINDOW_BYTES = 24
# This byte never occurs in valid UTF-8.
_REPEAT_MARKER = 0xFF


def mark_repeated_bytes(chunks: np.ndarray) -> np.ndarray:
    """Replace the last byte of each repeated 8-byte sequence with the repeat marker.

    A sequence is a repeat if it also occurred at most ``REPEAT_WINDOW_BYTES`` earlier. Convolution
    filters can't compare bytes with each other, so they would have to memorize every repetition.
    """
    is_repeat = np.zeros(chunks.shape, bool)
    for lag in range(1, REPEAT_WINDOW_BYTES + 1):
        matches = chunks[:, lag:] == chunks[:, :-lag]
        for step in (1, 2, 4):
            matches = matches[:, step:] & matches[:, :-step]
        is_repeat[:, -matches.shape[1] :] |= matches
    return np.where(is_repeat, _REPEAT_MARKER, chunks)


class QualityModel:
    """Classifier with max-pooled filters and a hidden layer per chunk, and one output per text.

    The logistic output takes the mean and max of each hidden unit over all chunks, so both
    document-wide defects and a single low-quality passage can lower the score.
    """

    def __init__(self, filters_per_width: int, rng: np.random.Generator) -> None:
        self.convolution = Convolution(FILTER_WIDTHS, filters_per_width, 8, rng)
        # Max pooling only passes gradients to the largest activation, so scale up the repeat
        # marker's initial embedding.
        self.convolution.embedding[_REPEAT_MARKER] *= 4
        n_filters = len(self.convolution.bias)
        self.hidden = (
            rng.standard_normal((n_filters, HIDDEN_UNITS), np.float32) / n_filters**0.5
        )
        self.hidden -= self.hidden.mean(axis=0)
        self.hidden_bias = np.full(HIDDEN_UNITS, 0.5, np.float32)
        self.weights = np.zeros(2 * HIDDEN_UNITS, np.float32)
        self.bias = np.zeros(1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        head_params = [self.hidden, self.hidden_bias, self.weights, self.bias]
        return [*self.convolution.parameters, *head_params]

    def forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return hidden activations per chunk, their mean and max per text, and the text scores."""
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        means = (
            np.add.reduceat(activations, offsets[:-1], dtype=float)
            / np.diff(offsets)[:, None]
        )
        pooled = np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])
        return (
            activations,
            pooled,
            0.5 + 0.5 * np.tanh(0.5 * (pooled @ self.weights + self.bias)),
        )

    def gradients(self, chunks: Windows, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the cross-entropy loss, averaged over texts."""
        features, max_positions = self.convolution.features_and_places(chunks.data)
        activations, pooled, scores = self.forward(features, chunks.offsets)
        logit_grad = (scores - targets) / len(targets)
        text_ids = offsets_to_segment_ids(chunks.offsets)
        mean_weights, max_weights = np.split(self.weights, 2)
        is_max = activations == pooled[text_ids, HIDDEN_UNITS:]
        n_ties = np.add.reduceat(is_max, chunks.offsets[:-1], dtype=int)
        chunk_weights = (
            mean_weights / np.diff(chunks.offsets)[text_ids, None]
            + max_weights * is_max / n_ties[text_ids]
        )
        hidden_grad = logit_grad[text_ids, None] * chunk_weights * (activations > 0)
        feature_grad = hidden_grad @ self.hidden.T * (features > 0)
        return [
            *self.convolution.gradients(chunks.data, max_positions, feature_grad),
            features.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ pooled,
            logit_grad.sum(keepdims=True),
        ]

    def predict(self, texts: PackedTexts) -> pa.Array:
        """Return the probability that each text is high quality."""
        chunks, offsets = split_into_windows(texts, CHUNK_BYTES, OVERLAP)
        return pa.array(
            self.forward(
                self.convolution.features(mark_repeated_bytes(chunks)), offsets
            )[-1]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 32 << 20,
    filters_per_width: int = 12,
    steps: int = 400,
) -> QualityModel:
    """Train a model on ``labels``, a table of ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Training uses a sample of at most ``max_texts`` whole texts, totalling at most ``max_bytes``.
    Other labels and nulls are ignored, and a text with both labels counts in both classes. Unless
    both classes are present, every text scores the smoothed fraction of good labels, which is 0.5
    when there are no labels.
    """
    binary_labels = labels.filter(col("label").isin(0, 1))
    sample = sample_training_set(
        docs, binary_labels, CHUNK_BYTES, OVERLAP, max_texts, max_bytes
    )
    rng = np.random.default_rng(0)
    model = QualityModel(filters_per_width, rng)
    if len(sample.texts) == 2:
        optimiser = Adam(model.parameters, 0.015, steps)
        targets = np.repeat([0, 1], TEXTS_PER_LABEL_IN_BATCH)
        for _ in range(steps):
            pools = (sample.texts[label] for label in targets)
            texts = [pool[rng.integers(len(pool))] for pool in pools]
            chunks = Windows(
                mark_repeated_bytes(np.concatenate(texts)),
                lengths_to_offsets([*map(len, texts)]),
            )
            optimiser.step(model.gradients(chunks, targets))
    # Batches are class-balanced, so add the prior log-odds to restore the true class ratio.
    model.bias += math.log(
        (sample.counts.get(1, 0) + 1) / (sample.counts.get(0, 0) + 1)
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 to each row, based only on its full, untruncated text.

    Null text is scored as an empty string, duplicate rows are each scored, and empty input produces
    no rows.
    """
    return docs.withColumn("score", map_texts(model.predict, "double"))
