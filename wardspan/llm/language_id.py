"""Language identification with a small convolutional network over byte windows."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from wardspan.llm.byte_cnn import (
    Adam,
    Convolution,
    split_into_windows,
    sample_training_set,
)
from wardspan.llm.frames import with_struct_fields
from wardspan.llm.text import PackedTexts, map_texts

UNDETERMINED = "und"
FILTER_WIDTHS = (2, 3, 4, 5)
WINDOW_BYTES = 128
OVERLAP = max(FILTER_WIDTHS) - 1
BATCH_WINDOWS = 96

_LETTER_BYTES = np.array(
    [code > 127 or chr(code) in string.ascii_letters for code in range(256)]
)


class LanguageModel:
    """CNN with several filter widths, per-window max pooling and a softmax over ``languages``."""

    def __init__(
        self, languages: list[str], filters_per_width: int, rng: np.random.Generator
    ) -> None:
        self.languages = languages
        self.convolution = Convolution(FILTER_WIDTHS, filters_per_width, 12, rng)
        self.weights = np.zeros(
            (len(self.convolution.bias), len(languages)), np.float32
        )
        self.bias = np.zeros(len(languages), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """Trainable parameters, in the same order as ``gradients``."""
        return [*self.convolution.parameters, self.weights, self.bias]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window's features."""
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over ``windows``."""
        features, argmax_positions = self.convolution.features_and_places(windows)
        logit_grads = self.probabilities(features)
        logit_grads[np.arange(len(targets)), targets] -= 1
        logit_grads /= len(targets)
        feature_grads = logit_grads @ self.weights.T * (features > 0)
        conv_grads = self.convolution.gradients(
            windows, argmax_positions, feature_grads
        )
        return [*conv_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def predict(self, texts: PackedTexts) -> pa.Array:
        """Predict each text's language from mean window probabilities, weighted by letter count."""
        windows, offsets = split_into_windows(texts, WINDOW_BYTES, OVERLAP)
        letter_counts = _LETTER_BYTES[windows].sum(axis=1, keepdims=True) + 1e-6
        weighted_probs = (
            self.probabilities(self.convolution.features(windows)) * letter_counts
        )
        totals = np.add.reduceat(weighted_probs, offsets[:-1])
        predictions = pa.array(self.languages).take(totals.argmax(axis=1))
        scores = totals.max(axis=1) / totals.sum(axis=1)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    max_texts: int = 8000,
    max_bytes: int = 32 << 20,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` labels of ``docs``, weighting languages equally.

    Samples up to ``max_texts`` complete texts, totalling at most ``max_bytes``. Languages whose
    sampled texts contain no letters are skipped. Empty input yields a model with no languages.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_training_set(
        docs, labels, WINDOW_BYTES, OVERLAP, max_texts, max_bytes
    )
    windows_by_lang = {
        lang: np.concatenate(texts) for lang, texts in sample.texts.items()
    }
    windows_by_lang = {
        lang: rows[_LETTER_BYTES[rows].any(axis=1)]
        for lang, rows in windows_by_lang.items()
    }
    windows_by_lang = {
        lang: rows for lang, rows in windows_by_lang.items() if len(rows)
    }
    rng = np.random.default_rng(0)
    model = LanguageModel(list(windows_by_lang), filters_per_width, rng)
    if len(windows_by_lang) < 2:
        return model

    all_windows = np.concatenate(list(windows_by_lang.values()))
    offsets = np.cumsum([0, *map(len, windows_by_lang.values())])
    optimiser = Adam(model.parameters, 0.02, steps)
    for _ in range(steps):
        targets = rng.integers(len(windows_by_lang), size=BATCH_WINDOWS)
        windows = all_windows[rng.integers(offsets[targets], offsets[targets + 1])]
        # Truncate about half the windows so the model learns to classify texts of a few words.
        lengths = rng.integers(4, 2 * WINDOW_BYTES, (BATCH_WINDOWS, 1))
        optimiser.step(
            model.gradients(windows * (np.arange(WINDOW_BYTES) < lengths), targets)
        )
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name. Duplicate rows are preserved, and empty input
    returns no rows.
    """
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    result = unknown
    if model.languages:
        prediction = map_texts(model.predict, "lang_pred string, score double")
        result = when(col("text").rlike(r"\p{L}"), prediction).otherwise(unknown)
    return with_struct_fields(docs, result, ["lang_pred", "score"])
