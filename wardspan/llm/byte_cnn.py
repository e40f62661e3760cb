"""A NumPy byte-level CNN with max pooling, plus training utilities."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from wardspan.llm.text import (
    PackedTexts,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_texts,
    to_utf8_bytes,
)
from wardspan.operators.frames import small_frame
from wardspan.sources.scratch import materialize, delete_materialized

# Convolve windows in batches of about this many bytes so the activations fit in the CPU cache.
BATCH_BYTES = 4096
MAX_LABELS = 1000
_SAMPLING_BUCKETS = 1 << 40


class Windows(NamedTuple):
    """A byte matrix with one row per window. Text ``i`` spans rows ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray


def split_into_windows(texts: PackedTexts, length: int, overlap: int) -> Windows:
    """Split each text into windows of ``length`` bytes that overlap by at least ``overlap`` bytes.

    The last window ends with ``overlap`` bytes of zero padding so filters also cover the end of the
    text. A short or empty text produces a single zero-padded window.
    """
    stride = length - overlap
    text_lengths = np.diff(texts.offsets)
    window_counts = np.maximum(-(-text_lengths // stride), 1)
    offsets = lengths_to_offsets(window_counts)
    text_idx = offsets_to_segment_ids(offsets)
    window_idx = expand_ranges(np.zeros_like(window_counts), window_counts)
    starts = np.minimum(
        window_idx * stride, np.maximum(text_lengths[text_idx] - stride, 0)
    )
    padded = np.frombuffer(texts.data + bytes(length), np.uint8)
    data = sliding_window_view(padded, length)[texts.offsets[text_idx] + starts]
    remaining_bytes = text_lengths[text_idx] - starts
    needs_padding = remaining_bytes < length
    data[needs_padding] *= np.arange(length) < remaining_bytes[needs_padding, None]
    return Windows(data, offsets)


class Convolution:
    """Byte embeddings followed by filters of several widths and max pooling over each window.

    Filters are zero-padded to the maximum width so one matrix multiplication applies them all.
    """

    def __init__(
        self,
        widths: Sequence[int],
        filters_per_width: int,
        dimensions: int,
        rng: np.random.Generator,
    ) -> None:
        self.width = max(widths)
        fan_in = np.repeat(widths, filters_per_width) * dimensions
        self.mask = np.arange(self.width * dimensions)[:, None] < fan_in
        self.embedding = rng.standard_normal((256, dimensions), np.float32)
        self.kernel = np.float32(
            rng.standard_normal(self.mask.shape) * self.mask / fan_in**0.5
        )
        self.bias = np.full(len(fan_in), -1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [self.embedding, self.kernel, self.bias]

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Return the max-pooled ReLU activation of each filter for each window."""
        pooled = [activations.max(axis=0) for activations in self._responses(windows)]
        return np.maximum(np.concatenate(pooled) + self.bias, 0)

    def features_and_places(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``features`` and their argmax positions within each window."""
        pooled, max_indices = [], []
        for activations in self._responses(windows):
            pooled.append(activations.max(axis=0))
            positions = np.arange(len(activations), dtype=np.uint16)[:, None, None]
            max_indices.append(((activations == pooled[-1]) * positions).max(axis=0))
        return np.maximum(np.concatenate(pooled) + self.bias, 0), np.concatenate(
            max_indices
        )

    def gradients(
        self, windows: np.ndarray, max_indices: np.ndarray, grad_output: np.ndarray
    ) -> list:
        """Return the gradients of the loss with respect to ``parameters``.

        ``grad_output`` is the gradient with respect to the features and must be 0 for inactive ones.
        """
        rows = np.arange(len(windows))[:, None]
        max_patches = sliding_window_view(windows, self.width, axis=1)[
            rows, max_indices
        ]
        # Summing the gradient by filter, position and byte leaves only two small matrix products.
        num_filters = self.kernel.shape[1]
        width = self.width
        bins = (
            np.arange(num_filters * width).reshape(num_filters, width) * 256
            + max_patches
        )
        grad_sums = np.bincount(
            bins.ravel(),
            np.repeat(grad_output.ravel(), width),
            num_filters * width * 256,
        )
        grad_sums = np.float32(grad_sums).reshape(-1, 256)
        grad_kernel = (grad_sums @ self.embedding).reshape(
            num_filters, -1
        ).T * self.mask
        return [
            grad_sums.T @ self.kernel.T.reshape(num_filters * width, -1),
            grad_kernel,
            grad_output.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray):
        """Yield the convolution output for each batch, with shape (position, window, filter)."""
        dimensions = self.embedding.shape[1]
        batch_size = max(BATCH_BYTES // windows.shape[1], 1)
        for start in range(0, len(windows), batch_size):
            batch = windows[start : start + batch_size]
            embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
            patches = sliding_window_view(embedded, len(self.kernel), axis=1)[
                :, ::dimensions
            ]
            yield patches.swapaxes(0, 1) @ self.kernel


class Adam:
    """Adam optimizer with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        rate *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        param_states = zip(self.parameters, self.means, self.squares, gradients)
        for param, first_moment, second_moment, grad in param_states:
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


class TrainingSet(NamedTuple):
    """Sampled texts (as window matrices) and full-dataset counts, both keyed by label."""

    texts: dict[object, list[np.ndarray]]
    counts: dict[object, int]


def sample_training_set(
    docs: DataFrame,
    labels: DataFrame,
    length: int,
    overlap: int,
    max_texts: int,
    max_bytes: int,
) -> TrainingSet:
    """Collect a label-balanced sample of at most ``max_texts`` texts and ``max_bytes`` total bytes.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. Sampling
    uses a hash of ``doc_id``, so it is deterministic. Texts that exceed the remaining byte budget
    are skipped, never truncated.
    """
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    valid_labels = (
        labels.select("doc_id", "label").dropna().withColumn("lot", hash_bucket)
    )
    label_stats = valid_labels.groupBy("label").agg(
        count("*").alias("n"), F.min("lot").alias("first")
    )
    stats_rows = label_stats.take(MAX_LABELS + 1)
    if len(stats_rows) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")

    # Scaling the hash bucket by the label's count approximates the row's rank within that label.
    approx_rank = (col("lot") - col("first")) / _SAMPLING_BUCKETS * col("n")
    sampled_labels = (
        valid_labels.join(
            broadcast(
                docs.sparkSession.createDataFrame(stats_rows, label_stats.schema)
            ),
            "label",
        )
        .select("doc_id", "label", approx_rank.alias("turn"))
        .filter(col("turn") <= max_texts)
        .distinct()
        .orderBy("turn", "doc_id", "label")
        .limit(max_texts)
    )
    utf8_docs = docs.select("doc_id", to_utf8_bytes().alias("text"))
    candidates = materialize(
        utf8_docs.join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumn("ticket", xxhash64("doc_id", col("label").cast("string"), "text"))
    )
    sizes = candidates.select("turn", "ticket", F.length("text")).orderBy(
        "turn", "ticket"
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for _, row_hash, size in sizes.take(max_texts):
        if size <= remaining_bytes:
            selected_hashes.append((row_hash,))
            remaining_bytes -= size
    selected = small_frame(docs.sparkSession, selected_hashes, "ticket long")
    sample = candidates.join(broadcast(selected), "ticket").toArrow().sort_by("ticket")
    delete_materialized(candidates)

    texts_by_label: dict[object, list[np.ndarray]] = {}
    data, offsets = split_into_windows(
        pack_texts(sample["text"].combine_chunks()), length, overlap
    )
    for label, windows in zip(sample["label"].to_pylist(), np.split(data, offsets[1:])):
        texts_by_label.setdefault(label, []).append(windows)
    return TrainingSet(
        dict(sorted(texts_by_label.items())), {row.label: row.n for row in stats_rows}
    )
