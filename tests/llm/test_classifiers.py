"""Tests for the byte-level language and quality CNNs: numerical checks and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_and_check_passthrough,
    documents,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from wardspan.llm import queries
from wardspan.llm.byte_cnn import Convolution, split_into_windows, sample_training_set
from wardspan.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from wardspan.llm.quality_classifier import (
    QualityModel,
    mark_repeated_bytes,
    score_quality,
    train_quality_model,
)
from wardspan.operators.frames import small_frame
from wardspan.session import run_concurrently


def make_labels_df(spark, rows):
    return small_frame(spark, rows, "doc_id long, label int")


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate low-quality text: symbol noise, uppercase exclamations, or one repeated word."""
    words = generate_text(seed, n_words).split()
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join([words[1]] * n_words),
    )
    return variants[seed % 3]


def assert_gradients(model, loss_fn, gradients) -> None:
    """Check each parameter array's largest-magnitude gradient against a finite difference."""
    for param, gradient in zip(model.parameters, gradients):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = loss_fn()
        param[index] += 1e-3
        assert (loss_fn() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        param[index] -= 1e-3


def test_windows_cover_all_bytes_without_crossing_text_boundaries():
    data, offsets = split_into_windows(make_texts("", "abc", "abcdefghij"), 6, 2)
    assert offsets.tolist() == [0, 1, 2, 5]
    assert list(map(bytes, data)) == [
        bytes(6),
        b"abc\0\0\0",
        b"abcdef",
        b"efghij",
        b"ghij\0\0",
    ]


def test_marks_only_repeated_byte_sequences():
    texts = b"so so so so so, and so on and on.", b"no run of eight bytes comes twice"
    marked = mark_repeated_bytes(np.array([list(text) for text in texts], np.uint8))
    assert list(map(bytes, marked)) == [
        b"so so so s\xff\xff\xff\xff, and so on and on.",
        texts[1],
    ]


def test_convolution_matches_reference():
    rng = np.random.default_rng(1)
    layer = Convolution((1, 3), 1, 4, rng)
    windows = rng.integers(256, size=(300, 20), dtype=np.uint8)
    expected = [
        [
            max(
                layer.embedding[window[i : i + width]].ravel()
                @ layer.kernel[: 4 * width, channel]
                for i in range(18)
            )
            for channel, width in enumerate((1, 3))
        ]
        for window in windows
    ]
    assert np.allclose(
        layer.features(windows), np.maximum(expected + layer.bias, 0), atol=1e-5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    chunks = split_into_windows(
        make_texts(
            generate_text(1, 30),
            generate_text(2, 9, "cc"),
            generate_corrupted_text(3, 20),
        ),
        40,
        8,
    )
    quality_model = QualityModel(3, rng)
    quality_labels = np.array([1, 1, 0])
    quality_model.weights += 0.3 * rng.standard_normal(quality_model.weights.shape)
    lang_model = LanguageModel(["a", "b"], 3, rng)
    lang_labels = np.arange(len(chunks.data)) % 2
    lang_model.weights += 0.3 * rng.standard_normal(lang_model.weights.shape)

    def quality_loss() -> float:
        scores = quality_model.forward(
            quality_model.convolution.features(chunks.data), chunks.offsets
        )[-1]
        return -np.log(np.where(quality_labels, scores, 1 - scores)).mean()

    def language_loss() -> float:
        probs = lang_model.probabilities(lang_model.convolution.features(chunks.data))
        return -np.log(
            probs[np.arange(len(lang_labels)), lang_labels], dtype=float
        ).mean()

    assert_gradients(
        quality_model, quality_loss, quality_model.gradients(chunks, quality_labels)
    )
    assert_gradients(
        lang_model, language_loss, lang_model.gradients(chunks.data, lang_labels)
    )


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = documents(
        spark, [(n, generate_text(n, 100)) for n in [*range(500), *[7] * 50]]
    )
    labels_df = make_labels_df(
        spark, [*((n, int(n < 3)) for n in range(500)), (None, 2), (9, None)]
    )
    sample = sample_training_set(docs, labels_df, 32, 4, max_texts=20, max_bytes=10**6)
    assert sample.counts == {0: 497, 1: 3}
    assert len(sample.texts[1]) == 3 and 5 < len(sample.texts[0]) <= 17


def test_byte_limit_reduces_sample_size_without_truncating_texts(spark):
    texts = [generate_text(n, 50_000 if n % 2 else 500) for n in range(12)]
    labels_df = make_labels_df(spark, [(n, 0) for n in range(12)])
    sample = sample_training_set(
        documents(spark, enumerate(texts)), labels_df, 32, 4, 100, 14_000
    )
    full_texts = {
        split_into_windows(make_texts(text), 32, 4).data.tobytes() for text in texts
    }
    assert (
        len(sample.texts[0]) == 4
        and {text.tobytes() for text in sample.texts[0]} <= full_texts
    )


def reference_windows(text: str, length: int, overlap: int) -> list[bytes]:
    data, stride = text.encode(), length - overlap
    starts = [*range(0, len(data) - stride, stride), max(len(data) - stride, 0)]
    return [data[start : start + length].ljust(length, b"\0") for start in starts]


def reference_max_pool(layer: Convolution, window: bytes) -> np.ndarray:
    patches = (
        list(window[i : i + layer.width]) for i in range(len(window) - layer.width + 1)
    )
    responses = [layer.embedding[patch].ravel() @ layer.kernel for patch in patches]
    return np.maximum(np.max(responses, axis=0) + layer.bias, 0)


def language_by_loop(model: LanguageModel, text: str) -> tuple[str, float]:
    votes = np.zeros(len(model.languages))
    for window in reference_windows(text, 128, 4):
        exp_logits = np.exp(
            reference_max_pool(model.convolution, window) @ model.weights + model.bias
        )
        votes += (
            exp_logits
            / exp_logits.sum()
            * sum(byte > 127 or chr(byte).isalpha() for byte in window)
        )
    return model.languages[votes.argmax()], votes.max() / votes.sum()


def quality_by_loop(model: QualityModel, text: str) -> tuple[float, int]:
    activations = []
    for chunk in reference_windows(text, 256, 16):
        marked = bytes(
            (
                0xFF
                if i > 7 and chunk[i - 7 : i + 1] in chunk[max(i - 31, 0) : i]
                else byte
            )
            for i, byte in enumerate(chunk)
        )
        hidden = (
            reference_max_pool(model.convolution, marked) @ model.hidden
            + model.hidden_bias
        )
        activations.append(np.maximum(hidden, 0))
    logit = (
        np.append(np.mean(activations, axis=0), np.max(activations, axis=0))
        @ model.weights
        + model.bias[0]
    )
    score = 1 / (1 + np.exp(-logit))
    return score, int(score >= 0.3)


@pytest.mark.parametrize(
    ("job", "train", "by_loop", "table", "label", "fold"),
    [
        (
            "document_languages",
            "train_language_model",
            language_by_loop,
            "documents",
            "lang",
            3,
        ),
        (
            "quality_scores",
            "train_quality_model",
            quality_by_loop,
            "labels",
            "quality",
            5,
        ),
    ],
)
def test_job_matches_reference_without_label_leakage(
    spark, data_dir, tmp_path, monkeypatch, job, train, by_loop, table, label, fold
):
    source_dir = data_dir / "sf0.001"
    models = []
    original_train = getattr(queries, train)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet")
        for name in ("documents", "labels")
    }
    rows = tables[table].to_pylist()
    for row in rows:
        if zlib.crc32(b"%d" % row["doc_id"]) % fold == (label == "lang"):
            row[label] = "changed" if label == "lang" else 1 - row[label]
    for name, arrow_table in (tables | {table: pa.Table.from_pylist(rows)}).items():
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")

    def train_and_capture_model(*args):
        models.append(original_train(*args))
        return models[-1]

    def run_job(input_dir) -> list:
        return getattr(queries, job)(spark, input_dir).orderBy("doc_id").collect()

    monkeypatch.setattr(queries, train, train_and_capture_model)
    actual, relabeled_result = run_concurrently(
        spark, lambda: run_job(source_dir), lambda: run_job(tmp_path)
    )
    assert actual == relabeled_result
    for row, text in zip(
        actual, tables["documents"].sort_by("doc_id")["text"], strict=True
    ):
        assert row[2:] == pytest.approx(by_loop(models[0], text.as_py()), abs=1e-4)


def test_identifies_language_of_held_out_and_edge_case_texts(spark):
    rows = [
        (n, generate_text(n, 4 + n % 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 100)
    ]
    edge_case_rows = [
        (400, None, "aa"),
        (401, "123", "digits"),
        (402, generate_text(1, 9), None),
        (None, "x", "y"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows[:150] + edge_case_rows + rows[:2])
    )
    model = train_language_model(docs, steps=120)
    assert model.languages == [*SYLLABLES]

    mixed_language_row = (
        500,
        f"{generate_text(1, 2000, 'aa')} {generate_text(2, 30_000, 'bb')}",
        "bb",
    )
    undetermined_rows = [
        (None, text, "und") for text in (None, "", " \n", "12 + 3 🙂", None)
    ]
    held_out_df = documents(
        spark, [*rows[150:], mixed_language_row, *undetermined_rows]
    ).withColumn("score", lit("x"))
    actual = collect_and_check_passthrough(
        identify_language(with_conflicting_columns(held_out_df), model)
    )
    assert len(actual) == 156 and all(row.lang_pred == row.lang for row in actual)
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1 for row in actual
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_language_id_handles_empty_training_set_and_ties(spark):
    docs = documents(spark, [(1, "some text")])
    tied_model = LanguageModel(["aa", "bb"], 2, np.random.default_rng(0))
    for model, expected in (train_language_model(docs.limit(0)), ("und", 0)), (
        tied_model,
        ("aa", 0.5),
    ):
        assert (
            identify_language(docs, model).select("lang_pred", "score").first()
            == expected
        )


def test_scores_quality_of_held_out_and_edge_case_texts(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 30 + n % 90)
                if n % 4
                else generate_corrupted_text(n, 30 + n % 90)
            ),
        )
        for n in range(500)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(350)),
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = train_quality_model(docs, make_labels_df(spark, labels), steps=200)
    held_out_rows = collect_and_check_passthrough(
        score_quality(docs.filter("doc_id >= 350"), model)
    )
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 4 > 0) for row in held_out_rows])
        >= 0.97
    )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        f"{generate_text(1, 3000)} {generate_corrupted_text(3, 27_000)}",
        EDGE_CASE_TEXTS[3],
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    scores = [row.score for row in scored_df.collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[3] == pytest.approx(
        scores[-1]
    )
    assert scores[-2] < 0.3 < scores[-3]
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs = documents(spark, [(1, "some text"), (2, None)])
    scored_df = score_quality(
        docs, train_quality_model(docs, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 2)
