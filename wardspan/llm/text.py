"""Vectorised tokenisation and word shingling for batches of texts, using flat numpy arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

# Bytes of text a task processes at a time. Intermediate arrays are many times larger than the text.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Tokenisation modes, as byte translation tables that map every separator to a space.
EXACT_WORDS = _make_separator_table(WHITE_SPACE)
LOWER_WORDS = EXACT_WORDS.lower()
LOWER_ALPHANUMERIC_WORDS = _make_separator_table(PUNCTUATION).lower()


class PackedTexts(NamedTuple):
    """Concatenated UTF-8 texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    def each(self) -> Iterator[bytes]:
        """Iterate over the individual texts."""
        bounds = self.offsets.tolist()
        return (self.data[start:end] for start, end in zip(bounds, bounds[1:]))


class Words(NamedTuple):
    """Word byte ranges and 64-bit hashes. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Split ``values`` into one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_texts(texts: pa.Array) -> PackedTexts:
    """Convert a binary array, which must not contain nulls, to ``PackedTexts``."""
    _, offsets, data = (large_array := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return PackedTexts(
        bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
    )


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, PackedTexts]]:
    """Yield (row slice, packed texts) chunks of about ``SLICE_BYTES``, never splitting a text."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // SLICE_BYTES
    )
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield slice(start, end), pack_texts(texts[start:end])


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def map_texts(
    func: Callable[[PackedTexts], pa.Array],
    return_type: str,
    data: Column | None = None,
) -> Column:
    """Apply ``func`` to slices of texts in an Arrow UDF, producing a ``return_type`` column.

    ``func`` must return one value per text. ``data`` must be a non-null binary column, and defaults
    to the bytes of the ``text`` column.
    """

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield func(texts)

    # Mark the UDF nondeterministic, or a filter on its result would make Spark evaluate it twice.
    return map_slices.asNondeterministic()(to_utf8_bytes() if data is None else data)


def split_words(texts: PackedTexts, translation: bytes) -> Words:
    """Tokenise every text using one of the byte translation tables above."""
    in_word = np.pad(
        np.frombuffer(texts.data.translate(translation), np.uint8) != ord(" "), 1
    )
    is_text_boundary = np.zeros(len(in_word) - 1, bool)
    is_text_boundary[texts.offsets] = True
    starts = np.flatnonzero(in_word[1:] & (is_text_boundary | ~in_word[:-1]))
    ends = np.flatnonzero(in_word[:-1] & (is_text_boundary | ~in_word[1:]))

    separators = bytes(code for code in range(256) if translation[code] == ord(" "))
    buffers = lengths_to_offsets(ends - starts), texts.data.translate(
        translation, separators
    )
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return Words(
        starts,
        ends,
        hashes[encoded.indices.to_numpy()],
        starts.searchsorted(texts.offsets),
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit values, so that combining hashes is order-sensitive."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def shingle_hashes(
    words: Words, size: int, short_texts: bool = False
) -> tuple[np.ndarray, ...]:
    """Return the first word index, text index and hash of each ``size``-word shingle, in order.

    With ``short_texts``, a non-empty text of fewer words yields one shingle of all its words.
    """
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - size + 1, (lengths > 0) & short_texts)
    starts = expand_ranges(words.offsets[:-1], counts)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
    # Insert zeros after each text to pad short shingles to full size.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], size - 1), 0)
    hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for step in range(size):
        hashes = mix_hashes(hashes) + padded[step : step + len(hashes)]
    return starts, text_idx, hashes[starts + text_idx * (size - 1)]
