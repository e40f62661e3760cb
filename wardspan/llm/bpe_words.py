"""Pre-tokenize texts into words for byte-level BPE. Merges never cross word boundaries."""

import numpy as np
import pyarrow as pa
import regex

from wardspan.llm.text import PackedTexts, to_list_array

# The split pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = rb"'(?:s|t|re|ve|m|ll|d)"
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITESPACE_CLASS = 1


def split_by_pattern(texts: PackedTexts, pattern: str) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8 bytes."""
    if pattern == SPLIT_PATTERN and _is_utf8(texts):
        word_offsets = _find_default_split_offsets(texts).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return to_list_array(word_offsets.searchsorted(texts.offsets), words)
    matches = [
        regex.findall(pattern, text.decode(errors="replace")) for text in texts.each()
    ]
    return pa.array(matches, pa.list_(pa.binary()))


def _is_utf8(texts: PackedTexts) -> bool:
    return len(texts.data.decode(errors="ignore").encode()) == len(texts.data)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    chars = "".join(map(chr, code_points))
    return np.array(
        [match.lastindex for match in regex.finditer(_CHAR_CLASS_PATTERN, chars)],
        np.uint8,
    )


def _find_default_split_offsets(texts: PackedTexts) -> np.ndarray:
    """Find the byte offsets of ``SPLIT_PATTERN`` matches, several times faster than the regex.

    Matches are runs of a single character class, except around whitespace and contractions.
    """
    data = np.frombuffer(texts.data, np.uint8)
    char_class = _classify_code_points(np.arange(256)).take(data)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_class[non_ascii] = np.repeat(
        _classify_code_points(distinct)[inverse],
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )

    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= char_class[1:] != char_class[:-1]

    # The last whitespace character before a run is its own word, unless it is a space, in which
    # case it becomes the run's prefix.
    run_starts = 1 + np.flatnonzero(
        (char_class[:-1] == _WHITESPACE_CLASS)
        & (is_word_boundary & ~is_text_boundary)[1:-1]
    )
    last_whitespace = run_starts - 1
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_word_boundary[last_whitespace] = True
    is_word_boundary[run_starts] = data[last_whitespace] != ord(" ")

    for match in regex.finditer(_CONTRACTIONS, texts.data):
        start, end = match.span()
        if is_word_boundary[start] and not (
            is_text_boundary[start + 1] or is_text_boundary[end - 1]
        ):
            is_word_boundary[start + 1], is_word_boundary[end] = False, True
    return np.flatnonzero(is_word_boundary)
