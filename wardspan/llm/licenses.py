"""Detect license notices using MinHash LSH for retrieval and shingle containment for verification.

Templates are split into chunks of a few word bigrams. Texts are scanned with sliding windows of
twice the chunk length and 50% overlap, so any occurrence of a chunk falls within one window. This
gives a lower bound on their Jaccard similarity, which determines the number of LSH bands.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from wardspan.llm.license_templates import TEMPLATES
from wardspan.llm.text import (
    LOWER_ALPHANUMERIC_WORDS,
    PackedTexts,
    expand_ranges,
    map_texts,
    lengths_to_offsets,
    pack_texts,
    shingle_hashes,
    split_words,
)

SHINGLE_WORDS = 2
CHUNK_SHINGLES = 8
BAND_ROWS = 2
# Maximum ratio of match length to template length, to allow for inserted words.
MAX_SPAN_RATIO = 1.25

_PADDING_HASH = np.uint32(0x9E3779B9)
_MATCH_FIELDS = {
    "license": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "containment": pa.float64(),
}


def required_band_count(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_ROWS)))


def _min_required_count(fraction: float, total: int) -> int:
    return max(math.ceil(fraction * total - 1e-9), 1)


def _hash_shingles(*phrases: str) -> np.ndarray:
    words = split_words(
        pack_texts(pa.array(phrases, pa.string())), LOWER_ALPHANUMERIC_WORDS
    )
    return shingle_hashes(words, SHINGLE_WORDS)[-1]


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray
    required: frozenset[int]
    reach: int


class _Match(NamedTuple):
    containment: float
    evidence: int
    first: int
    last: int
    license: str


class _BandIndex:
    """MinHash LSH index of template chunks with shingle counts in ``(stride / 2, stride]``."""

    def __init__(
        self,
        stride: int,
        chunks: list[tuple[int, np.ndarray]],
        containment: float,
        miss_rate: float,
    ) -> None:
        sizes = {len(set(shingles)) for _, shingles in chunks}
        min_overlaps = {size: _min_required_count(containment, size) for size in sizes}
        min_similarity = min(
            overlap / (2 * stride + size - overlap)
            for size, overlap in min_overlaps.items()
        )
        shape = required_band_count(min_similarity, miss_rate), BAND_ROWS
        self.stride = stride
        self.multipliers = (
            np.random.default_rng(stride).integers(2**32, size=shape, dtype="u4") | 1
        )

        columns = np.column_stack(
            [np.resize(chunk.astype("u4"), stride) for _, chunk in chunks]
        )
        keys = np.array(
            [self._keys(self._minima(columns, band)) for band in self.multipliers]
        )
        self.keys = np.sort(keys, axis=1)
        self.templates = np.array([template_id for template_id, _ in chunks])[
            np.argsort(keys, axis=1)
        ]

    def collisions(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the window start offsets and template ids of the hash collisions in each band."""
        blocks = np.ascontiguousarray(shingles.reshape(-1, self.stride).T)
        # A lookup table of key prefixes filters out most windows before the binary search.
        prefix_bits = min(self.keys.shape[1].bit_length() + 8, 24)
        for band, keys, template_ids in zip(
            self.multipliers, self.keys, self.templates
        ):
            minhashes = self._minima(blocks, band)
            window_keys = self._keys(
                [np.minimum(row[:-1], row[1:]) for row in minhashes]
            )
            prefix_table = np.zeros(1 << prefix_bits, bool)
            prefix_table[keys >> (32 - prefix_bits)] = True
            windows = np.flatnonzero(
                prefix_table.take(window_keys >> (32 - prefix_bits))
            )
            starts = keys.searchsorted(window_keys[windows])
            counts = keys.searchsorted(window_keys[windows], side="right") - starts
            yield np.repeat(windows * self.stride, counts), template_ids[
                expand_ranges(starts, counts)
            ]

    @staticmethod
    def _minima(columns: np.ndarray, band: np.ndarray) -> list[np.ndarray]:
        return [(columns * multiplier).min(axis=0) for multiplier in band]

    @staticmethod
    def _keys(minhashes: list[np.ndarray]) -> np.ndarray:
        keys = minhashes[0] * _PADDING_HASH
        for row in minhashes[1:]:
            keys = (keys + row) * _PADDING_HASH
        return keys


class LicenseIndex:
    """Index of license templates for finding text spans that meet a ``containment`` threshold.

    A chunk that meets the threshold is missed with probability at most ``miss_rate``. A match must
    also contain every word bigram that its template encloses in braces, such as a version.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        containment: float = 0.8,
        miss_rate: float = 1e-4,
    ) -> None:
        if not (0 < containment <= 1 and 0 < miss_rate < 1):
            raise ValueError("containment and miss_rate must lie between 0 and 1")
        self.containment = containment
        self.templates: list[_Template] = []
        chunks_by_stride: dict[int, list] = {}
        for name, texts in templates.items():
            for text in texts:
                shingles = _hash_shingles(text)
                if not len(shingles):
                    raise ValueError(
                        f"A template of {name} has fewer than {SHINGLE_WORDS} words"
                    )
                for chunk in np.array_split(
                    shingles, math.ceil(len(shingles) / CHUNK_SHINGLES)
                ):
                    stride = 1 << (len(chunk) - 1).bit_length()
                    chunks_by_stride.setdefault(stride, []).append(
                        (len(self.templates), chunk)
                    )
                max_span = math.ceil(MAX_SPAN_RATIO * len(shingles))
                required = frozenset(
                    _hash_shingles(*re.findall("{(.*?)}", text)).tolist()
                )
                self.templates.append(
                    _Template(name, np.unique(shingles), required, max_span)
                )
        self.bands = [
            _BandIndex(*group, containment, miss_rate)
            for group in chunks_by_stride.items()
        ]

    def scan(self, texts: PackedTexts) -> pa.Array:
        """Return the list of license matches for each text."""
        words = split_words(texts, LOWER_ALPHANUMERIC_WORDS)
        first_words, text_indices, shingles = shingle_hashes(words, SHINGLE_WORDS)
        matches = [
            match
            for template_id, windows in self._retrieve(shingles, text_indices)
            for match in self._verify(template_id, windows, shingles, text_indices)
        ]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(texts.data, np.uint8) >> 6 == 0b10
        )
        matches_by_text: list[list[tuple]] = [[] for _ in texts.offsets[1:]]
        for match in _select_non_overlapping_matches(matches, len(shingles)):
            text_index = text_indices[match.first]
            last_word = first_words[match.last] + SHINGLE_WORDS - 1
            byte_offsets = (
                texts.offsets[text_index],
                words.starts[first_words[match.first]],
                words.ends[last_word],
            )
            base, start, end = byte_offsets - continuation_offsets.searchsorted(
                byte_offsets
            )
            matches_by_text[text_index].append(
                (match.license, start - base, end - base, match.containment)
            )
        return pa.array(matches_by_text, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _retrieve(
        self, shingles: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each candidate template id with the shingle offsets of its colliding windows."""
        if not self.bands or not len(shingles):
            return
        # Align each text to a block boundary and add a padding block, so no window spans two texts.
        counts = np.bincount(text_indices)
        padded_offsets = lengths_to_offsets(
            (-(-counts // CHUNK_SHINGLES) + 1) * CHUNK_SHINGLES
        )
        positions = expand_ranges(padded_offsets[:-1], counts)
        aligned = np.full(padded_offsets[-1], _PADDING_HASH)
        aligned[positions] = shingles.astype(np.uint32)
        collisions = (
            hits for band_index in self.bands for hits in band_index.collisions(aligned)
        )
        windows, template_ids = map(np.concatenate, zip(*collisions))
        for template_id in np.unique(template_ids):
            yield template_id, positions.searchsorted(
                np.unique(windows[template_ids == template_id])
            )

    def _verify(
        self,
        template_id: int,
        windows: np.ndarray,
        shingles: np.ndarray,
        text_indices: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield spans near the candidate windows that meet the template containment threshold."""
        name, template_shingles, required, max_span = self.templates[template_id]
        ends = np.minimum(windows + 2 * CHUNK_SHINGLES + max_span, len(shingles))
        starts = np.maximum(windows - max_span, np.concatenate([[0], ends[:-1]]))
        search_positions = expand_ranges(starts, ends - starts)
        hit_positions = search_positions[
            np.isin(shingles[search_positions], template_shingles)
        ]
        text_ends = text_indices.searchsorted(text_indices[hit_positions], side="right")
        limits = hit_positions.searchsorted(
            np.minimum(hit_positions + max_span, text_ends)
        )
        min_overlap = _min_required_count(self.containment, len(template_shingles))
        for first_hit in np.flatnonzero(
            limits - np.arange(len(hit_positions)) >= min_overlap
        ):
            span_positions = hit_positions[first_hit : limits[first_hit]][::-1]
            first_seen = dict(
                zip(shingles[span_positions].tolist(), span_positions.tolist())
            )
            if (
                overlap := len(first_seen)
            ) >= min_overlap and required <= first_seen.keys():
                span = span_positions[-1], max(first_seen.values())
                yield _Match(
                    overlap / len(template_shingles),
                    2 * overlap - len(template_shingles),
                    *span,
                    name,
                )


def _select_non_overlapping_matches(
    matches: list[_Match], n_shingles: int
) -> list[_Match]:
    def sort_key(match: _Match) -> tuple:
        length = match.last - match.first
        return -match.evidence, -match.containment, length, match.first, match.license

    covered = np.zeros(n_shingles, bool)
    selected = []
    for match in sorted(matches, key=sort_key):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add ``license_matches`` in text order and a sorted array of distinct ``licenses``.

    Each match has a ``license``, a ``containment`` score and code point offsets (zero-based
    ``start``, exclusive ``end``). Matching ignores ASCII case, punctuation and line breaks.
    Overlaps resolve to the match with the highest count of matched minus missing shingles, so a
    license takes precedence over one that it contains. Ties are broken by highest containment,
    shortest span, earliest position and then license name.

    Null and empty texts have no matches, and texts are never truncated. Duplicate rows are
    preserved, and empty input returns no rows. Does not shuffle.
    """
    schema = (
        "array<struct<license: string, start: long, end: long, containment: double>>"
    )
    scanned = docs.withColumn(
        "license_matches", map_texts((index or LicenseIndex()).scan, schema)
    )
    return scanned.withColumn(
        "licenses", sort_array(array_distinct("license_matches.license"))
    )
