"""Byte-level BPE that applies ranked merges to distinct words with Spark higher-order functions.

The merge ranks are embedded in the query plan as a literal. Common words are encoded once for the
whole corpus and their token ids are broadcast. Each task then batches its texts into blocks, and
Spark encodes each block's remaining distinct words and assembles the token ids for each text. Texts
are never shuffled, so neither frequent words nor heavily duplicated texts can cause skew.
"""

import base64
import heapq
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from wardspan.llm.bpe_words import SPLIT_PATTERN, split_by_pattern
from wardspan.llm.frames import let
from wardspan.llm.text import (
    PackedTexts,
    to_list_array,
    pack_texts,
    iter_text_slices,
    to_utf8_bytes,
)

BLOCK_BYTES = 8 << 20
# Approximate sample size and count/length limits for the common-word lookup. These only affect
# performance: a word gets the same token ids whether or not it is in the lookup.
VOCABULARY_SAMPLE_TEXTS = 40_000
MAX_COMMON_WORDS = 400_000
MAX_COMMON_WORD_LENGTH = 24
# _fold_merges is quadratic in word length, so longer words are merged with a heap.
MAX_FOLDED_WORD_LENGTH = 256
# The rank map is embedded in the query plan as string literals of this many characters.
LITERAL_CHARS = 2048


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank, which is both the token id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = MAX_COMMON_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize every row of a materialized table, returning only ``doc_id`` and ``token_ids``.

    Each match of the split pattern is encoded independently, with no special tokens. Null or empty
    texts produce no tokens, texts and words are never truncated, and rank ties go to the leftmost
    pair. Document ids are passed through, so they may be null or duplicated. Empty input returns
    no rows.
    """
    utf8_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes().alias("text")
    )
    merge_expr = _fold_merges(col("unmerged"), vocabulary.ranks)
    word_lookup = _build_word_lookup(utf8_docs, vocabulary, merge_expr, common_words)
    tokenizer_state = dict(vocabulary.ranks), vocabulary.pattern, word_lookup
    broadcast_state = docs.sparkSession.sparkContext.broadcast(tokenizer_state)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _blocks(batches, *broadcast_state.value, block_bytes)

    blocks = utf8_docs.mapInArrow(
        to_blocks,
        "merged array<array<int>>, unmerged array<array<int>>,"
        " docs array<struct<doc_id: long, words: array<int>>>",
    )

    def assemble_docs(encoded_words: Column) -> Column:
        def assemble_doc(doc: Column) -> Column:
            ids_by_word = transform(
                doc["words"], lambda word_index: encoded_words[word_index]
            )
            return struct(
                doc["doc_id"].alias("doc_id"), ids_by_word.alias("ids_by_word")
            )

        return transform("docs", assemble_doc)

    # Flatten outside the lambdas so it uses codegen and avoids boxing the token ids.
    encoded_docs = blocks.select(
        inline(let(concat("merged", merge_expr), assemble_docs))
    )
    return encoded_docs.select("doc_id", flatten("ids_by_word").alias("token_ids"))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; unknown ids are skipped."""
    base64_tokens = [""] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    # Spark strings preserve arbitrary bytes, and only strings can be concatenated in linear time.
    token_lookup = from_json(
        lit(_to_compact_json(base64_tokens)), "array<binary>"
    ).cast("array<string>")
    return array_join(
        transform(token_ids, lambda rank: get(token_lookup, rank)), ""
    ).cast("binary")


def _to_compact_json(value: list) -> str:
    return json.dumps(value, separators=(",", ":"))


def _literal_maps(maps: list[dict[int, int]]) -> Column:
    """Embed a large array of maps in the query plan as chunked JSON.

    Tasks re-parse the JSON for every row, so this is only suitable for rows with many words.

    Catalyst would constant-fold a plain literal and print it in full in every plan description,
    which the application retains. A lambda defers evaluation to the tasks, and chunking keeps the
    descriptions short because only the first few arguments of a function are printed.
    """
    payload = _to_compact_json(maps)
    chunks = [
        lit(payload[start : start + LITERAL_CHARS])
        for start in range(0, len(payload), LITERAL_CHARS)
    ]
    json_expr = let(
        lit(""), lambda separator: call_function("concat_ws", separator, *chunks)
    )
    return from_json(json_expr, "array<map<string, long>>").cast(
        "array<map<long, long>>"
    )


def _fold_merges(words: Column, ranks: Mapping[bytes, int]) -> Column:
    """Apply all possible BPE merges to an array of words, each given as single-byte token ids.

    A word is represented as an array of bit-packed symbols. From high to low bits, a symbol stores
    the rank of merging its token with the next, the token's offset in the word, and the token id.
    The minimum symbol therefore identifies the next merge.
    """
    token_bits = (max(ranks.values()) + 1).bit_length()
    rank_shift = token_bits + (MAX_FOLDED_WORD_LENGTH + 1).bit_length()
    token_mask = (1 << token_bits) - 1
    offset_mask = (1 << rank_shift) - (1 << token_bits)
    # A token is always formed from the same pair: the last two pieces left by merging its own bytes.
    ranked_pairs = (
        (_merge_by_heap(token, ranks, fewest=2), rank) for token, rank in ranks.items()
    )
    merges = {
        pair[0] << token_bits | pair[1]: rank
        for pair, rank in ranked_pairs
        if len(pair) == 2
    }
    # Spark map lookups are linear scans, so split the rank map into many small hash buckets.
    buckets: list[dict[int, int]] = [{} for _ in range(len(merges) // 3 | 1)]
    for pair, rank in merges.items():
        buckets[pair % len(buckets)][pair] = rank
    # token_mask exceeds every valid rank, so it also serves as the sentinel rank and token id.
    no_merge = lit(token_mask << rank_shift).cast("long")
    sentinel = array(lit(token_mask).cast("long"))

    def get_token(symbol: Column) -> Column:
        return symbol.bitwiseAND(token_mask)

    def get_offset(symbol: Column) -> Column:
        return symbol.bitwiseAND(offset_mask)

    def encode_words(rank_lookup: Column) -> Column:
        def pack_symbol(offset: Column, token: Column, next_token: Column) -> Column:
            pair = shiftleft(token, token_bits).bitwiseOR(next_token)
            rank = rank_lookup[(pair % len(buckets)).cast("int")][pair]
            high_bits = coalesce(shiftleft(rank, rank_shift), no_merge)
            return high_bits.bitwiseOR(offset).bitwiseOR(token)

        def merge_pair(symbols: Column, min_symbol: Column, index: Column) -> Column:
            merged_token = shiftright(min_symbol, rank_shift)
            prev_symbol = element_at(symbols, index)
            updated = array(
                pack_symbol(
                    get_offset(prev_symbol), get_token(prev_symbol), merged_token
                ),
                pack_symbol(
                    get_offset(min_symbol), merged_token, get_token(symbols[index + 2])
                ),
            )
            suffix = F.slice(symbols, index + 3, MAX_FOLDED_WORD_LENGTH)
            return concat(F.slice(symbols, 1, index - 1), updated, suffix)

        def merge_best_pair(symbols: Column, _: Column) -> Column:
            def try_merge(min_symbol: Column) -> Column:
                # Inside a lambda, counting the preceding symbols is much faster than array_position.
                position = size(
                    F.filter(
                        symbols,
                        lambda symbol: get_offset(symbol) < get_offset(min_symbol),
                    )
                )
                merged_symbols = let(
                    position, lambda index: merge_pair(symbols, min_symbol, index)
                )
                return when(min_symbol < no_merge, merged_symbols).otherwise(symbols)

            return let(array_min(symbols), try_merge)

        def init_symbols(tokens: Column) -> Column:
            def init_symbol(token: Column, index: Column) -> Column:
                return pack_symbol(
                    shiftleft(index.cast("long"), token_bits),
                    token,
                    get(tokens, index + 1),
                )

            return transform(tokens, init_symbol)

        def unpack_tokens(symbols: Column) -> Column:
            return transform(F.slice(symbols, 2, size(symbols) - 2), get_token).cast(
                "array<int>"
            )

        def encode_word(word: Column) -> Column:
            initial_symbols = let(concat(sentinel, word, sentinel), init_symbols)
            return aggregate(word, initial_symbols, merge_best_pair, unpack_tokens)

        return transform(words, encode_word)

    return let(_literal_maps(buckets), encode_words)


def _to_byte_tokens(words: PackedTexts, ranks: Mapping[bytes, int]) -> pa.ListArray:
    """Convert each word to a list with one token id per byte."""
    byte_to_token = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return to_list_array(
        words.offsets, byte_to_token[np.frombuffer(words.data, np.uint8)]
    )


def _build_word_lookup(
    docs: DataFrame, vocabulary: Vocabulary, merge_expr: Column, max_words: int
) -> pa.Table:
    """Build a ``word`` to ``ids`` table: vocabulary tokens, then up to ``max_words`` common words."""
    pattern = vocabulary.pattern
    byte_ranks = {
        token: rank for token, rank in vocabulary.ranks.items() if len(token) == 1
    }

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    {"word": split_by_pattern(texts, pattern).flatten().unique()}
                )

    def to_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"]
            yield _to_single_row_batch(
                words=words, unmerged=_to_byte_tokens(pack_texts(words), byte_ranks)
            )

    encoded_blocks = (
        docs.sample(min(VOCABULARY_SAMPLE_TEXTS / max(docs.count(), 1), 1.0), seed=0)
        .mapInArrow(extract_distinct_words, "word binary")
        .filter(length("word") <= MAX_COMMON_WORD_LENGTH)
        .groupBy("word")
        .count()
        .orderBy(desc("count"))
        .limit(max_words)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(to_word_blocks, "words array<binary>, unmerged array<array<int>>")
        .select("words", merge_expr.alias("ids"))
        .toArrow()
    )
    schema = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
    common_word_table = pa.table(
        [pc.list_flatten(column) for column in encoded_blocks.columns], schema.names
    )
    token_table = pa.table(
        [list(vocabulary.ranks), list(zip(vocabulary.ranks.values()))], schema=schema
    )
    return pa.concat_tables(
        [token_table, common_word_table.cast(schema)]
    ).combine_chunks()


def _blocks(
    batches: Iterator[pa.RecordBatch],
    ranks: Mapping[bytes, int],
    pattern: str,
    word_lookup: pa.Table,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Split texts into words and yield one row for roughly every ``block_bytes`` of input."""
    doc_ids, words, buffered_bytes = [], [], 0
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            words.append(split_by_pattern(texts, pattern))
            doc_ids += batch["doc_id"][row_slice].to_pylist()
            buffered_bytes += len(texts.data) + texts.offsets.nbytes
            if buffered_bytes >= block_bytes:
                yield _block(doc_ids, pa.concat_arrays(words), ranks, word_lookup)
                doc_ids, words, buffered_bytes = [], [], 0
    if doc_ids:
        yield _block(doc_ids, pa.concat_arrays(words), ranks, word_lookup)


def _block(
    doc_ids: list,
    words: pa.ListArray,
    ranks: Mapping[bytes, int],
    word_lookup: pa.Table,
) -> pa.RecordBatch:
    """Build one row of distinct words (merged and unmerged) and documents as indices into them."""
    dict_encoded = words.flatten().dictionary_encode()
    distinct_words = dict_encoded.dictionary
    lookup_indices = pc.index_in(distinct_words, word_lookup["word"])
    is_known = lookup_indices.is_valid().to_numpy(zero_copy_only=False)
    is_long = pc.binary_length(distinct_words).to_numpy() > MAX_FOLDED_WORD_LENGTH
    known_idx, long_idx, unmerged_idx = map(
        np.flatnonzero, (is_known, ~is_known & is_long, ~is_known & ~is_long)
    )
    positions = np.empty(len(distinct_words), np.int32)
    positions[np.concatenate([known_idx, long_idx, unmerged_idx])] = np.arange(
        len(distinct_words)
    )

    known_tokens = word_lookup["ids"].take(lookup_indices.drop_null()).combine_chunks()
    long_word_tokens = [
        _merge_by_heap(word, ranks)
        for word in distinct_words.take(long_idx).to_pylist()
    ]
    doc_fields = pa.array(doc_ids, pa.int64()), to_list_array(
        words.offsets, positions[dict_encoded.indices.to_numpy()]
    )
    return _to_single_row_batch(
        merged=pa.concat_arrays(
            [known_tokens, pa.array(long_word_tokens, known_tokens.type)]
        ),
        unmerged=_to_byte_tokens(pack_texts(distinct_words.take(unmerged_idx)), ranks),
        docs=pa.StructArray.from_arrays(doc_fields, ["doc_id", "words"]),
    )


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: to_list_array([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _merge_by_heap(
    word: bytes, ranks: Mapping[bytes, int], fewest: int = 1
) -> list[int]:
    """Apply BPE merges in O(n log n) time, stopping early if only ``fewest`` tokens remain.

    The merges and their order are the same as in ``_fold_merges``.
    """
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if 0 < boundary < len(word):
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap and len(end_by_start) > fewest:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
