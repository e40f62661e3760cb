"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from wardspan.llm import bpe, queries
from wardspan.llm.bpe_words import SPLIT_PATTERN, split_by_pattern

SINGLE_BYTE_RANKS = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


def make_tiktoken_encoder(vocabulary):
    settings = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": dict(vocabulary.ranks),
    }
    return tiktoken.Encoding("test", special_tokens={}, **settings).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    alphabet = "ab \n\t'sS.,1٣\xa0\u2003\x1c\x85é漢🙂\u0301\ufeff"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 200, lang)
            for seed, lang in enumerate(["aa", "bb", "cc"])
        ),
        *("".join(rng.choices(alphabet, k=80)) for _ in range(40)),
        *(char * count for char in "a -" for count in (255, 256, 257, 3000)),
        "".join(rng.choices("etaoinsh", k=5000)),
        "I'll say <|endoftext|> it's   done  \n\n",
        generate_text(9, 60_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows))
    encoded_df = bpe.encode(docs, vocabulary, common_words=300, block_bytes=1)
    actual = encoded_df.withColumn(
        "decoded", bpe.decode("token_ids", vocabulary)
    ).collect()
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_fast_split_matches_regex_split():
    rng = random.Random(2)
    fragments = [
        *"  ''stmdA1½.\n\t\x00\x1c\x85\xa0\u3000é漢🙂𝒜\u0301",
        "ll",
        "re",
        "ve",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    for batch in (make_texts(*texts), make_texts(""), make_texts("x")):
        expected = split_by_pattern(batch, f"(?:{SPLIT_PATTERN})")
        assert split_by_pattern(batch, SPLIT_PATTERN).equals(expected)


def test_ties_merge_leftmost_and_in_vocabulary_words_skip_merging(spark):
    small_vocabulary = bpe.Vocabulary(
        SINGLE_BYTE_RANKS | {b"aab": 256, b"aa": 257, b"xyz": 258}
    )
    docs = documents(spark, enumerate(["aaa", "aaab", "aabaab", "xyz", "xyzx"]))
    assert dict(bpe.encode(docs, small_vocabulary, common_words=0).collect()) == {
        0: [257, 97],
        1: [257, 97, 98],
        2: [256, 256],
        3: [258],
        4: [120, 121, 122, 120],
    }


def test_explain_output_omits_most_vocabulary_ranks(spark, vocabulary, capsys):
    bpe.encode(documents(spark, [(1, "some words")]), vocabulary).explain("formatted")
    assert len(capsys.readouterr().out) < 2 * len(vocabulary.ranks)


def test_decode_skips_unknown_ids(spark):
    byte_vocabulary = bpe.Vocabulary(SINGLE_BYTE_RANKS)
    id_arrays = lit([104, -1, 9999, None, 255]), lit(None).cast("array<int>")
    decoded = (
        spark.range(1)
        .select(*(bpe.decode(ids, byte_vocabulary) for ids in id_arrays))
        .first()
    )
    assert tuple(decoded) == (b"h\xff", None)


def test_empty_table(spark):
    assert (
        bpe.encode(documents(spark, []), bpe.Vocabulary(SINGLE_BYTE_RANKS)).collect()
        == []
    )


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_token_digests(spark, small_source, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)

    def compute_digests(text: str) -> tuple:
        ids = encode(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs
        )

    docs = queries.read_table(spark, small_source, "documents").collect()
    actual = queries.token_digests(spark, small_source).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc.doc_id, *compute_digests(doc.text)) for doc in docs
    )
