"""Synthetic documents and helpers for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardspan.llm.text import PackedTexts, pack_texts
from wardspan.operators.frames import small_frame

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi ra su ne lo pa ki mo".split(),
    "bb": "sch ung ver ein lich keit ach ber tz ü".split(),
    "cc": "ска про ни во ло ра те ми до жу".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "é ß 漢字 🙂\n\n\x00.",
    "a " * 300,
]
# Column names that collide with the operators' temporary columns or need special handling.
CONFLICTING_COLUMNS = (
    "variant salt _salt words rank start size group _group _limits0 limits row region count set"
    " _fields _findings _address address label depth n_bytes windows WORD a.b"
).split()


def generate_text(
    seed: int, n_words: int, lang: str = "aa", line_words: int = 12
) -> str:
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    words = ["".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def edited(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), min(n_edits, len(words))):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    schema = "doc_id long, text string, lang string, source string"
    return small_frame(spark, rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows and assert that the conflicting columns passed through unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def make_texts(*texts: str) -> PackedTexts:
    return pack_texts(pa.array(texts, pa.string()))
