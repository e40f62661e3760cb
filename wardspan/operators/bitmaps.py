"""Bitmaps of 64-bit words for exact distinct counts of integers.

A bitmap has a fixed-width aggregation buffer, so building and merging sets uses hash aggregation
with codegen. ``collect_set`` keeps an object per group and falls back to sort-based aggregation
after 128 groups. Small integers fit in the columns of a ``Bitmap``; others need one row per word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    try_subtract,
)

WORD_BITS = 64
_BIT_INDEX_BITS = 6


@dataclass(frozen=True)
class Bitmap:
    """SQL builder for a set of integers in ``[0, size)``, stored in columns ``<name>_0``, etc."""

    name: str
    words: int

    @property
    def size(self) -> int:
        """The number of bits."""
        return self.words * WORD_BITS

    @property
    def columns(self) -> list[str]:
        """The column names, one per word."""
        return [f"{self.name}_{word}" for word in range(self.words)]

    def built_from(self, member: str) -> list[str]:
        """Return aggregates that collect ``member``, ignoring null and out-of-range values."""
        word = f"shiftright({member}, {_BIT_INDEX_BITS})"
        mask = _bit_mask(member)
        indexed_columns = enumerate(self.columns)
        return [
            f"bit_or(if({word} = {i}, {mask}, 0L)) AS {column}"
            for i, column in indexed_columns
        ]

    def united(self) -> list[str]:
        """Return aggregates that compute the union of a group's bitmaps."""
        return [f"bit_or({column}) AS {column}" for column in self.columns]

    def count(self) -> str:
        """Return an expression for the cardinality of a row's bitmap."""
        return " + ".join(f"bit_count({column})" for column in self.columns)

    def united_count(self) -> str:
        """Return an aggregate for the cardinality of the union of a group's bitmaps."""
        return " + ".join(f"bit_count(bit_or({column}))" for column in self.columns)


def _bit_mask(member: str) -> str:
    return f"shiftleft(1L, CAST({member} & {WORD_BITS - 1} AS int))"


def bitmap_words(df: DataFrame, keys: Sequence[str], member: Column) -> DataFrame:
    """Build a sparse bitmap of ``member`` per key, with a ``bits`` row per non-empty ``word``."""
    word = shiftright("_member", _BIT_INDEX_BITS).alias("word")
    members = df.withColumn("_member", member.cast("long"))
    return members.groupBy(*keys, word).agg(
        expr(f"bit_or({_bit_mask('_member')}) AS bits")
    )


def contains_member(word: Column, bits: Column, member: Column) -> Column:
    """Test whether a word contains ``member`` (a long). Usable as an equi-join condition."""
    bit_index = member.bitwiseAND(WORD_BITS - 1).cast("int")
    return (word == shiftright(member, _BIT_INDEX_BITS)) & (
        bit_get(bits, bit_index) == 1
    )


def member_count() -> Column:
    """Return the number of members in a word."""
    return bit_count("bits")


def min_member() -> Column:
    """Return the smallest member in a word."""
    # The subtraction overflows only when the sign bit is the only bit set.
    trailing_mask = try_subtract("bits", lit(1)).bitwiseAND(bitwise_not("bits"))
    return col("word") * WORD_BITS + coalesce(
        bit_count(trailing_mask), lit(WORD_BITS - 1)
    )
