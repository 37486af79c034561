"""Exact distinct counts using bitmaps, to avoid shuffling one row per id.

Add `word` to the grouping keys and aggregate with `bitmap_agg`: each group then encodes 64
consecutive ids in one 64-bit word. Ids are mostly sequential, so this produces few groups.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)


def word(id_col: str) -> Column:
    """Return the index of the 64-bit word that contains an id."""
    return shiftright(id_col, 6)


def bitmap_agg(id_col: str) -> Column:
    """Aggregate the ids of one word into a bitmap, or null if there are none."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), _bit_position(id_col))
    )


def bitmap_rank(bitmap_col: str, id_col: str) -> Column:
    """Count the ids less than or equal to the given id in its word's bitmap."""
    return bit_count(
        call_function("shiftleft", col(bitmap_col), 63 - _bit_position(id_col))
    )


def sum_bit_counts(bitmap_col: Column | str) -> Column:
    """Count ids by summing the set bits across bitmaps of distinct words."""
    return zeroifnull(F.sum(bit_count(bitmap_col)))


def _bit_position(id_col: str) -> Column:
    return col(id_col).bitwiseAND(63).cast("int")
