"""Sets of integer IDs stored as bitmaps of 64-bit words.

Clustered IDs, such as those from one filing, collapse into a few rows before a shuffle.
Setting a bit is idempotent, so the bit count is an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the bitmap word containing an ID, for use as a grouping key."""
    return F.shiftright(id_column, 6).alias("word")


def bitmap_bit_mask(id_column: str) -> Column:
    """Return an ID's bit mask within its word. Aggregate the masks with `bit_or`."""
    return F.expr(f"shiftleft(1L, int({id_column} & 63))")
