"""Filter a large table by approximate key membership, like a single-hash Bloom filter.

The keys are hashed into a fixed-size bitmap, which is broadcast to avoid shuffling the large
table. The false positive rate grows with the number of keys: about 1% for a million keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lakemirror.frames import SelectStep

MAYBE, SURELY_NOT = "left semi", "left anti"

# Maximum number of 64-bit words in the bitmap, stored one per row.
_BITMAP_WORDS = 2**21


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key_columns: Sequence[str], join_type: str
) -> DataFrame:
    """Return rows whose key may be in ``keys`` (``MAYBE``) or is definitely not (``SURELY_NOT``)."""
    bitmap, is_bit_set = _build_bitmap(key_columns)
    return df.join(
        broadcast(bitmap.on(keys)), expr(is_bit_set), join_type.replace(" ", "_")
    )


def filter_by_keys_sql(
    rows_query: str, keys_query: str, key_columns: Sequence[str], join_type: str
) -> str:
    """Build the SQL equivalent of :func:`filter_by_keys` for two queries."""
    bitmap, is_bit_set = _build_bitmap(key_columns)
    join_sql = f"({rows_query}) {join_type} join ({bitmap.over(keys_query)}) as bitmap on {is_bit_set}"
    return f"select /*+ broadcast(bitmap) */ * from {join_sql}"


def _build_bitmap(key_columns: Sequence[str]) -> tuple[SelectStep, str]:
    key_hash = f"xxhash64({', '.join(key_columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = SelectStep(
        [f"bit_or({mask}) as __bits"], group_by=[f"{word_index} as __word"]
    )
    return bitmap, f"{word_index} = __word and (__bits & {mask}) != 0"
