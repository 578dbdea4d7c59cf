"""Bloom filtering to drop most non-matching rows before a join shuffles their wide columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from botsieve.functions.expressions import aliased_columns

# The filter is capped at this many 64-bit words, one per row, so it is safe to broadcast for any number of keys.
_BLOOM_FILTER_WORDS = 1 << 21


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``. The false positive rate is about 1 in 70 at ten million keys.

    Uses a blocked Bloom filter, stored as a table of non-zero words, where each key sets three bits of one word.
    """
    word_index = f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = keys_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )
