"""Expressions for a blocked Bloom filter stored as a table of 64-bit words.

Each key maps to a single word, so building takes one aggregation and probing takes one lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(key_hash: Column, word_count: int) -> Column:
    """Return the index of the word that a key maps to."""
    return F.pmod(key_hash, F.lit(word_count))


def bit_mask(key_hash: Column, bits_per_key: int) -> Column:
    """Return the mask of up to ten bits that a key sets in its word."""
    entropy = F.xxhash64(key_hash)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(entropy, 6 * n).bitwiseAND(63) for n in range(bits_per_key)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def has_bits(word: Column | str, mask: Column) -> Column:
    """Check whether all bits of `mask` are set in `word`, treating a null word as 0. Never null."""
    return mask.bitwiseAND(F.bitwise_not(F.coalesce(word, F.lit(0)))) == 0
