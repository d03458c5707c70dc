"""The project's string hash, used to place user ids in a bitmap.

For a text ``s`` and a seed, ``h = 0`` and for each character ``c`` in order
``h = (h * seed + code point of c) mod 2^32``; the bit position is
``h mod bits`` for a power-of-two ``bits``.  It is a JVM-side expression (a
higher-order ``aggregate`` over the characters), computed in 64-bit integers
so nothing overflows under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD_32 = 4_294_967_296


def string_hash(text: Column, seed: int = 61) -> Column:
    """``h mod 2^32`` of the text, as a bigint in ``[0, 2^32)``."""
    chars = F.split(text, "")
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda acc, ch: F.pmod(acc * F.lit(seed) + F.ascii(ch).cast("bigint"), F.lit(_MOD_32)),
    )


def string_hash_position(text: Column, seed: int = 61, bits: int = 2 ** 29) -> Column:
    """Bit position of the text in a map of ``bits`` bits (a power of two up to 2^32)."""
    if bits <= 0 or bits > _MOD_32 or bits & (bits - 1):
        raise ValueError("bits must be a power of two no larger than 2^32")
    return F.pmod(string_hash(text, seed), F.lit(bits).cast("bigint"))


def decimal_text(c: Column) -> Column:
    """Decimal text of an integer column ('-' for negatives, no leading zeros)."""
    return c.cast("bigint").cast("string")
