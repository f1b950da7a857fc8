"""The partition that producers choose for a key: 32-bit MurmurHash2 of its bytes, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the hash and the seed that producers start from.
FACTOR, SEED = 0x5BD1E995, 0x9747B28C
LOW_32 = (1 << 32) - 1


def _times(x: Column) -> Column:
    """``x`` times the factor, in 32 bits; the product of two such numbers fits into a long."""
    return (x * F.lit(FACTOR)).bitwiseAND(F.lit(LOW_32))


def _fold(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftrightunsigned(x, bits))


def murmur2(key: str | Column) -> Column:
    """The hash of a binary column as a number from 0 to 2^32 - 1; null for null."""
    key = F.col(key) if isinstance(key, str) else key
    digits, size = F.hex(key), F.octet_length(key)

    def word(k: Column) -> Column:
        """Four bytes from byte 4 * ``k`` on, lowest first; fewer at the end of the key."""
        pairs = [F.substring(digits, k * 8 + place, F.lit(2)) for place in (7, 5, 3, 1)]
        return F.conv(F.concat(*pairs), 16, 10).cast("bigint")

    whole = (size / 4).cast("int")
    words = F.when(whole > 0, F.sequence(F.lit(0), whole - 1)).otherwise(F.array().cast("array<int>"))
    start = size.cast("bigint").bitwiseXOR(F.lit(SEED))
    mixed = F.aggregate(words, start, lambda h, k: _times(h).bitwiseXOR(_times(_fold(_times(word(k)), 24))))
    rest = F.when(size % 4 > 0, _times(mixed.bitwiseXOR(word(whole)))).otherwise(mixed)
    return _fold(_times(_fold(rest, 13)), 15)


def key_partition(key: str | Column, partitions: int) -> Column:
    """Partition of a key among ``partitions``: the hash without its top bit, modulo their number."""
    return F.pmod(murmur2(key).bitwiseAND(F.lit(LOW_32 >> 1)), F.lit(partitions)).cast("int")
