"""Schema-id framing and big-endian integers on binary columns.

A framed value is a zero byte, the schema id as a 4-byte big-endian int,
then the payload.  All helpers are JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = bytearray(b"\x00")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_framed(value: str | Column) -> Column:
    v = _c(value)
    return F.coalesce((F.length(v) >= 5) & (F.substring(v, 1, 1) == F.lit(MAGIC)), F.lit(False))


def frame_id(value: str | Column) -> Column:
    """The framed schema id, or null when the value is not framed."""
    v = _c(value)
    return F.when(is_framed(v), be_signed(F.substring(v, 2, 4), 4).cast("int"))


def frame_payload(value: str | Column) -> Column:
    v = _c(value)
    return F.when(is_framed(v), F.substring(v, 6, 2147483647))


def be_unsigned_hex(x: Column, width: int) -> Column:
    """Upper-case hex of the low ``width`` bytes of a long, big-endian."""
    if width == 8:
        h = F.hex(x)
    else:
        h = F.hex(x.bitwiseAND(F.lit((1 << (8 * width)) - 1)))
    return F.lpad(h, 2 * width, "0")


def be_bytes(x: str | Column, width: int) -> Column:
    """A number as ``width`` big-endian two's-complement bytes."""
    c = _c(x).cast("bigint")
    return F.when(c.isNotNull(), F.unhex(be_unsigned_hex(c, width)))


def be_signed(b: str | Column, width: int) -> Column:
    """Big-endian two's-complement integer of exactly ``width`` bytes; else null."""
    v = _c(b)
    h = F.hex(v)
    if width == 8:
        n = F.conv(h, 16, -10).cast("bigint")
    else:
        u = F.conv(h, 16, 10).cast("bigint")
        half = 1 << (8 * width - 1)
        n = F.when(u >= half, u - F.lit(2 * half)).otherwise(u)
    return F.when(F.length(v) == width, n)


def frame(schema_id: int | Column, payload: Column) -> Column:
    """Framed bytes: zero byte, 4-byte big-endian id, payload."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.concat(F.lit(MAGIC), be_bytes(sid, 4), payload)
