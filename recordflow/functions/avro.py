"""Avro binary encoding as Column expressions, and a columnar decoder.

Encoding covers the types the record jobs write: int, long, double, string
and unions of null with those.  It is built from JVM expressions (zig-zag,
varint bytes, UTF-8 lengths), so no Python runs.

Decoding takes each record's writer schema text (looked up by schema id)
and resolves it to a reader schema by field name, giving a field the
writer lacks the reader's default.  It supports records of null, boolean,
int, long, float, double, string and bytes, and unions of those; any other
schema is rejected with a reason.  A schema that is a bare primitive reads as
a record whose only field is ``value``.  All records of one schema in an Arrow
batch are decoded together, field by field.
"""

from __future__ import annotations

import functools
import json
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

NULL_BRANCH = bytearray(b"\x00")
VALUE_BRANCH = bytearray(b"\x02")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zigzag(n: str | Column) -> Column:
    """Zig-zag code of a long: (n << 1) ^ (n >> 63), read as unsigned."""
    x = _c(n).cast("bigint")
    return F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))


def varint(z: Column) -> Column:
    """Base-128 varint bytes of an unsigned 64-bit pattern (1 to 10 bytes)."""
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(z, 7 * i)
        # the tenth byte holds the top bit and never continues (a shift of
        # 70 would wrap to 6 on the JVM)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if i < 9 else F.lit(False)
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        hx = F.lpad(F.hex(byte), 2, "0")
        parts.append(hx if i == 0 else F.when(rest != 0, hx).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def encode_long(n: str | Column) -> Column:
    """Avro int or long (same wire form for values in int range)."""
    return varint(zigzag(n))


def encode_double(x: str | Column) -> Column:
    """Avro double: its 8 IEEE 754 bytes, the lowest first."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), _c(x).cast("double")).cast("bigint")
    digits = F.lpad(F.hex(bits), 16, "0")
    return F.when(_c(x).isNotNull(), F.unhex(F.concat(*[F.substring(digits, k, 2) for k in range(15, 0, -2)])))


def encode_string(s: str | Column) -> Column:
    c = _c(s)
    return F.concat(encode_long(F.octet_length(c)), F.encode(c, "UTF-8"))


def encode_optional(c: str | Column, encoder) -> Column:
    """Union [null, T]: branch 0 for null, branch 1 and the value otherwise."""
    col = _c(c)
    return F.when(col.isNull(), F.lit(NULL_BRANCH)).otherwise(F.concat(F.lit(VALUE_BRANCH), encoder(col)))


# Avro primitive names the decoder supports, with the Arrow type of each.
PRIMITIVES = {
    "null": pa.null(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}
# Width in bytes and numpy type of those with a fixed width.
FIXED = {"boolean": (1, "u1"), "float": (4, "<f4"), "double": (8, "<f8")}


class AvroError(ValueError):
    pass


def _norm(t):
    if isinstance(t, dict):
        if t.get("type") in PRIMITIVES and not t.get("logicalType"):
            return t["type"]
        raise AvroError(f"unsupported type {t.get('type')!r}")
    if isinstance(t, list):
        return tuple(_norm(x) for x in t)
    if t in PRIMITIVES:
        return t
    raise AvroError(f"unsupported type {t!r}")


@functools.cache
def parse_record_schema(text: str) -> tuple:
    """Fields (name, type, has_default, default) of a schema, parsed once in each Python worker."""
    s = json.loads(text)
    if not isinstance(s, dict) or s.get("type") in PRIMITIVES:
        return (("value", _norm(s), False, None),)
    if s.get("type") != "record":
        raise AvroError("writer schema is neither a record nor a primitive")
    return tuple((f["name"], _norm(f["type"]), "default" in f, f.get("default")) for f in s.get("fields", []))


def arrow_type(kind) -> pa.DataType:
    """Arrow type of a field; a union has that of its first branch that is not null."""
    if isinstance(kind, tuple):
        kind = next((k for k in kind if k != "null"), "null")
    return PRIMITIVES[kind]


class Cursor:
    """A read position in each of several payloads, and the first error of each."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[payloads.offset : payloads.offset + len(payloads) + 1]
        used = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = np.append(used, np.uint8(0))
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.ok = np.ones(len(payloads), bool)
        self.error = np.full(len(payloads), None, object)

    def fail(self, rows: np.ndarray, why: str) -> None:
        rows = rows[self.ok[rows]]
        self.error[rows] = why
        self.ok[rows] = False

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """Read one zig-zag varint from each payload of ``rows``."""
        at, value, more = self.at[rows], np.zeros(len(rows), np.uint64), np.ones(len(rows), bool)
        for k in range(10):
            cut = more & (at >= self.end[rows])
            self.fail(rows[cut], "truncated varint")
            more &= ~cut
            byte = self.data[np.minimum(at, len(self.data) - 1)].astype(np.uint64)
            value |= np.where(more, (byte & np.uint64(127)) << np.uint64(7 * k), np.uint64(0))
            at = at + more
            more &= byte >= 128
        self.fail(rows[more], "varint too long")
        self.at[rows] = at
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def skip(self, rows: np.ndarray, size: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Pass ``size`` bytes; gives where they start and how many there are."""
        start = self.at[rows]
        cut = (size < 0) | (size > self.end[rows] - start)
        self.fail(rows[cut], f"truncated {kind}")
        size = np.where(cut, 0, size)
        self.at[rows] = start + size
        return start, size


def _is_text(value: bytes) -> bool:
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _read(cursor: Cursor, rows: np.ndarray, kind, to: pa.DataType) -> pa.Array:
    """The next value of each payload of ``rows``, as Arrow type ``to``; a null ``to`` only passes it."""
    if isinstance(kind, tuple):
        branch = cursor.longs(rows)
        wrong = np.flatnonzero((branch < 0) | (branch >= len(kind)))
        cursor.fail(rows[wrong], "bad union branch")
        order, parts = [wrong], [pa.nulls(len(wrong), to)]
        for k, one in enumerate(kind):
            order.append(np.flatnonzero(branch == k))
            parts.append(_read(cursor, rows[order[-1]], one, to))
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(order))))
    if kind == "null":
        return pa.nulls(len(rows), to)
    if kind in ("int", "long"):
        value = cursor.longs(rows)
        if kind == "int" or to == pa.int32():
            cursor.fail(rows[(value < -(2**31)) | (value >= 2**31)], "int out of range")
        values = pa.array(value)
    elif kind in FIXED:
        width, form = FIXED[kind]
        start, _ = cursor.skip(rows, np.full(len(rows), width), kind)
        raw = cursor.data[np.minimum(start[:, None] + np.arange(width), len(cursor.data) - 1)]
        values = pa.array(np.ascontiguousarray(raw).view(form).ravel())
    else:
        start, size = cursor.skip(rows, cursor.longs(rows), kind)
        stops = np.cumsum(size)
        place = np.repeat(start - stops + size, size) + np.arange(size.sum())
        buffers = [None, pa.py_buffer(np.append(0, stops).astype(np.int64)), pa.py_buffer(cursor.data[place])]
        values = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
        if kind == "string":
            try:
                values = values.cast(pa.large_string())
            except pa.ArrowInvalid:
                good = np.array([_is_text(v) for v in values.to_pylist()], bool)
                cursor.fail(rows[~good], "string is not UTF-8")
                values = pc.if_else(pa.array(good), values, pa.scalar(None, values.type)).cast(pa.large_string())
    return pa.nulls(len(rows)) if to == pa.null() else values.cast(to, safe=False)


def decode_payloads(payloads: pa.Array, writer: str, reader: str, fields: dict[str, pa.DataType] | None = None) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Columns of the reader's fields, and the error of each payload (None if it has none).

    A payload must hold exactly one record: leftover bytes are an error.
    ``fields`` names the columns wanted with their types; without it all of the
    reader's are given.
    """
    written, wanted = parse_record_schema(writer), parse_record_schema(reader)
    if fields is None:
        fields = {name: arrow_type(kind) for name, kind, _, _ in wanted}
    cursor, rows = Cursor(payloads), np.arange(len(payloads))
    got = {name: _read(cursor, rows, kind, fields.get(name, pa.null())) for name, kind, _, _ in written}
    cursor.fail(rows[cursor.at != cursor.end], "bytes left after the record")
    for name, _, has_default, default in wanted:
        if name not in got and not has_default:
            cursor.fail(rows, f"field {name} missing and has no default")
        elif name not in got and name in fields:
            got[name] = pa.repeat(pa.scalar(default, fields[name]), len(rows))
    ok, columns = pa.array(cursor.ok), {}
    for name, to in fields.items():
        known = name in got and any(name == field[0] for field in wanted)
        columns[name] = pc.if_else(ok, got[name], pa.scalar(None, to)) if known else pa.nulls(len(rows), to)
    return columns, cursor.error


def decode_record(payload: bytes, writer_text: str, reader_text: str) -> dict:
    """Decode one record with its writer schema and resolve it to the reader's."""
    columns, error = decode_payloads(pa.array([payload], pa.binary()), writer_text, reader_text)
    if error[0]:
        raise AvroError(error[0])
    return {name: column[0].as_py() for name, column in columns.items()}


def decoder(fields: T.StructType):
    """An Arrow UDF (payload, writer schema, reader schema) -> struct.

    The struct has the reader ``fields`` plus ``error`` (null on success).
    """
    out_type = T.StructType(list(fields.fields) + [T.StructField("error", T.StringType(), True)])
    types = {f.name: to_arrow_type(f.dataType) for f in fields.fields}

    def of_schema(payload: pa.Array, writer: str, reader: str) -> pa.Array:
        try:
            if not writer:
                raise AvroError("unknown schema id")
            columns, error = decode_payloads(payload, writer, reader, types)
        except (AvroError, ValueError, KeyError, TypeError) as e:
            columns = {name: pa.nulls(len(payload), to) for name, to in types.items()}
            error = [str(e) or type(e).__name__] * len(payload)
        return pa.StructArray.from_arrays([*columns.values(), pa.array(error, pa.string())], [*columns, "error"])

    @F.arrow_udf(out_type)
    def decode(payload: pa.Array, writer: pa.Array, reader: pa.Array) -> pa.Array:
        read = pc.fill_null(pc.coalesce(reader, writer), "").dictionary_encode()
        written = pc.fill_null(writer, "").dictionary_encode()
        pair = written.indices.to_numpy().astype(np.int64) * max(1, len(read.dictionary)) + read.indices.to_numpy()
        order, parts = [np.zeros(0, np.int64)], [of_schema(payload.slice(0, 0), "", "")]
        for one in np.unique(pair).tolist():
            texts = (written.dictionary[one // len(read.dictionary)], read.dictionary[one % len(read.dictionary)])
            order.append(np.flatnonzero(pair == one))
            parts.append(of_schema(payload.take(pa.array(order[-1])), *(t.as_py() for t in texts)))
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(order))))

    return decode


# Executors receive this module's code with the UDF, so they need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
