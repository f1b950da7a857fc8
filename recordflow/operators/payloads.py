"""Typed JSON records: decode with reasons, and export rows as JSON.

A record type is a list of ``Field`` rules.  ``decode_json`` parses each
value once into a variant, checks every rule as a Column predicate, and
returns typed columns plus ``valid`` and ``reason``.  Invalid rows keep
their raw value so a job can route them to a quarantine output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions import json as J
from recordflow.functions.text import text


@dataclass(frozen=True)
class Field:
    """One JSON field: name, kind and whether null or absence is allowed.

    kind is 'string', 'int' (32-bit integer), 'long' (64-bit integer),
    'number' (any JSON number, read as double) or 'epoch_ms' (integer
    milliseconds, read as a timestamp).
    """

    name: str
    kind: str
    required: bool = True
    nullable: bool = False


SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint", "number": "double", "epoch_ms": "bigint"}


def _kind_ok(v: Column, kind: str) -> Column:
    if kind == "string":
        return J.is_string(v)
    if kind in ("int", "long", "epoch_ms"):
        return J.is_integer_token(v) & J.fits(v, SPARK_TYPES[kind])
    if kind == "number":
        return J.is_number(v)
    raise ValueError(f"unknown kind {kind}")


def field_checks(doc: Column, fields: Sequence[Field]) -> list[tuple[str, Column]]:
    """(reason, failing predicate) per rule of the fields of an object."""
    checks = []
    for f in fields:
        v = J.field(doc, f.name)
        missing = v.isNull()
        null = J.is_null(v)
        if f.required:
            checks.append((f"missing:{f.name}", missing))
        if not f.nullable:
            checks.append((f"null:{f.name}", null))
        checks.append((f"type:{f.name}", ~missing & ~null & ~_kind_ok(v, f.kind)))
    return checks


def typed_value(doc: Column, f: Field) -> Column:
    v = J.get(doc, f.name, SPARK_TYPES[f.kind])
    if f.kind == "epoch_ms":
        return F.timestamp_millis(v)
    return v


def decode_json(
    df: DataFrame,
    fields: Sequence[Field],
    exact: bool = True,
    value: str = "value",
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Decode JSON values into typed columns with ``valid`` and ``reason``.

    A value is valid when it is one strict JSON object meeting every rule;
    with ``exact`` it must have exactly the fields named, no others.  Null
    values are left out.  ``reason`` is null for valid rows, else the first
    failing rule: 'json' (not a strict JSON object), 'fields' (unknown or
    repeated field names), 'missing:F', 'null:F' or 'type:F'.
    """
    parsed = df.filter(F.col(value).isNotNull()).withColumns(
        {"_text": text(value)}
    ).withColumn("_doc", J.strict_json(F.col("_text")))
    doc, s = F.col("_doc"), F.col("_text")
    rules: list[tuple[str, Column]] = [("json", ~J.is_object_text(s, doc))]
    if exact:
        rules.append(("fields", ~J.has_exactly(s, [f.name for f in fields])))
    rules += field_checks(doc, fields)
    reason = F.lit(None).cast("string")
    for code, failing in reversed(rules):
        reason = F.when(F.coalesce(failing, F.lit(True)), F.lit(code)).otherwise(reason)
    checked = parsed.withColumn("reason", reason)
    typed = [F.when(F.col("reason").isNull(), typed_value(doc, f)).alias(f.name) for f in fields]
    out = checked.select(
        *keep, F.col(value).alias("raw_value"), "reason", *typed, F.col("reason").isNull().alias("valid")
    )
    return evaluate_once(out)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Keep later filters and projections from re-evaluating ``df``'s columns.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, substituting the expression; for parsing and validation
    that means parsing each value again per use.  Passing the row through a
    one-row generator (``inline``) makes its columns generator output, which
    filters cannot be pushed past, so each value is decoded exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def to_json_records(df: DataFrame, mapping: Sequence[tuple[str, str]], out: str = "value") -> DataFrame:
    """Add ``out``: compact JSON of the mapped columns.

    ``mapping`` is an ordered list of (column, JSON name); only mapped
    columns are written, in mapping order, nulls as null.
    """
    return df.withColumn(out, J.compact_json(*[(name, F.col(c)) for c, name in mapping]))


def required_reasons(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> Column:
    """Comma-joined JSON names of mapped columns that are null, in order;
    null when none is."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(n)) for c, n in mapping]))
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def framed_json_export(
    df: DataFrame, mapping: Sequence[tuple[str, str]], schema_id: int, schema: str | dict | None = None
) -> DataFrame:
    """Frame rows as JSON under ``schema_id`` (zero byte, 4-byte id, UTF-8 JSON).

    With a supplied JSON Schema the written documents are also checked
    against it: ``reasons`` lists the codes each one breaks and ``valid``
    is true when there are none, so a job can publish only valid rows.
    """
    from recordflow.functions.framing import frame
    from recordflow.operators.validation import compile_schema

    d = to_json_records(df, mapping, out="_json")
    d = d.withColumn("value", frame(schema_id, F.encode("_json", "UTF-8")))
    if schema is not None:
        d = d.withColumn("reasons", compile_schema(schema)(F.col("_json"))).withColumn("valid", F.size("reasons") == 0)
    return d.drop("_json")
