"""Strict JSON documents as Spark variants, with type checks per field.

``strict_json`` accepts exactly one JSON document: double-quoted strings
and names, no trailing text, no duplicate names.  Type checks tell apart a
missing field (SQL null), a JSON null (``VOID``) and each JSON type, so
validation rules can be written as Column predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(text: str | Column) -> Column:
    """Parse one strict JSON document into a variant; null when it is not one.

    Spark's parser stops after the first value, so the text is parsed as the
    first element of an array whose second and last is the text's own digest.
    A text cannot hold its digest, so whatever follows its first value breaks
    the array or puts something else in that place.  The parse is bound once (as the
    element of a one-element array) and every check reads that result.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(',"'), F.md5(_c(text)), F.lit('"]')))

    def unwrap(w: Column) -> Column:
        ok = (F.try_variant_get(w, "$[1]", "string") == F.md5(_c(text))) & F.try_variant_get(w, "$[2]", "variant").isNull()
        return F.when(ok, F.try_variant_get(w, "$[0]", "variant"))

    return F.element_at(F.transform(F.array(wrapped), unwrap), 1)


def path(field: str) -> str:
    """Variant path of a top-level field."""
    if field.isidentifier():
        return f"$.{field}"
    return "$['" + field.replace("'", "\\'") + "']"


def field(doc: Column, name: str) -> Column:
    """The field as a variant: SQL null when missing, a variant null for JSON null."""
    return F.try_variant_get(doc, path(name), "variant")


def kind(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when missing."""
    return F.schema_of_variant(v)


def field_kind(doc: Column, name: str) -> Column:
    return kind(field(doc, name))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_object_text(text: str | Column, doc: Column) -> Column:
    """A parsed document is an object: cheap test on its first non-blank
    character, avoiding a walk over the whole document."""
    return F.coalesce(doc.isNotNull() & _c(text).rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def as_array(v: Column) -> Column:
    """The variant as array<variant>, or null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_null(v: Column) -> Column:
    """A JSON null (present, null)."""
    return F.coalesce(kind(v) == "VOID", F.lit(False))


def is_integer_token(v: Column) -> Column:
    """An unquoted JSON integer written without fraction or exponent."""
    return F.coalesce(kind(v).isin(*INTEGER_TYPES), F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.lit(False))


def is_whole_number(v: Column) -> Column:
    """A JSON number without fractional part (4 and 4.0 both count)."""
    d = F.try_variant_get(v, "$", "double")
    return is_integer_token(v) | (is_number(v) & d.isNotNull() & (F.floor(d) == d))


def fits(v: Column, spark_type: str) -> Column:
    """The value converts to the Spark type without overflow."""
    return F.try_variant_get(v, "$", spark_type).isNotNull()


def object_keys(text: str | Column) -> Column:
    """Top-level field names of a JSON object text, in document order."""
    return F.json_object_keys(_c(text))


def has_exactly(text: str | Column, names: Sequence[str]) -> Column:
    """The object's field names are exactly ``names`` (any order)."""
    return F.coalesce(
        F.array_sort(object_keys(text)) == F.array(*[F.lit(n) for n in sorted(names)]),
        F.lit(False),
    )


def get(doc: Column, name: str, spark_type: str) -> Column:
    return F.try_variant_get(doc, path(name), spark_type)


def compact_json(*pairs: tuple[str, Column]) -> Column:
    """Compact JSON object text with the fields in the given order.

    Nulls are written as ``null``; strings are escaped as JSON requires and
    non-ASCII letters are kept as UTF-8.
    """
    return F.to_json(
        F.struct(*[c.alias(n) for n, c in pairs]),
        {"ignoreNullFields": "false"},
    )
