"""Text helpers: values as text, lower-casing and single-space tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text(c: str | Column) -> Column:
    """UTF-8 bytes as a string column."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def lower_text(c: str | Column) -> Column:
    """Locale-free Unicode lower case of a string."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def split_spaces(c: str | Column) -> Column:
    """Split at every single space U+0020, keeping empty tokens.

    ``" a  b "`` gives ``["", "a", "", "b", ""]``; ``""`` gives ``[""]``;
    null gives null, which explodes to no rows.
    """
    return F.split(F.col(c) if isinstance(c, str) else c, " ", -1)


def words(c: str | Column) -> Column:
    """Tokens of a text value after lower-casing."""
    return split_spaces(lower_text(text(c)))
