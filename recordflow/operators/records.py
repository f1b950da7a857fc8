"""Per-record transforms: they keep the other record columns and work the
same on batch and streaming frames, with no shuffle."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import words


def map_values(df: DataFrame, value: Column) -> DataFrame:
    """Replace the value, keep the key."""
    return df.withColumn("value", value)


def select_key(df: DataFrame, key: Column) -> DataFrame:
    """Replace the key, keep the value."""
    return df.withColumn("key", key)


def map_key_value(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Replace key and value together; both are computed from the old row."""
    return df.withColumns({"key": key, "value": value})


def flat_map_values(df: DataFrame, values: Column, pos: str = "pos") -> DataFrame:
    """One record per element of an array, in order; ``pos`` is its 0-based place."""
    others = [c for c in df.columns if c != "value"]
    return df.select(*others, F.posexplode(values).alias(pos, "value"))


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep records where the predicate is true."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def filter_not(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop records where the predicate is true; with ``filter_records`` it
    splits the input exactly, nulls going here."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def tokens(df: DataFrame, lower: bool = True) -> DataFrame:
    """Split each text value at single spaces into (pos, value) records.

    With ``lower`` the text is lower-cased first.  A null value gives no
    rows, an empty value one empty token.
    """
    from recordflow.functions.text import split_spaces, text

    arr = words("value") if lower else split_spaces(text("value"))
    return flat_map_values(df, arr)


def tag(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every (string) value, e.g. ``'app1: '``."""
    return map_values(df, F.concat(F.lit(prefix), F.col("value")))


def header_values(name: str) -> Column:
    """UTF-8 values of the headers called ``name``, in header order."""
    return F.transform(F.filter("headers", lambda h: h["key"] == name), lambda h: h["value"].cast("string"))


def add_header(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Append a header (name, UTF-8 bytes of ``value``) to each record's list.

    Existing headers keep their order, repeated names are kept, and a null
    ``value`` adds nothing.
    """
    h = F.array(F.struct(F.lit(name).alias("key"), F.encode(value, "UTF-8").alias("value")))
    old = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>")) \
        if "headers" in df.columns else F.array().cast("array<struct<key:string,value:binary>>")
    return df.withColumn("headers", F.when(value.isNull(), old).otherwise(F.concat(old, h)))


def transform_records(df: DataFrame, schema, fn, setup=None, teardown=None) -> DataFrame:
    """Run user code over record batches, with set-up and tear-down per task.

    ``setup()`` runs once per task and its result is handed to
    ``fn(resource, batch)``, which maps a pandas batch to a pandas batch of
    ``schema``; ``teardown(resource)`` runs when the task's input ends, even
    after an error.  Prefer Column expressions when they can say the same:
    this path runs in Python, batch by batch through Arrow.
    """

    def run(batches):
        resource = setup() if setup else None
        try:
            for b in batches:
                yield fn(resource, b)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


# Executors receive this module's code with the task, so they need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
