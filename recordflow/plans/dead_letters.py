"""Jobs over the dead-letter topic: reasons from headers, reingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.records import header_values
from recordflow.session import work_path
from recordflow.sources.archive import table_path, topic_records
from recordflow.sources.sinks import as_records, publish

TOPIC = "dead_letters"


def dead_letters(spark: SparkSession, root: str, columns=("value", "headers", "timestamp")) -> DataFrame:
    return topic_records(spark, table_path(root, "topic_log"), TOPIC, ["partition", "offset", *columns])


def dead_letter_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per error reason and source topic, with time bounds.

    A record counts once under each distinct 'error' header value, or under
    a null reason without one; its source is its first 'source-topic' header.
    """
    d = dead_letters(spark, root)
    reasons = F.array_distinct(F.coalesce(header_values("error"), F.array()))
    src = F.try_element_at(header_values("source-topic"), F.lit(1))
    exploded = d.select(F.explode_outer(reasons).alias("reason"), src.alias("source"), "timestamp")
    return exploded.groupBy("reason", "source").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def reingest_all(spark: SparkSession, root: str, target: str = "purchases", keep_keys_and_headers: bool = False) -> DataFrame:
    """Dead letters as records for ``target``: values only, or with their
    keys and headers when asked."""
    extra = ["key", "headers"] if keep_keys_and_headers else []
    d = dead_letters(spark, root, ["value", *extra])
    return d.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(target).alias("topic"), "value", *extra,
    )


def _publish(df: DataFrame, out: str, target: str) -> None:
    keep = "key" in df.columns
    publish(as_records(df, "value", key="key" if keep else None, headers=F.col("headers") if keep else None), out, target)


def dead_letter_reingest(
    spark: SparkSession, root: str, n: int = 10, target: str = "purchases", out: str | None = None,
    keep_keys_and_headers: bool = False,
) -> DataFrame:
    """The first ``n`` dead letters (by partition, offset) sent back to ``target``
    as values with null keys and no headers (or with them, when asked)."""
    all_ = reingest_all(spark, root, target, keep_keys_and_headers)
    firsts = all_.orderBy("source_partition", "source_offset").limit(n)
    ranked = firsts.select(
        F.row_number().over(Window.orderBy("source_partition", "source_offset")).alias("rank"),
        *[c for c in all_.columns],
    )
    _publish(ranked, out or work_path(spark, "dead_letter_reingest"), target)
    return ranked


def dead_letter_reingest_all(
    spark: SparkSession, root: str, target: str = "purchases", out: str | None = None,
    keep_keys_and_headers: bool = False,
) -> DataFrame:
    """Every dead letter's value sent back to ``target``, keys and headers
    dropped unless asked to keep them."""
    df = reingest_all(spark, root, target, keep_keys_and_headers)
    _publish(df, out or work_path(spark, "dead_letter_reingest_all"), target)
    return df
