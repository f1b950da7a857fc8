"""Counts: per key over all time, per tumbling window, and late records.

Counting uses ``groupBy().count()``, which Spark plans as a partial count in
each task before the shuffle, so a hot key or Zipf-like words send one
partial row per task, not their records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators import scan

WINDOW_SECONDS = 20
# Default grace of the windowed counts: one day minus the 20 s window.
DEFAULT_GRACE_SECONDS = 86_380


def count_by(df: DataFrame, key: Column, name: str = "key", skip_nulls: bool = True) -> DataFrame:
    """Records per value of ``key`` (null keys skipped unless asked)."""
    d = df.withColumn(name, key)
    if skip_nulls:
        d = d.filter(F.col(name).isNotNull())
    return d.groupBy(name).count()


def window_start(ts: str | Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window [start, start + size) holding ts."""
    t = F.col(ts) if isinstance(ts, str) else ts
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(us)) * F.lit(us))


def window_counts(df: DataFrame, key: str, ts: str = "timestamp", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Records per key and tumbling window: key, window_start, window_end, count."""
    return (
        df.groupBy(F.col(key), F.window(ts, f"{seconds} seconds").alias("w"))
        .count()
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def flag_late(
    df: DataFrame,
    grace_seconds: int = DEFAULT_GRACE_SECONDS,
    seconds: int = WINDOW_SECONDS,
    block_offsets: int = 1 << 20,
    keep_stream_time: bool = False,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_start`` and ``late`` to distinct records.

    With ``keep_stream_time`` also add ``stream_time``, the largest
    timestamp at lower offsets of the partition (null for its first record).

    A record is late when its window end plus grace is at or before the
    largest timestamp at lower offsets of its topic partition.  The running
    maximum is a blocked scan over offsets, so a hot partition is split.
    ``newest`` gives the largest timestamp (``start``) of each topic partition
    in records that came before these.
    """
    d = scan.running(
        df,
        group=["topic", "partition"],
        order=["offset"],
        block=scan.offset_blocks("offset", block_offsets),
        value=F.col("timestamp"),
        how="max",
        out="_prior_max",
        inclusive=False,
        start=newest,
    )
    start = window_start("timestamp", seconds)
    end_plus_grace = F.unix_micros(start) + F.lit((seconds + grace_seconds) * 1_000_000)
    late = F.coalesce(end_plus_grace <= F.unix_micros(F.col("_prior_max")), F.lit(False))
    out = d.withColumn("window_start", start).withColumn("late", late)
    if keep_stream_time:
        return out.withColumnRenamed("_prior_max", "stream_time")
    return out.drop("_prior_max")
