"""Jobs on positions: seek, first and last N, time replay, commits, lag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import positions as P
from recordflow.sources.archive import distinct_records, read_archive, table_path
from recordflow.sources.spans import read_from, saved_spans
from recordflow.sources.tables import read_commits

DEFAULT_REPLAY_TIME = datetime(2026, 3, 5, tzinfo=timezone.utc)
# Midnights (UTC) of the archived week, the default requested times.
DEFAULT_TIMES = tuple(datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(days=i) for i in range(7))


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_archive(spark, table_path(root, "topic_log"))


def commits(spark: SparkSession, root: str) -> DataFrame:
    return read_commits(spark, table_path(root, "consumer_commits"))


def _from(spark: SparkSession, root: str, topic: str, partition: int | None, start: int | None) -> DataFrame:
    """Records of one partition from an offset on.

    Without a partition it is the topic's smallest, without a start its first
    offset + 15.  Only two numbers travel to the driver; they become literal
    filters that reach the Parquet scan, and an archive with saved spans is
    opened only where they lead.
    """
    path = table_path(root, "topic_log")
    spans = saved_spans(spark, path)
    recs = (spans.withColumn("offset", F.col("first")) if spans is not None else archive(spark, root)).filter(F.col("topic") == topic)
    if partition is None:
        partition = recs.agg(F.min("partition")).first()[0]
    if start is None:
        first = recs.filter(F.col("partition") == partition).agg(F.min("offset")).first()[0]
        start = None if first is None else first + 15
    here = (F.col("topic") == topic) & (F.col("partition") == F.lit(partition)) & (F.col("offset") >= F.lit(start))
    if spans is not None:
        bounds = spark.createDataFrame([(topic, partition, start)], "topic string, partition int, bound long")
        return read_from(spark, path, spans, bounds).where(here)
    return archive(spark, root).where(here)


def seek(spark: SparkSession, root: str, topic: str, partition: int | None, start: int | None) -> DataFrame:
    return distinct_records(_from(spark, root, topic, partition, start), ["key", "value", "timestamp"])


def offset_seek_scan(
    spark: SparkSession, root: str, topic: str = "purchases", partition: int | None = None, start: int | None = None
) -> DataFrame:
    """One partition of a topic from a start offset on, inclusive."""
    return seek(spark, root, topic, partition, start).select("offset", "key", "value", "timestamp")


def first_n_records(
    spark: SparkSession, root: str, topic: str = "purchases", partition: int | None = None,
    start: int | None = None, n: int = 15,
) -> DataFrame:
    """Exactly ``n`` records of one partition from ``start`` in offset order.

    The offsets are found first, so only the payloads of those records are shuffled.
    """
    recs = _from(spark, root, topic, partition, start)
    offsets = recs.select("offset").distinct().orderBy("offset").limit(n)
    last = offsets.agg(F.max("offset")).first()[0]
    firsts = distinct_records(recs.where(F.col("offset") <= F.lit(last)), ["key", "value"])
    return firsts.select(F.row_number().over(Window.orderBy("offset")).alias("rank"), "offset", "key", "value")


def last_n_records(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The records at or after each partition's end offset minus ``n``."""
    path = table_path(root, "topic_log")
    spans = saved_spans(spark, path)
    bounds = None if spans is None else spans.groupBy(*P.TP).agg((F.max("last") + 1 - F.lit(n)).alias("bound"))
    return distinct_records(P.last_n(read_from(spark, path, spans, bounds), n), ["key", "value", "timestamp"])


def timestamp_replay(spark: SparkSession, root: str, at: datetime | str = DEFAULT_REPLAY_TIME) -> DataFrame:
    """Every partition replayed from its first record stamped at or after ``at``."""
    path = table_path(root, "topic_log")
    spans = saved_spans(spark, path)
    # The first record to replay is in a file whose latest time is late enough, or in no file at all.
    bounds = None if spans is None else spans.where(F.col("latest") >= F.lit(at).cast("timestamp")).groupBy(*P.TP).agg(F.min("first").alias("bound"))
    return distinct_records(P.replay_from_time(read_from(spark, path, spans, bounds), at), ["timestamp"])


def offsets_for_times(spark: SparkSession, root: str, times: Sequence[datetime | str] = DEFAULT_TIMES) -> DataFrame:
    """Earliest offset at or after each requested time, per topic partition."""
    recs = archive(spark, root).select("topic", "partition", "offset", "timestamp")
    return P.offsets_for_times(recs, list(times))


def committed_positions_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each group's current position in every topic partition it committed."""
    return P.latest_commits(commits(spark, root))


def commit_positions(
    spark: SparkSession, root: str, group: str = "billing-app", topics: Sequence[str] = ("purchases",)
) -> DataFrame:
    """The group's positions after processing ``topics``: new ones merged over saved ones."""
    recs = archive(spark, root).select("topic", "partition", "offset")
    return P.commit_processed(recs, commits(spark, root), group, list(topics))


def uncommitted_records(
    spark: SparkSession, root: str, group: str = "billing-app", topics: Sequence[str] = ("purchases",)
) -> DataFrame:
    """Records of ``topics`` the group has not processed yet."""
    left = P.uncommitted(archive(spark, root), commits(spark, root), group, list(topics))
    return distinct_records(left, ["key", "value"])


def consumer_lag_history(spark: SparkSession, root: str) -> DataFrame:
    """How far each commit trailed the end its partition had at that time."""
    return P.lag_history(archive(spark, root), commits(spark, root))


def reprocessed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record that a group processed more than once because its position was set back."""
    return P.reprocessed(distinct_records(archive(spark, root), []), commits(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far every group's position trails each committed partition's end."""
    recs = archive(spark, root).select("topic", "partition", "offset")
    return P.lag(recs, commits(spark, root))
