"""Positions in topic partitions: inventory, replay, seek and commits.

Position tables have one row per topic partition (or per group, topic and
partition), so they are small next to the records.  They are joined back to
records with a broadcast only after their size has been checked; past the
bound the join falls back to a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators import scan
from recordflow.session import checkpoint_root

TP = ["topic", "partition"]

# Position tables up to this many rows are broadcast to the record scan.
BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The table is materialised once with a reliable checkpoint in the
    session's checkpoint folder, so counting it and joining it read the
    stored rows instead of recomputing them from the records; larger tables
    are returned as they are and joined with a shuffle.
    """
    checkpoint_root(df.sparkSession)
    small = df.checkpoint(eager=True)
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def inventory(records: DataFrame) -> DataFrame:
    """Per topic partition: first offset, end offset (last + 1), records.

    ``records`` are raw archive rows; exact copies share an offset, so
    counting distinct offsets counts each record once.
    """
    return records.groupBy(*TP).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("records"),
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """End offset (largest offset + 1) of every topic partition present."""
    return records.groupBy(*TP).agg((F.max("offset") + 1).alias("end_offset"))


def last_n(records: DataFrame, n: int) -> DataFrame:
    """Records at or after their partition's end offset minus ``n``."""
    ends = bounded_broadcast(end_offsets(records))
    return records.join(ends, TP).filter(F.col("offset") >= F.col("end_offset") - F.lit(n)).drop("end_offset")


def replay_from_time(records: DataFrame, at: datetime | str) -> DataFrame:
    """Every record from the first offset stamped at or after ``at`` on.

    Later offsets are kept whatever their stamps: this is a seek to an
    offset, not a time filter.  Partitions with no such record give nothing.
    """
    t = F.lit(at).cast("timestamp")
    starts = records.filter(F.col("timestamp") >= t).groupBy(*TP).agg(F.min("offset").alias("_start"))
    return records.join(bounded_broadcast(starts), TP).filter(F.col("offset") >= F.col("_start")).drop("_start")


def offsets_for_times(records: DataFrame, times: Sequence[datetime | str]) -> DataFrame:
    """For each topic partition and requested time, the smallest offset stamped
    at or after it, with that record's timestamp (nulls when none).

    Each record is placed in the slot of requested times it reaches (how
    many requested times are at or before its stamp); one aggregate gives
    the smallest offset per slot, and a suffix minimum over the few slots
    of a partition answers every time.  One pass over the records.
    """
    lit_times = F.array(*[F.lit(t).cast("timestamp") for t in times])
    sorted_times = F.array_sort(F.array_distinct(lit_times))
    # slot = how many requested times are at or before the record's stamp
    slot = F.size(F.filter(sorted_times, lambda x: x <= F.col("timestamp")))
    per_slot = (
        records.filter(F.col("timestamp") >= F.array_min(lit_times))
        .withColumn("_slot", slot)
        .groupBy(*TP, "_slot")
        .agg(F.min_by(F.struct("offset", "timestamp"), F.col("offset")).alias("_first"))
    )
    parts = records.select(*TP).distinct()
    grid = parts.select(*TP, F.posexplode(sorted_times).alias("_i", "at")).withColumn("_slot", F.col("_i") + 1)
    w = Window.partitionBy(*TP).orderBy(F.col("_slot").desc()).rowsBetween(Window.unboundedPreceding, 0)
    best = grid.join(per_slot, [*TP, "_slot"], "left").withColumn(
        "_best", F.min_by(F.col("_first"), F.col("_first.offset")).over(w)
    )
    return best.select(
        *TP, "at", F.col("_best.offset").alias("offset"), F.col("_best.timestamp").alias("timestamp")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition: its latest commit.

    Latest is the largest commit_time, ties to the larger next_offset; a
    reset that moves back still wins when latest.  ``commits`` counts the
    distinct commit rows.
    """
    latest = F.max_by(F.struct("next_offset", "commit_time"), F.struct("commit_time", "next_offset"))
    return (
        commits.dropDuplicates()
        .groupBy("group_id", *TP)
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("commits"))
        .select("group_id", *TP, "_l.next_offset", "_l.commit_time", "commits")
    )


def group_positions(commits: DataFrame, group: str) -> DataFrame:
    """Latest positions of one group: topic, partition, next_offset."""
    return latest_commits(commits.filter(F.col("group_id") == group)).select(*TP, "next_offset")


def commit_processed(records: DataFrame, commits: DataFrame, group: str, topics: Sequence[str]) -> DataFrame:
    """Positions after the group has processed every record of ``topics``.

    Partitions of those topics move to their largest offset + 1 ('new');
    the group's other positions stay ('kept').
    """
    new = (
        records.filter(F.col("topic").isin(list(topics)))
        .groupBy(*TP)
        .agg((F.max("offset") + 1).alias("next_offset"))
        .withColumn("source", F.lit("new"))
    )
    kept = (
        group_positions(commits, group)
        .join(new.select(*TP), TP, "left_anti")
        .withColumn("source", F.lit("kept"))
    )
    return new.unionByName(kept)


def uncommitted(records: DataFrame, commits: DataFrame, group: str, topics: Sequence[str]) -> DataFrame:
    """Records of ``topics`` at or past the group's position; partitions the
    group never committed are returned whole."""
    pos = bounded_broadcast(group_positions(commits, group).filter(F.col("topic").isin(list(topics))))
    r = records.filter(F.col("topic").isin(list(topics)))
    return r.join(pos, TP, "left").filter(
        F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    ).drop("next_offset")


def lag_history(records: DataFrame, commits: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """For every commit, the partition's end at that time and how far the commit trailed it.

    A record has arrived once neither it nor one before it is stamped later.
    Its arrival is thus a running maximum over offsets, and the end at a time a
    running maximum over arrivals; both scans are cut into blocks.  Copies of a
    record do not change a maximum, so ``records`` may hold them.
    """
    arrived = scan.running(
        records.select(*TP, "offset", "timestamp"), TP, ["offset"], scan.offset_blocks(), F.col("timestamp"), "max", "time"
    )
    ends = arrived.groupBy(*TP, "time").agg((F.max("offset") + 1).alias("end"))
    asked = commits.groupBy(*TP, "group_id", F.col("commit_time").alias("time")).agg(F.max("next_offset").alias("committed"))
    events = ends.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    known = scan.running(events, TP, ["time", "asked"], scan.time_blocks("time", block_seconds), F.col("end"), "max", "end_offset")
    first = records.groupBy(*TP).agg(F.min("offset").alias("first"))
    end = F.coalesce("end_offset", "first")
    return known.where("asked").join(first, TP, "left").select(
        "group_id", *TP, F.col("time").alias("commit_time"), "committed", end.alias("end_offset"), (end - F.col("committed")).alias("lag")
    )


def repeated_spans(commits: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Ranges of offsets that a group processed more than once, with how often.

    Each commit adds the offsets from the one before it (inclusive) to its own
    (exclusive); the first adds all below it, and one that moves back adds none.
    Ends of ranges are summed up in order of offset, both scans in blocks.
    """
    at = commits.groupBy("group_id", *TP, "commit_time").agg(F.max("next_offset").alias("to"))
    group = ["group_id", *TP]
    moves = scan.previous_row(at, group, "commit_time", scan.time_blocks("commit_time", block_seconds), ["to"])
    moves = moves.select(*group, F.coalesce("prev.to", F.lit(0).cast("bigint")).alias("from"), "to").where(F.col("to") > F.col("from"))
    ends = F.array(F.struct(F.col("from").alias("offset"), F.lit(1).alias("step")), F.struct(F.col("to").alias("offset"), F.lit(-1).alias("step")))
    ends = moves.select(*group, F.inline(ends)).groupBy(*group, "offset").agg(F.sum("step").alias("step")).where("step != 0")
    depth = scan.running(ends, group, ["offset"], scan.offset_blocks(), F.col("step"), "sum", "times").drop("step")
    # Read backwards, the row before a range's start is its end.
    depth = depth.withColumn("back", -F.col("offset"))
    spans = scan.previous_row(depth, group, "back", scan.offset_blocks("back"), ["offset"], out="next")
    return spans.where("times > 1").select(*group, F.col("offset").alias("from"), F.col("next.offset").alias("to"), "times")


def reprocessed(records: DataFrame, commits: DataFrame, block: int = 4096) -> DataFrame:
    """Every record that a group processed more than once, with how often.

    Ranges and records meet by blocks of offsets, so a long range or a large
    partition spreads over many tasks.  ``records`` must not hold copies.
    """
    spans = repeated_spans(commits)
    blocks = F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))
    spans = spans.withColumn("_block", F.explode(blocks))
    met = records.withColumn("_block", F.floor(F.col("offset") / block)).join(spans, [*TP, "_block"])
    return met.where((F.col("offset") >= F.col("from")) & (F.col("offset") < F.col("to"))).select("group_id", *TP, "offset", "times")


def lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and committed topic partition: committed, end_offset, lag."""
    pos = latest_commits(commits).select("group_id", *TP, F.col("next_offset").alias("committed"))
    return pos.join(end_offsets(records), TP, "left").withColumn(
        "lag", F.col("end_offset") - F.col("committed")
    ).select("group_id", *TP, "committed", "end_offset", "lag")
