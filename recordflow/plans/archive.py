"""Jobs over the whole archive: scans, headers, metrics, copies, keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.framing import be_signed
from recordflow.operators import counts, scan, sketches
from recordflow.operators.positions import inventory
from recordflow.sources.archive import (
    RECORD_COLUMNS,
    distinct_records,
    mark_distinct,
    of_topics,
    read_archive,
    table_path,
    topic_records,
)
from recordflow.sources.spans import write_spans


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_archive(spark, table_path(root, "topic_log"))


def topic_scan(spark: SparkSession, root: str, topic: str = "purchases") -> DataFrame:
    """Every record of one topic once, all record columns unchanged."""
    return topic_records(spark, table_path(root, "topic_log"), topic).select(*RECORD_COLUMNS)


def multi_topic_union(spark: SparkSession, root: str, topics: Sequence[str] = ("people", "books")) -> DataFrame:
    """Records of several topics as one frame, none merged across topics."""
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    return topic_records(spark, table_path(root, "topic_log"), list(topics), cols).select(*cols)


def header_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per header of every record, in header order."""
    recs = distinct_records(archive(spark, root).filter(F.size("headers") > 0), ["headers"])
    return recs.select(
        "topic", "partition", "offset", F.posexplode("headers").alias("pos", "h")
    ).select("topic", "partition", "offset", "pos", F.col("h.key").alias("name"), F.col("h.value").alias("value"))


def metric_columns(topics: Sequence[str]) -> list:
    """Per-topic metrics as plain aggregates for ``DataFrame.observe``."""
    cols = []
    for i, t in enumerate(topics):
        mine = F.col("topic") == t
        cols += [
            F.count_if(mine).alias(f"records_{i}"),
            F.count_if(mine & F.col("key").isNull()).alias(f"null_keys_{i}"),
            F.count_if(mine & F.col("value").isNull()).alias(f"null_values_{i}"),
            F.sum(F.when(mine, F.coalesce(F.length("value"), F.lit(0)))).alias(f"value_bytes_{i}"),
            F.min(F.when(mine, F.col("timestamp"))).alias(f"min_ts_{i}"),
            F.max(F.when(mine, F.col("timestamp"))).alias(f"max_ts_{i}"),
        ]
    cols.append(F.count_if(~F.col("topic").isin(*topics) | F.col("topic").isNull()).alias("records_other"))
    return cols


def peek_metrics(
    spark: SparkSession, root: str, topics: Sequence[str] | None = None, sink: str = "noop", sink_path: str | None = None
) -> DataFrame:
    """Pass the distinct records to a sink unchanged while observing metrics.

    The metrics are collected by ``observe`` during the sink's own pass, so
    the data is read once.  Returns one row per topic: records, null keys,
    null values, value bytes and time bounds.  Without ``topics``, those of the
    archive are looked up first.  Records of topics not listed are counted
    under a null topic so totals still add up.
    """
    if topics is None:
        topics = sorted(r["topic"] for r in archive(spark, root).where("topic is not null").select("topic").distinct().collect())
    obs = Observation("peek")
    recs = distinct_records(archive(spark, root)).observe(obs, *metric_columns(list(topics)))
    w = recs.write.format(sink).mode("overwrite")
    w.save(sink_path) if sink_path else w.save()
    m = obs.get
    rows = [
        (t, m[f"records_{i}"], m[f"null_keys_{i}"], m[f"null_values_{i}"], m[f"value_bytes_{i}"] or 0,
         m[f"min_ts_{i}"], m[f"max_ts_{i}"])
        for i, t in enumerate(topics)
        if m[f"records_{i}"]
    ]
    if m["records_other"]:
        rows.append((None, m["records_other"], None, None, None, None, None))
    return spark.createDataFrame(
        rows,
        "topic string, records bigint, null_keys bigint, null_values bigint, value_bytes bigint, "
        "min_ts timestamp, max_ts timestamp",
    )


def flag_retries(records: DataFrame, block_offsets: int = 1 << 20) -> DataFrame:
    """Each record's id and ``copy``: whether its content equals that of the record just before it.

    Contents are compared, and shuffled, as digests.
    """
    content = F.struct("key", "value", F.unix_micros("timestamp").alias("time"), "headers")
    digest = F.unhex(F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256))
    recs = distinct_records(records.withColumn("digest", digest), ["digest"])
    with_prev = scan.previous_row(recs, ["topic", "partition"], "offset", scan.offset_blocks("offset", block_offsets), ["digest"])
    copy = F.coalesce(F.col("digest") == F.col("prev.digest"), F.lit(False))
    return with_prev.select("topic", "partition", "offset", copy.alias("copy"))


def duplicate_delivery_audit(spark: SparkSession, root: str, block_offsets: int = 1 << 20) -> DataFrame:
    """Records a producer retry wrote twice: equal key, value, timestamp and
    headers to the record just before them in their partition.

    ``original_offset`` is the first record of the run of equal neighbours.
    Both scans are blocked by offset ranges, so a hot partition is split.
    """
    flagged = flag_retries(archive(spark, root), block_offsets)
    runs = scan.running(
        flagged,
        group=["topic", "partition"],
        order=["offset"],
        block=scan.offset_blocks("offset", block_offsets),
        value=F.when(~F.col("copy"), F.col("offset")),
        how="max",
        out="original_offset",
    )
    return runs.filter("copy").select("topic", "partition", "offset", "original_offset")


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null keys per topic (HyperLogLog++)."""
    return sketches.distinct_keys(archive(spark, root).select("topic", "key"))


def late_records(spark: SparkSession, root: str, grace_seconds: int = counts.DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Every record with its 20 s window start and whether it came after the
    window closed (window end + grace at or before the partition's largest
    earlier timestamp)."""
    recs = distinct_records(archive(spark, root), ["timestamp"])
    return counts.flag_late(recs, grace_seconds).select("topic", "partition", "offset", "window_start", "late")


def late_record_summary(spark: SparkSession, root: str, grace_seconds: int = counts.DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Per topic and hour of record time: records, late records, and the
    largest delay of a late record behind its partition's stream time, in
    seconds, to help choose a grace period."""
    recs = distinct_records(archive(spark, root), ["timestamp"])
    flagged = counts.flag_late(recs, grace_seconds, keep_stream_time=True)
    delay = F.when(F.col("late"), (F.unix_micros("stream_time") - F.unix_micros("timestamp")) / F.lit(1_000_000))
    return flagged.groupBy("topic", F.timestamp_seconds(F.unix_timestamp("timestamp") - F.pmod(F.unix_timestamp("timestamp"), F.lit(3600))).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.max(delay).alias("max_delay_seconds"),
    )


# Key width in bytes of the topics whose keys are big-endian integers.
KEY_WIDTHS = {"readings_avro": 4, "evolution_avro": 8}


def primitive_key_decode(spark: SparkSession, root: str, widths: dict[str, int] | None = None) -> DataFrame:
    """Binary keys of integer-keyed topics as numbers, with their hex form."""
    widths = widths or KEY_WIDTHS
    recs = topic_records(spark, table_path(root, "topic_log"), list(widths), ["key"])
    value = None
    for t, w in widths.items():
        branch = be_signed("key", w)
        value = F.when(F.col("topic") == t, branch) if value is None else value.when(F.col("topic") == t, branch)
    return recs.select("topic", "partition", "offset", F.upper(F.hex("key")).alias("key_hex"), value.alias("key_value"))


def topic_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each topic partition with first offset, end offset and record count."""
    return inventory(archive(spark, root).select("topic", "partition", "offset"))


def archive_by_topic(
    spark: SparkSession, source: str, out: str, records_per_file: int = 0, topics: Sequence[str] | None = None
) -> None:
    """Rewrite an archive as ``<out>/topic=<name>/`` folders of distinct records.

    Readers that need one topic then prune to its folder, and a stream over
    the folders can add topics later without re-reading earlier ones.  Range
    partitioning on (topic, partition, offset) splits a hot partition over
    several tasks and keeps each output file in offset order.  The result is
    marked as free of copies, and the offsets and times in each file are saved
    beside them, so that jobs on positions open only files they need.
    ``topics`` limits it to some topics.
    """
    recs = read_archive(spark, source)
    recs = distinct_records(recs if topics is None else of_topics(recs, topics)).repartitionByRange("topic", "partition", "offset")
    recs = recs.sortWithinPartitions("topic", "partition", "offset")
    w = recs.write.mode("overwrite").partitionBy("topic")
    if records_per_file:
        w = w.option("maxRecordsPerFile", records_per_file)
    w.parquet(out)
    mark_distinct(spark, out)
    write_spans(spark, out)


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Records and value bytes per topic partition with the partition's share
    of its topic's records, to find hot partitions.

    The share is computed over the per-partition aggregate, one row per
    topic partition.
    """
    sized = archive(spark, root).withColumn("bytes", F.coalesce(F.length("value"), F.lit(0)))
    per = distinct_records(sized, ["bytes"]).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("value_bytes")
    )
    w = Window.partitionBy("topic")
    return per.withColumn("share", F.col("records") / F.sum("records").over(w))


def retry_rate_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records, producer-retry copies among them and their share."""
    counted = flag_retries(archive(spark, root)).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("copy").alias("retry_copies")
    )
    return counted.withColumn("retry_rate", F.col("retry_copies") / F.col("records"))
