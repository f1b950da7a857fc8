"""Topics read along record time: versions of books, shopping sessions, and purchases with what was known of the buyer.

A customer or book may hold a large share of a topic.  Each job therefore cuts
a key's records into blocks of record time, works on the blocks in parallel, and
carries one small row a block from each to the next.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import scan
from recordflow.operators.payloads import decode_json
from recordflow.plans import books, people
from recordflow.plans.purchases import valid_purchases
from recordflow.sources.archive import of_topics, read_archive, table_path, topic_records


def book_history(spark: SparkSession, root: str, block_seconds: int = 3600) -> DataFrame:
    """Every version of each book with the time span in which it was current.

    A version begins with a valid record whose name or author differs from the
    record before it, and ends where the next begins; the last has no end.  Of
    records with one timestamp the last written counts.
    """
    log = of_topics(read_archive(spark, table_path(root, "topic_log")), books.TOPIC)
    valid = decode_json(log, books.BOOK, keep=["partition", "offset", "timestamp"]).where("valid")
    # A maximum takes no notice of copies, so they need no shuffle of their own.
    last = F.max_by(F.struct("bookName", "bookAuthor"), F.struct("partition", "offset"))
    states = valid.groupBy("bookId", "timestamp").agg(last.alias("book"))
    states = scan.previous_row(states, ["bookId"], "timestamp", scan.time_blocks("timestamp", block_seconds), ["book"])
    versions = states.where(F.col("prev").isNull() | (F.col("prev.book") != F.col("book")))
    # Read backwards, the row before a version is the one that ended it.
    versions = versions.select("bookId", "book", "timestamp", (-F.unix_micros("timestamp")).alias("back"))
    block = F.floor(F.col("back") / F.lit(block_seconds * 1_000_000))
    spans = scan.previous_row(versions, ["bookId"], "back", block, ["timestamp"], out="next")
    return spans.select(
        F.col("bookId").alias("book_id"), F.col("timestamp").alias("valid_from"), F.col("next.timestamp").alias("valid_to"),
        F.col("book.bookName").alias("book_name"), F.col("book.bookAuthor").alias("book_author"),
    )


def purchase_sessions(spark: SparkSession, root: str, pause: timedelta = timedelta(minutes=30), block_seconds: int = 3600) -> DataFrame:
    """Each customer's purchases in sessions, which end when ``pause`` passes without a purchase.

    Purchases in a block of record time no longer than the pause always share a
    session, so each block is summed first, where the records are read.  What is
    left to join has one row for each of a customer's blocks, however many
    purchases they made in it.
    """
    p = valid_purchases(spark, root, ["timestamp"]).select("firstName", "timestamp", F.col("price").cast("bigint").alias("price"))
    longest = max(pause, timedelta(microseconds=1)) / timedelta(seconds=1)
    block = scan.time_blocks("timestamp", min(block_seconds, longest))
    parts = p.where("timestamp is not null").groupBy("firstName", block.alias("block")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("price").alias("sum")
    )
    in_order = Window.partitionBy("firstName").orderBy("first")
    before = F.lag("last").over(in_order)
    begins = before.isNull() | (F.col("first") > before + F.lit(pause))
    parts = parts.withColumn("start", F.when(begins, F.col("first")))
    parts = parts.withColumn("session_start", F.last("start", ignorenulls=True).over(in_order))
    return parts.groupBy("firstName", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("purchases"), F.sum("sum").alias("total")
    )


def purchase_person_join(spark: SparkSession, root: str, block_seconds: int = 3600) -> DataFrame:
    """Every valid purchase with the newest person record its customer had at that moment.

    The newest record so far is a running maximum over both topics in order of
    time, persons before purchases of the same instant.
    """
    columns = ["timestamp", "partition", "offset"]
    log = topic_records(spark, table_path(root, "topic_log"), people.TOPIC, [*columns, "value"])
    known = decode_json(log, people.PERSON, keep=columns).where("valid")
    known = known.select("firstName", "timestamp", F.struct(*columns, "lastName", "age").alias("person"))
    bought = valid_purchases(spark, root).select("firstName", "timestamp", F.struct("partition", "offset", "price").alias("purchase"))
    events = known.unionByName(bought, allowMissingColumns=True).withColumn("bought", F.col("purchase").isNotNull())
    newest = scan.running(
        events, ["firstName"], ["timestamp", "bought"], scan.time_blocks("timestamp", block_seconds), F.col("person"), "max", "newest"
    )
    return newest.where("bought").select(
        "purchase.partition", "purchase.offset", "firstName", "purchase.price", "newest.lastName", "newest.age"
    )
