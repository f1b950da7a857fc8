"""Topics read as tables: the current value of each key, and books merged into their catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.payloads import decode_json
from recordflow.plans.books import BOOK, TOPIC
from recordflow.session import work_path
from recordflow.sources.archive import read_archive, table_path, topic_records
from recordflow.sources.sinks import read_split, write_split
from recordflow.sources.tables import read_books


def keyed_topic_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest record of each key in each topic partition, without keys that a tombstone removed.

    A maximum needs no copy removal, and each task keeps one record a key
    before the shuffle, so a hot key does not gather in one task.
    """
    records = read_archive(spark, table_path(root, "topic_log")).where(F.col("key").isNotNull())
    newest = records.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("value", "offset", "timestamp"), "offset").alias("last")
    )
    return newest.where("last.value is not null").select("topic", "partition", "key", "last.value", "last.offset", "last.timestamp")


def book_catalog_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The book catalog with the newest valid record of each book merged in.

    A record replaces a catalog row that is older than it, or adds the book.
    The merged table is written to ``<out>/catalog``; invalid records stay in
    ``<out>/records/valid=false`` with a reason.
    """
    out = out or work_path(spark, "book_catalog_merge")
    records = topic_records(spark, table_path(root, "topic_log"), TOPIC, ["partition", "offset", "value", "timestamp"])
    schema = write_split(decode_json(records, BOOK, keep=["partition", "offset", "timestamp"]), f"{out}/records")
    newest = read_split(spark, f"{out}/records", schema).groupBy("bookId").agg(
        F.max_by(F.struct("bookName", "bookAuthor", "timestamp"), F.struct("timestamp", "partition", "offset")).alias("new")
    )
    catalog = read_books(spark, table_path(root, "book_catalog"))
    both = catalog.join(newest, F.col("book_id") == F.col("bookId"), "full")
    change = F.when(F.col("book_id").isNull(), "added").when(F.col("new.timestamp") > F.col("updated_at"), "updated").otherwise("kept")
    both = both.withColumn("change", change)

    def merged(old: str, new: str):
        return F.when(F.col("change") == "kept", F.col(old)).otherwise(F.col(new)).alias(old)

    rows = both.select(
        merged("book_id", "bookId"), merged("book_name", "new.bookName"), merged("book_author", "new.bookAuthor"),
        merged("updated_at", "new.timestamp"), "change",
    )
    rows.write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.schema(rows.schema).parquet(f"{out}/catalog")
