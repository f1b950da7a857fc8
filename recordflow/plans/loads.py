"""Jobs that a consumer group runs again and again: new records in, tables and positions out, in one commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.partitioning import key_partition
from recordflow.operators import positions as P
from recordflow.operators import scan
from recordflow.plans.invoices import TOPIC as INVOICES
from recordflow.plans.invoices import decode_invoices, line_items
from recordflow.session import work_path
from recordflow.sources.archive import RECORD_COLUMNS, distinct_records, mark_distinct, of_topics, read_archive, table_path, topic_records
from recordflow.sources.tables import read_commits
from recordflow.streaming.ledger import Ledger

POSITIONS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])
LOADED = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("output", T.StringType()),
     T.StructField("items", T.IntegerType()), T.StructField("next_offset", T.LongType())]
)


def group_start(spark: SparkSession, root: str, ledger: Ledger, group: str, topic: str) -> DataFrame:
    """Where a group goes on in each partition of a topic: where its last run in ``ledger`` ended,
    or its latest commit in the commit log if it has none there."""
    commits = read_commits(spark, table_path(root, "consumer_commits")).where(F.col("topic") == topic)
    logged = P.group_positions(commits, group).select("partition", F.col("next_offset").alias("_logged"))
    own = ledger.newest("positions", ["partition"], POSITIONS)
    both = own.join(logged, "partition", "full")
    return P.bounded_broadcast(both.select("partition", F.coalesce("next_offset", "_logged").alias("next_offset")))


def new_records(records: DataFrame, start: DataFrame) -> DataFrame:
    """Records at or past their partition's position; whole partitions without one."""
    placed = records.join(start, "partition", "left")
    return placed.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")


def ends(records: DataFrame) -> DataFrame:
    """The position after the last record of each partition."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def invoice_atomic_load(spark: SparkSession, root: str, group: str = "invoice-loader", out: str | None = None) -> DataFrame:
    """Load the invoices that ``group`` has not processed into tables, and commit its positions with them.

    Invoices, their line items and quarantined records with a reason go to
    three tables of the ledger at ``out``.  They and the new positions become
    visible in the same instant; a run that fails shows nothing, and one after
    the commit finds nothing new.  Returns a row for each record of this run:
    the table it went to, its line items and the position committed.
    """
    ledger = Ledger(spark, out or work_path(spark, "invoice_atomic_load"))
    number = max(ledger.commits(), default=-1) + 1
    raw = of_topics(read_archive(spark, table_path(root, "topic_log")), INVOICES)
    new = scan.written_once(distinct_records(new_records(raw, group_start(spark, root, ledger, group, INVOICES)), ["value"]))
    if new.isEmpty():
        return spark.createDataFrame([], LOADED)
    decoded = scan.written_once(decode_invoices(new.withColumn("value", F.coalesce("value", F.lit(b"")))))
    good = decoded.where("valid")
    count = F.coalesce(F.size(F.filter("items", lambda i: F.is_variant_null(i) == F.lit(False))), F.lit(0))
    position = ends(new)
    loaded = decoded.select("partition", "offset", F.when(F.col("valid"), "invoices").otherwise("quarantine").alias("output"),
                            F.when(F.col("valid"), count).otherwise(0).alias("items"))
    tables = {
        "invoices": good.drop("raw_value", "reason", "items", "valid"),
        "line_items": line_items(spark, good),
        "quarantine": decoded.where("not valid").select("partition", "offset", "raw_value", "reason"),
        f"run-{number}": loaded.join(P.bounded_broadcast(position), "partition"),
    }
    ledger.commit(number, tables, {"positions": (position, ["partition"], None)})
    return ledger.rows(f"run-{number}", LOADED)


def topic_repartition(spark: SparkSession, root: str, topic: str = "purchases", partitions: int = 2, out: str | None = None) -> DataFrame:
    """A topic's records in another number of partitions, each where producers put its key.

    Records of one source partition keep their order, and offsets count from 0
    without gaps.  Those without a key are spread evenly.  The new topic is an
    archive at ``out`` with every time stamp and header unchanged, so it can be
    read, replayed and committed like any other.
    """
    out = out or work_path(spark, "topic_repartition")
    source = topic_records(spark, table_path(root, "topic_log"), topic)
    moved = source.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
    spread = F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(partitions)).cast("int")
    moved = moved.withColumn("partition", F.coalesce(key_partition("key", partitions), spread))
    block = F.col("source_partition").cast("bigint") * F.lit(1 << 40) + scan.offset_blocks("source_offset")
    placed = scan.running(moved, ["partition"], ["source_partition", "source_offset"], block, F.lit(1).cast("bigint"), "sum", "offset")
    placed = placed.withColumn("offset", F.col("offset") - 1)
    placed.select(*RECORD_COLUMNS, "source_partition", "source_offset").write.parquet(out)
    mark_distinct(spark, out)
    return spark.read.parquet(out).select("source_partition", "source_offset", "key", "value", "partition", "offset")
