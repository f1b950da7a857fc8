"""Jobs over the purchases topic: names, typed purchases, totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import json as J
from recordflow.functions.text import text
from recordflow.operators import records as R
from recordflow.operators.counts import count_by
from recordflow.operators import scan
from recordflow.operators.payloads import Field, decode_json, evaluate_once
from recordflow.session import work_path
from recordflow.sources.archive import table_path, topic_records
from recordflow.sources.sinks import read_split, write_split

TOPIC = "purchases"

PURCHASE = [Field("firstName", "string"), Field("price", "int")]


def purchase_records(spark: SparkSession, root: str) -> DataFrame:
    return topic_records(
        spark, table_path(root, "topic_log"), TOPIC, ["partition", "offset", "key", "value", "timestamp"]
    )


def first_name(value: str = "value"):
    """The string firstName of a strict JSON object value, else null."""
    doc = J.strict_json(text(value))
    v = J.field(doc, "firstName")
    return F.when(J.is_object(doc) & J.is_string(v), J.get(doc, "firstName", "string"))


def purchase_count_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per firstName found in the value (records without one skipped)."""
    names = evaluate_once(purchase_records(spark, root).select(first_name().alias("firstName")))
    return count_by(names, F.col("firstName"), "firstName")


def rekey_purchases_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase re-keyed by the firstName in its value (null if none)."""
    recs = R.select_key(purchase_records(spark, root), first_name())
    return recs.select("partition", "offset", "key", "value")


def decoded_purchases(spark: SparkSession, root: str, keep: Sequence[str] = ("partition", "offset", "key", "timestamp")) -> DataFrame:
    """Purchases decoded with ``valid``/``reason``; tombstones skipped.

    Record columns that ``keep`` does not name are neither read nor shuffled.
    """
    recs = purchase_records(spark, root)
    return decode_json(recs, PURCHASE, keep=keep)


def valid_purchases(spark: SparkSession, root: str, keep: Sequence[str] = ("partition", "offset", "key", "timestamp")) -> DataFrame:
    return decoded_purchases(spark, root, keep).filter("valid")


def purchase_json_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed purchases; invalid records go to the quarantine side.

    Writes ``<out>/valid=true`` (typed table) and ``<out>/valid=false``
    (partition, offset, raw value, reason) in one pass and returns the
    typed table.
    """
    out = out or work_path(spark, "purchase_json_ingest")
    d = decoded_purchases(spark, root).withColumn("key", text("key"))
    schema = write_split(d.select("partition", "offset", "key", "firstName", "price", "raw_value", "reason", "valid"), out)
    return read_split(spark, out, schema).select("partition", "offset", "key", "firstName", "price")


def running_total(spark: SparkSession, root: str, block_seconds: int = 3600) -> DataFrame:
    """Each valid purchase with its customer's running total in record-time order.

    Order is (timestamp, partition, offset) per firstName.  The scan is
    blocked by record time so a customer with a large share of all
    purchases is still summed by many tasks.
    """
    p = valid_purchases(spark, root).select("partition", "offset", "timestamp", "firstName", F.col("price").cast("bigint").alias("price"))
    totals = scan.running(
        p,
        group=["firstName"],
        order=["timestamp", "partition", "offset"],
        block=scan.time_blocks("timestamp", block_seconds),
        value=F.col("price"),
        how="sum",
        out="total",
    )
    return totals.select("partition", "offset", "firstName", "price", "total")


def customer_bill_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: number of valid purchases and the 64-bit sum of prices."""
    p = valid_purchases(spark, root)
    return p.groupBy("firstName").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price").cast("bigint")).alias("total")
    )
