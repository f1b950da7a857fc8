"""Customer bills kept up to date from new purchases, and purchases repaired from dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import json as J
from recordflow.functions.text import text
from recordflow.operators import scan
from recordflow.operators.payloads import decode_json, evaluate_once
from recordflow.plans.dead_letters import dead_letters
from recordflow.plans.loads import ends, group_start, new_records
from recordflow.plans.purchases import PURCHASE, TOPIC
from recordflow.session import work_path
from recordflow.sources.archive import distinct_records, of_topics, read_archive, table_path
from recordflow.sources.sinks import as_records, publish, read_split, write_split
from recordflow.streaming.ledger import Ledger


CUSTOMERS = T.StructType(
    [T.StructField("firstName", T.StringType()), T.StructField("billed_before", T.LongType()),
     T.StructField("new_purchases", T.LongType()), T.StructField("total", T.LongType())]
)


def billing_catch_up(spark: SparkSession, root: str, group: str = "billing-app", out: str | None = None) -> DataFrame:
    """Each customer's total with the purchases that ``group`` had not billed yet.

    Totals, a bill for each customer with new purchases, and the group's new
    positions go to the ledger at ``out`` in one commit, so a crash leaves all
    of them as they were.  A later run goes on from there and decodes only the
    purchases past those positions.  The first one has no saved totals: what
    lies below the group's position is then summed from the topic.
    """
    ledger = Ledger(spark, out or work_path(spark, "billing_catch_up"))
    number = max(ledger.commits(), default=-1) + 1
    raw = of_topics(read_archive(spark, table_path(root, "topic_log")), TOPIC)
    start = group_start(spark, root, ledger, group, TOPIC)
    records = distinct_records(new_records(raw, start) if number else raw, ["value"])
    valid = decode_json(records, PURCHASE).where("valid").join(start, "partition", "left")
    new = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    price = F.col("price").cast("bigint")
    bills = valid.groupBy("firstName").agg(
        F.coalesce(F.sum(F.when(~new, price)), F.lit(0)).alias("old"), F.count_if(new).alias("n"), F.coalesce(F.sum(F.when(new, price)), F.lit(0)).alias("more")
    )
    saved = ledger.newest("customers", ["firstName"], CUSTOMERS).select("firstName", F.col("total").alias("saved"), F.col("new_purchases").alias("were_new"))
    both = bills.join(saved, "firstName", "full").where("saved is null or n > 0 or were_new > 0")
    before = F.coalesce("saved", "old")
    customers = scan.written_once(both.select(
        "firstName", before.alias("billed_before"), F.coalesce("n", F.lit(0)).alias("new_purchases"), (before + F.coalesce("more", F.lit(0))).alias("total")
    ))
    bill = J.compact_json(("firstName", F.col("firstName")), ("totalAmount", F.col("total")))
    tables = {"bills": as_records(customers.where("new_purchases > 0"), bill, key="firstName")}
    ledger.commit(number, tables, {"customers": (customers, ["firstName"], None), "positions": (ends(raw), ["partition"], None)})
    return ledger.newest("customers", ["firstName"], CUSTOMERS)


def dead_letter_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every dead letter, with name and price where it is a purchase once a quoted price is read as a number.

    Those are published to the purchases topic, keyed by name; the others are
    parked in ``<out>/repaired=false`` with their key, value, headers and a reason.
    """
    out = out or work_path(spark, "dead_letter_repair")
    letters = dead_letters(spark, root, ["key", "value", "headers"]).withColumn("_text", text("value"))
    parsed = letters.withColumn("_doc", J.strict_json(F.col("_text")))
    doc = F.col("_doc")
    price = J.field(doc, "price")
    digits = J.is_string(price) & J.get(doc, "price", "string").rlike(r"\A-?[0-9]+\z")
    number = (J.is_integer_token(price) | digits) & J.fits(price, "int")
    reason = (
        F.when(~J.is_object_text(F.col("_text"), doc), "json")
        .when(~J.has_exactly(F.col("_text"), ["firstName", "price"]), "fields")
        .when(~J.is_string(J.field(doc, "firstName")), "type:firstName")
        .when(~F.coalesce(number, F.lit(False)), "type:price")
    )
    checked = parsed.withColumn("reason", reason).withColumn("repaired", F.col("reason").isNull())
    typed = [F.when(F.col("repaired"), J.get(doc, name, to)).alias(name) for name, to in (("firstName", "string"), ("price", "int"))]
    rows = evaluate_once(checked.select("partition", "offset", "key", "value", "headers", "reason", "repaired", *typed))
    schema = write_split(rows, out, "repaired")
    repaired, parked = (read_split(spark, out, schema, "repaired", side) for side in (True, False))
    purchase = J.compact_json(("firstName", F.col("firstName")), ("price", F.col("price")))
    publish(as_records(repaired, purchase, key="firstName"), f"{out}-topics", TOPIC)
    both = repaired.withColumn("repaired", F.lit(True)).unionByName(parked.withColumn("repaired", F.lit(False)))
    return both.select("partition", "offset", "repaired", "firstName", "price")
