"""Sales per store and day, items bought together, and invoice items and text lines republished as Avro."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import avro
from recordflow.functions import json as J
from recordflow.functions.framing import frame, frame_payload
from recordflow.functions.text import text
from recordflow.operators.payloads import evaluate_once, typed_value
from recordflow.operators.positions import bounded_broadcast
from recordflow.operators.scan import written_once
from recordflow.plans.invoices import LINE_ITEM, TOPIC, decode_invoices, decoded_invoices
from recordflow.plans.text_lines import lines
from recordflow.session import work_path
from recordflow.sources.archive import of_topics, read_archive, table_path
from recordflow.sources.sinks import as_records, publish, read_split, write_split

AVRO_NAMES = {"string": "string", "number": "double", "int": "int"}
ENCODERS = {"string": avro.encode_string, "number": avro.encode_double, "int": avro.encode_long}
ITEM_SCHEMA = json.dumps(
    {"type": "record", "name": "InvoiceItem", "fields": [{"name": f.name, "type": AVRO_NAMES[f.kind]} for f in LINE_ITEM]}
)
BROADCAST_ITEMS = 100_000  # more items than this are joined to their pairs by a shuffle


def _supply_schema(spark: SparkSession, out: str, schema_id: int, subject: str, schema: str) -> None:
    row = spark.createDataFrame([(schema_id, subject, "AVRO", schema)], "schema_id int, subject string, schema_type string, schema_text string")
    row.write.mode("overwrite").parquet(f"{out}/schema")


def store_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Invoices, items sold and revenue of each store and UTC day.

    Invoices with equal bytes are one invoice, delivered repeatedly.  Records
    that cannot be read stay in ``<out>/valid=false`` with a reason.
    """
    out = out or work_path(spark, "store_daily_sales")
    none = F.lit(0).cast("bigint")
    quantities = F.transform("items", lambda item: F.coalesce(J.get(item, "ItemQty", "bigint"), none))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("createdTime") / 86_400).cast("int"))
    rows = decoded_invoices(spark, root).select(
        "partition", "offset", "StoreID", day.alias("day"),
        F.coalesce(F.aggregate(quantities, none, lambda total, n: total + n), none).alias("items"),
        F.coalesce("totalAmount", F.lit(0.0)).alias("revenue"),
        F.sha2("raw_value", 256).alias("digest"),
        F.when(~F.col("valid"), F.col("raw_value")).alias("raw_value"), "reason", "valid",
    )
    invoices = read_split(spark, out, write_split(rows, out)).dropDuplicates(["digest"])
    return invoices.groupBy("StoreID", "day").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue")
    )


def invoice_items_avro_publish(spark: SparkSession, root: str, schema_id: int = 101, out: str | None = None) -> DataFrame:
    """Each complete line item of the readable invoices as a framed Avro record.

    Unreadable invoices and incomplete items stay in ``<out>/items/valid=false``
    with a reason.
    """
    out = out or work_path(spark, "invoice_items_avro_publish")
    invoices = decoded_invoices(spark, root).select("partition", "offset", "raw_value", "reason", F.when(F.col("valid"), F.col("items")).alias("items"))
    items = invoices.select("partition", "offset", "raw_value", "reason", F.posexplode_outer("items").alias("pos", "item"))
    items = items.where(F.col("reason").isNotNull() | F.col("pos").isNotNull())
    items = items.select("*", *[typed_value(F.col("item"), f).alias(f.name) for f in LINE_ITEM]).drop("item")
    # Concatenation gives null when any field is null.
    record = frame(schema_id, F.concat(*[ENCODERS[f.kind](f.name) for f in LINE_ITEM]))
    encoded = items.withColumn("value", record)
    reason = F.coalesce("reason", F.when(F.col("value").isNull(), "incomplete item"))
    rows = evaluate_once(encoded.select("partition", "offset", "pos", "value", "raw_value", reason.alias("reason")))
    rows = rows.withColumn("valid", F.col("reason").isNull()).withColumn("raw_value", F.when(~F.col("valid"), F.col("raw_value")))
    published = read_split(spark, f"{out}/items", write_split(rows, f"{out}/items"))
    _supply_schema(spark, out, schema_id, "invoice_items-value", ITEM_SCHEMA)
    publish(as_records(published, "value"), out, "invoice_items")
    return published.select("partition", "offset", "pos", "value")


def avro_text_publish(spark: SparkSession, root: str, schema_id: int = 102, out: str | None = None) -> DataFrame:
    """Each text line as a framed bare Avro string, with the text read back from the published bytes.

    Lines that are not UTF-8 stay in ``<out>/lines/valid=false``.
    """
    out = out or work_path(spark, "avro_text_publish")
    line = text("value")
    valid = F.col("value").isNull() | F.is_valid_utf8(line)
    rows = lines(spark, root, ["value"]).select(
        "partition", "offset", F.when(valid, frame(schema_id, avro.encode_string(line))).alias("value"),
        F.when(~valid, F.col("value")).alias("raw_value"), valid.alias("valid"),
    )
    published = read_split(spark, f"{out}/lines", write_split(rows, f"{out}/lines"))
    schema = json.dumps("string")
    _supply_schema(spark, out, schema_id, "text_lines_avro-value", schema)
    publish(as_records(published, "value"), out, "text_lines_avro")
    decode = avro.decoder(T.StructType([T.StructField("value", T.StringType())]))
    read = decode(frame_payload("value"), F.lit(schema), F.lit(schema))
    return published.select("partition", "offset", "value", read["value"].alias("text"))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items that one invoice holds, with how far their number exceeds chance.

    Invoices with equal bytes are one invoice.  ``lift`` is 1 for items that
    meet as often as independent ones would.
    """
    log = of_topics(read_archive(spark, table_path(root, "topic_log")), TOPIC).select("partition", "offset", "value")
    invoices = decode_invoices(log.dropDuplicates(["value"])).where("valid")
    codes = F.array_compact(F.transform("items", lambda item: J.get(item, "ItemCode", "string")))
    invoices = invoices.select(F.coalesce(F.array_sort(F.array_distinct(codes)), F.array().cast("array<string>")).alias("items"))
    # A null before the items makes every invoice count itself, and an item paired with it counts its invoices.
    invoices = invoices.select(F.concat(F.array(F.lit(None).cast("string")), "items").alias("items"))
    first = invoices.select("items", F.posexplode("items").alias("place", "item_a"))
    rest = F.when(F.col("place") == 0, F.col("items")).otherwise(F.slice("items", F.col("place") + 2, F.size("items")))
    pairs = written_once(first.select("item_a", F.explode(rest).alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("invoices")))
    alone = pairs.where("item_a is null")
    total = alone.where("item_b is null").agg(F.coalesce(F.sum("invoices"), F.lit(0))).first()[0]
    # Pairs far outnumber items, so they are shuffled only when there are too many items to broadcast.
    held = bounded_broadcast(alone.where("item_b is not null").select("item_b", "invoices"), BROADCAST_ITEMS)
    both = pairs.where("item_a is not null")
    for side in ("item_a", "item_b"):
        both = both.join(held.select(F.col("item_b").alias(side), F.col("invoices").alias(f"{side}_invoices")), side)
    chance = F.col("item_a_invoices").cast("double") * F.col("item_b_invoices")
    return both.select("item_a", "item_b", "invoices", (F.col("invoices") * F.lit(float(total)) / chance).alias("lift"))
