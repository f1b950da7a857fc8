"""Jobs over point-of-sale invoices: typed invoices and their line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import json as J
from recordflow.functions.text import text
from recordflow.operators.payloads import Field, evaluate_once, field_checks, typed_value
from recordflow.session import work_path
from recordflow.sources.archive import table_path, topic_records
from recordflow.sources.sinks import read_split, write_split

TOPIC = "pos_invoices"

# Invoice fields; every one optional and nullable, unknown fields ignored.
INVOICE = [
    Field("invoiceNumber", "string", False, True),
    Field("createdTime", "epoch_ms", False, True),
    Field("customerCardNo", "string", False, True),
    Field("totalAmount", "number", False, True),
    Field("numberOfItem", "int", False, True),
    Field("paymentMethod", "string", False, True),
    Field("taxableAmount", "number", False, True),
    Field("cGST", "number", False, True),
    Field("sGCT", "number", False, True),
    Field("cESS", "number", False, True),
    Field("StoreID", "string", False, True),
    Field("PosID", "string", False, True),
    Field("CustomerType", "string", False, True),
    Field("DeliveryType", "string", False, True),
]
ADDRESS = [Field(n, "string", False, True) for n in ("addressLine", "city", "state", "pinCode", "contactNumber")]
LINE_ITEM = [
    Field("ItemCode", "string", False, True),
    Field("ItemDescription", "string", False, True),
    Field("ItemPrice", "number", False, True),
    Field("ItemQty", "int", False, True),
    Field("TotalValue", "number", False, True),
]
ADDRESS_TYPE = "struct<" + ",".join(f"{f.name}:string" for f in ADDRESS) + ">"


def _first_failure(checks: list[tuple[str, Column]], prefix: str = "") -> Column:
    reason = F.lit(None).cast("string")
    for code, failing in reversed(checks):
        reason = F.when(F.coalesce(failing, F.lit(True)), F.lit(prefix + code)).otherwise(reason)
    return reason


def decoded_invoices(spark: SparkSession, root: str) -> DataFrame:
    """All invoice records, decoded; see ``decode_invoices``."""
    return decode_invoices(topic_records(spark, table_path(root, "topic_log"), TOPIC, ["partition", "offset", "value"]))


def decode_invoices(recs: DataFrame) -> DataFrame:
    """Invoices with typed scalar fields, address, items and ``reason``.

    A record is read when it is one strict JSON object whose present fields
    (nested address and line-item fields too) have their declared JSON
    types, JSON null allowed.  Records without a value are left out.
    """
    parsed = recs.filter(F.col("value").isNotNull()).withColumn("_text", text("value"))
    parsed = parsed.withColumn("_doc", J.strict_json(F.col("_text")))
    doc = F.col("_doc")
    parts = parsed.withColumns(
        {
            "_object": J.is_object_text(F.col("_text"), doc),
            "_addr": J.field(doc, "DeliveryAddress"),
            "_items_v": J.field(doc, "invoiceLineItems"),
        }
    ).withColumns({"_addr_kind": J.kind(F.col("_addr")), "_items": J.as_array(F.col("_items_v"))})
    addr, items_v, items = F.col("_addr"), F.col("_items_v"), F.col("_items")
    addr_object = F.coalesce(F.col("_addr_kind").startswith("OBJECT"), F.lit(False))
    items_array = items.isNotNull()

    def item_bad(x):
        k = J.kind(x)
        obj = F.coalesce(k.startswith("OBJECT"), F.lit(False))
        bad = F.lit(False)
        for _, failing in field_checks(x, LINE_ITEM):
            bad = bad | F.coalesce(failing, F.lit(True))
        return ~(obj | F.coalesce(k == "VOID", F.lit(False))) | (obj & bad)

    checks = [("json", ~F.col("_object"))]
    checks += field_checks(doc, INVOICE)
    checks.append(("type:DeliveryAddress", addr.isNotNull() & ~J.is_null(addr) & ~addr_object))
    checks += [(f"DeliveryAddress.{c}", addr_object & f) for c, f in field_checks(addr, ADDRESS)]
    checks.append(("type:invoiceLineItems", items_v.isNotNull() & ~J.is_null(items_v) & ~items_array))
    checks.append(("invoiceLineItems.item", items_array & F.exists(items, item_bad)))
    reason = _first_failure(checks)
    checked = parts.withColumn("reason", reason)
    typed = [typed_value(doc, f).alias(f.name) for f in INVOICE]
    address = F.when(addr_object, F.try_variant_get(addr, "$", ADDRESS_TYPE))
    out = checked.select(
        "partition", "offset", F.col("value").alias("raw_value"), "reason", *typed,
        address.alias("DeliveryAddress"), items.alias("items"),
    ).withColumn("valid", F.col("reason").isNull())
    return evaluate_once(out)


INVOICE_COLUMNS = ["partition", "offset", *[f.name for f in INVOICE], "DeliveryAddress", "line_items"]


def invoice_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write invoices (``<out>/invoices``) with quarantine, and line items
    (``<out>/line_items``), each from one pass over the topic; return the
    valid invoices."""
    d = decoded_invoices(spark, root).withColumn("line_items", F.size("items"))
    d = d.withColumn("line_items", F.when(F.col("items").isNotNull(), F.col("line_items")))
    schema = write_split(d.drop("items"), f"{out}/invoices")
    inv = read_split(spark, f"{out}/invoices", schema)
    # line items are re-derived from the valid invoices' raw values
    line_items(spark, inv).write.mode("overwrite").parquet(f"{out}/line_items")
    return inv


def line_items(spark: SparkSession, invoices: DataFrame) -> DataFrame:
    """One row per non-null line item of readable invoices, with its index.

    ``invoices`` holds the decoded ``items`` array, or the raw value from
    which it is decoded again.
    """
    if "items" in invoices.columns:
        items = F.col("items")
    else:
        items = J.as_array(J.field(J.strict_json(text("raw_value")), "invoiceLineItems"))
    exploded = invoices.select("partition", "offset", "invoiceNumber", F.posexplode(items).alias("pos", "item"))
    exploded = exploded.filter(J.is_object(F.col("item")))
    return exploded.select(
        "partition", "offset", "pos", "invoiceNumber",
        *[typed_value(F.col("item"), f).alias(f.name) for f in LINE_ITEM],
    )


def invoice_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nested invoice JSON as one typed row per readable invoice."""
    out = out or work_path(spark, "invoice_ingest")
    return invoice_tables(spark, root, out).select(*INVOICE_COLUMNS)


def invoice_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Line items of readable invoices, one typed row per non-null item."""
    inv = decoded_invoices(spark, root).filter("valid")
    return line_items(spark, inv)
