"""Invoices checked against a JSON Schema, with the place of each violation."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import text
from recordflow.operators.payloads import evaluate_once
from recordflow.operators.validation import locate_violations
from recordflow.plans.invoices import TOPIC
from recordflow.session import work_path
from recordflow.sources.archive import table_path, topic_records
from recordflow.sources.sinks import read_split, write_split


def _fields(**names: str) -> dict:
    """Fields of each type, their names parted by spaces."""
    return {name: {"type": kind} for kind, several in names.items() for name in several.split()}


INVOICE_SCHEMA = json.dumps(
    {
        "$schema": "http://json-schema.org/draft-07/schema#",
        "definitions": {
            "item": {
                "type": "object",
                "properties": _fields(string="ItemCode ItemDescription", number="ItemPrice TotalValue", integer="ItemQty"),
            }
        },
        "type": "object",
        "properties": _fields(
            string="invoiceNumber paymentMethod StoreID PosID CustomerType DeliveryType",
            number="totalAmount taxableAmount cGST sGCT cESS",
            integer="createdTime numberOfItem",
        )
        | {
            "customerCardNo": {"type": ["string", "null"]},
            "invoiceLineItems": {"type": "array", "items": {"$ref": "#/definitions/item"}},
            "DeliveryAddress": {"type": ["object", "null"], "additionalProperties": {"type": "string"}},
        },
    }
)


def invoice_schema_violations(spark: SparkSession, root: str, schema: str = INVOICE_SCHEMA, out: str | None = None) -> DataFrame:
    """One row for each value in an invoice that breaks ``schema``, with its JSON Pointer and the type expected.

    Valid invoices are written to ``<out>/valid=true``, the others to
    ``<out>/valid=false``.  Records without a value are skipped.
    """
    out = out or work_path(spark, "invoice_schema_violations")
    records = topic_records(spark, table_path(root, "topic_log"), TOPIC, ["value"]).where(F.col("value").isNotNull())
    found = locate_violations(schema)(text("value"))
    checked = evaluate_once(records.select("partition", "offset", "value", found.alias("violations")))
    written = write_split(checked.withColumn("valid", F.size("violations") == 0), out)
    broken = read_split(spark, out, written, value=False).select("partition", "offset", F.inline("violations"))
    return broken.select("partition", "offset", "path", "expected")


# What a stricter schema might ask of invoices: their number, total and items, and an address to deliver to.
STRICTER_SCHEMA = json.dumps(
    {
        "$schema": "http://json-schema.org/draft-07/schema#",
        "definitions": {
            "item": {
                "type": "object",
                "properties": {"ItemCode": {"type": "string", "minLength": 1}, "ItemQty": {"type": "integer"}},
                "required": ["ItemCode", "ItemQty"],
            }
        },
        "type": "object",
        "properties": {
            "totalAmount": {"type": "number"},
            "invoiceLineItems": {"type": "array", "items": {"$ref": "#/definitions/item"}},
        },
        "required": ["invoiceNumber", "totalAmount", "invoiceLineItems"],
        "if": {"properties": {"DeliveryType": {"const": "HOME-DELIVERY"}}, "required": ["DeliveryType"]},
        "then": {
            "properties": {"DeliveryAddress": {"type": "object", "required": ["city"]}},
            "required": ["DeliveryAddress"],
        },
    }
)


def schema_change_impact(spark: SparkSession, root: str, schema: str = STRICTER_SCHEMA) -> DataFrame:
    """Which rules of a schema the archived invoices break, how often, and in how many invoices.

    Run it before a schema is registered.  Each task first counts an invoice's
    violations by rule, so one row per rule and task is shuffled.  In ``path``
    every place in an array is written ``*``.
    """
    records = topic_records(spark, table_path(root, "topic_log"), TOPIC, ["value"]).where(F.col("value").isNotNull())
    found = F.transform(locate_violations(schema, any_index=True)(text("value")), lambda e: F.struct(e["path"], e["keyword"]))
    found = evaluate_once(records.select(found.alias("found")))
    rules = F.transform(
        F.array_distinct("found"),
        lambda rule: F.struct(rule["path"], rule["keyword"], F.size(F.filter("found", lambda e: e == rule)).alias("times")),
    )
    return found.select(F.inline(rules)).groupBy("path", "keyword").agg(
        F.sum("times").alias("violations"), F.count(F.lit(1)).alias("records")
    )
