"""Jobs over books: list the catalog, publish it as JSON, read it back."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.framing import frame
from recordflow.operators.payloads import Field, decode_json, to_json_records
from recordflow.session import work_path
from recordflow.sources.archive import table_path, topic_records
from recordflow.sources.sinks import as_records, publish, read_split, write_split
from recordflow.sources.tables import read_books

TOPIC = "books"
BOOK = [Field("bookId", "long"), Field("bookName", "string"), Field("bookAuthor", "string")]
BOOK_JSON = [("bookId", "bookId"), ("bookName", "bookName"), ("bookAuthor", "bookAuthor")]


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog book with its declared fields, values unchanged."""
    b = read_books(spark, table_path(root, "book_catalog"))
    return b.select(
        F.col("book_id").alias("bookId"), F.col("book_name").alias("bookName"), F.col("book_author").alias("bookAuthor")
    )


def book_json(spark: SparkSession, root: str) -> DataFrame:
    b = table_scan(spark, root).withColumn("book_id", F.col("bookId"))
    return to_json_records(b, BOOK_JSON).select("book_id", "value")


def book_json_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every book as a keyless compact JSON record on the books topic."""
    df = book_json(spark, root)
    publish(as_records(df, "value"), out or work_path(spark, "book_json_publish"), "books")
    return df


def book_json_consume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the books topic into typed books; bad records to an error table."""
    recs = topic_records(spark, table_path(root, "topic_log"), TOPIC, ["partition", "offset", "value"])
    d = decode_json(recs, BOOK)
    out = out or work_path(spark, "book_json_consume")
    schema = write_split(d.select("partition", "offset", "bookId", "bookName", "bookAuthor", "raw_value", "reason", "valid"), out)
    return read_split(spark, out, schema).select("partition", "offset", "bookId", "bookName", "bookAuthor")


def draft4_schema(schema: T.StructType, title: str) -> dict:
    """A draft-04 JSON schema derived from a row type (not from data).

    Non-nullable fields are required with their type; nullable ones are
    ``oneOf`` null or the type and not required.  No other fields allowed.
    """
    def jtype(dt):
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return "integer"
        if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
            return "number"
        if isinstance(dt, T.BooleanType):
            return "boolean"
        if isinstance(dt, T.StringType):
            return "string"
        raise ValueError(f"no JSON schema type for {dt}")

    props, required = {}, []
    for f in schema.fields:
        if f.nullable:
            props[f.name] = {"oneOf": [{"type": "null", "title": "Not included"}, {"type": jtype(f.dataType)}]}
        else:
            props[f.name] = {"type": jtype(f.dataType)}
            required.append(f.name)
    return {
        "$schema": "http://json-schema.org/draft-04/schema#",
        "title": title,
        "type": "object",
        "additionalProperties": False,
        "properties": props,
        "required": required,
    }


BOOK_ROW = T.StructType(
    [
        T.StructField("bookId", T.LongType(), False),
        T.StructField("bookName", T.StringType(), True),
        T.StructField("bookAuthor", T.StringType(), True),
    ]
)


def book_json_schema_publish(spark: SparkSession, root: str, schema_id: int = 200, out: str | None = None) -> DataFrame:
    """Books as framed JSON under ``schema_id`` with a draft-04 schema derived
    from the row type, registered beside the output as ``<out>/schema``."""
    df = book_json(spark, root).select("book_id", frame(schema_id, F.encode("value", "UTF-8")).alias("value"))
    out = out or work_path(spark, "book_json_schema_publish")
    text = json.dumps(draft4_schema(BOOK_ROW, "Book"))
    spark.createDataFrame([(schema_id, "books-value", "JSON", text)], "schema_id int, subject string, schema_type string, schema_text string") \
        .write.mode("overwrite").parquet(f"{out}/schema")
    publish(as_records(df, "value"), out, "books_framed")
    return df
