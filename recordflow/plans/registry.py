"""Jobs that use the schema registry: lookups, usage, versioned reads and
JSON Schema validation of framed and plain JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.framing import be_signed, frame_id, frame_payload
from recordflow.functions.text import text
from recordflow.operators import registry as G
from recordflow.operators.payloads import evaluate_once
from recordflow.session import work_path
from recordflow.sources.archive import distinct_records, of_topics, read_archive, table_path, topic_records
from recordflow.sources.sinks import read_split, write_split
from recordflow.sources.tables import read_registry

FRAMED_TOPICS = ("readings_avro", "evolution_avro", "framed_json", "evolving_json")

READING = T.StructType(
    [
        T.StructField("myField1", T.IntegerType(), True),
        T.StructField("myField2", T.DoubleType(), True),
        T.StructField("myField3", T.StringType(), True),
    ]
)
EVOLUTION = T.StructType([T.StructField("f1", T.StringType(), True), T.StructField("f2", T.IntegerType(), True)])


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_registry(spark, table_path(root, "schema_versions"))


def schema_text(spark: SparkSession, root: str, schema_id: int) -> str:
    """The text of one registered schema (a schema, not data, goes to the driver)."""
    row = registry(spark, root).filter(F.col("schema_id") == schema_id).select("schema_text").first()
    if row is None:
        raise KeyError(f"schema id {schema_id} is not registered")
    return row[0]


def schema_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every framed record's schema id resolved against the registry."""
    raw = of_topics(read_archive(spark, table_path(root, "topic_log")), FRAMED_TOPICS).filter(F.col("value").isNotNull())
    # Only the id is shuffled, not the value that holds it.
    return G.lookup(distinct_records(G.with_schema_id(raw), ["schema_id"]), registry(spark, root)).select(
        "topic", "partition", "offset", "schema_id", "subject", "version", "schema_type", "deleted", "known"
    )


def schema_usage_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and schema id, with subject, version and time bounds."""
    recs = distinct_records(G.with_schema_id(read_archive(spark, table_path(root, "topic_log"))), ["schema_id", "timestamp"])
    return G.usage_by_topic(recs, registry(spark, root))


def subject_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every subject with live versions, its latest version, id and type."""
    return G.subject_versions(registry(spark, root))


def avro_readings_consume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Framed Avro readings decoded with each record's writer schema; records
    that do not decode are quarantined with a reason."""
    recs = topic_records(spark, table_path(root, "topic_log"), "readings_avro", ["value"])
    d = G.decode_avro(recs, registry(spark, root), READING)
    out = out or work_path(spark, "avro_readings_consume")
    cols = ["partition", "offset", "schema_id", "myField1", "myField2", "myField3"]
    schema = write_split(d.select(*cols, F.col("value").alias("raw_value"), "reason", "valid"), out)
    return read_split(spark, out, schema).select(*cols)


def evolution_avro_read(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Avro records of two schema versions read with the newest one; the
    field an older writer lacks takes its default."""
    recs = topic_records(spark, table_path(root, "topic_log"), "evolution_avro", ["key", "value"])
    d = G.decode_avro(recs, registry(spark, root), EVOLUTION, subject="evolution_avro-value")
    d = d.withColumn("key_id", be_signed("key", 8))
    out = out or work_path(spark, "evolution_avro_read")
    cols = ["partition", "offset", "key_id", "version", "f1", "f2"]
    schema = write_split(d.select(*cols, F.col("value").alias("raw_value"), "reason", "valid"), out)
    return read_split(spark, out, schema).select(*cols)


def evolving_json_read(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Framed JSON of two schema versions read as one table."""
    recs = topic_records(spark, table_path(root, "topic_log"), "evolving_json", ["value"])
    d = G.read_json_versions(recs, registry(spark, root), "evolving_json-value", ["field1", "field2"])
    out = out or work_path(spark, "evolving_json_read")
    cols = ["partition", "offset", "version", "field1", "field2"]
    schema = write_split(d.select(*cols, F.col("value").alias("raw_value"), "reason", "valid"), out)
    return read_split(spark, out, schema).select(*cols)

