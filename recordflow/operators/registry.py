"""Schema registry jobs: resolve framed ids, count schema use, list subjects,
and read payloads written under several schema versions as one table.

The registry holds one row per registered schema version, a small table
that does not grow with the records; it is joined to records with a
size-checked broadcast, or after the records are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import avro
from recordflow.functions import json as J
from recordflow.functions.framing import frame_id, frame_payload
from recordflow.operators.payloads import evaluate_once
from recordflow.operators.positions import bounded_broadcast

REGISTRY_ROWS = 100_000


def with_schema_id(records: DataFrame) -> DataFrame:
    """Add ``schema_id``, unless it is there: the framed id, null when the value is not framed."""
    return records if "schema_id" in records.columns else records.withColumn("schema_id", frame_id("value"))


def lookup(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve each framed record's id to subject, version, type and deleted.

    ``known`` is true exactly when the id names a registry row; deleted
    versions still resolve.
    """
    reg = bounded_broadcast(
        registry.select("schema_id", "subject", "version", "schema_type", "deleted", F.lit(True).alias("known")),
        REGISTRY_ROWS,
    )
    return (
        with_schema_id(records)
        .join(reg, "schema_id", "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
    )


def usage_by_topic(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per topic and schema id with subject and version.

    The records are aggregated first, so only one row per topic and id
    meets the registry.
    """
    agg = (
        with_schema_id(records)
        .groupBy("topic", "schema_id")
        .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )
    reg = registry.select("schema_id", "subject", "version")
    return agg.join(reg, "schema_id", "left").select(
        "topic", "schema_id", "subject", "version", "records", "first_seen", "last_seen"
    )


def subject_versions(registry: DataFrame) -> DataFrame:
    """Live versions per subject, the latest one and its id and type."""
    live = registry.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    latest = F.max_by(F.struct("version", "schema_id", "schema_type"), F.col("version"))
    return (
        live.groupBy("subject")
        .agg(F.array_sort(F.collect_set("version")).alias("versions"), latest.alias("_l"))
        .select(
            "subject",
            "versions",
            F.col("_l.version").alias("latest_version"),
            F.col("_l.schema_id").alias("latest_schema_id"),
            F.col("_l.schema_type").alias("latest_type"),
        )
    )


def subject_schemas(registry: DataFrame, subject: str) -> DataFrame:
    """Versions of one subject with the text of its newest version as reader."""
    rows = registry.filter(F.col("subject") == subject)
    w = Window.partitionBy("subject")
    return rows.select(
        "schema_id",
        "version",
        "schema_type",
        F.col("schema_text").alias("writer_schema"),
        F.max_by("schema_text", "version").over(w).alias("reader_schema"),
    )


def decode_avro(records: DataFrame, registry: DataFrame, fields: T.StructType, subject: str | None = None) -> DataFrame:
    """Decode framed Avro values with their writer schemas into ``fields``.

    Each value's id is looked up among AVRO schemas (of ``subject`` when
    given); the payload must be exactly one record of that schema.  The
    result keeps every non-null record with ``schema_id``, ``version``, the
    typed fields, ``valid`` and ``reason``.  With a subject, a field the
    writer lacks takes the newest version's default.
    """
    reg = registry.filter(F.col("schema_type") == "AVRO")
    if subject is not None:
        schemas = subject_schemas(reg, subject)
    else:
        schemas = reg.select(
            "schema_id", "version", "schema_type",
            F.col("schema_text").alias("writer_schema"), F.col("schema_text").alias("reader_schema"),
        )
    schemas = bounded_broadcast(schemas, REGISTRY_ROWS)
    d = with_schema_id(records.filter(F.col("value").isNotNull())).join(schemas, "schema_id", "left")
    dec = avro.decoder(fields)(frame_payload("value"), F.col("writer_schema"), F.col("reader_schema"))
    reason = (
        F.when(F.col("schema_id").isNull(), F.lit("not framed"))
        .when(F.col("writer_schema").isNull(), F.lit("unknown schema id"))
        .otherwise(F.col("_d.error"))
    )
    out = d.withColumn("_d", F.when(F.col("writer_schema").isNotNull(), dec))
    return out.select(
        "*", *[F.col(f"_d.{f.name}").alias(f.name) for f in fields.fields]
    ).withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop(
        "_d", "writer_schema", "reader_schema"
    )


def read_json_versions(records: DataFrame, registry: DataFrame, subject: str, fields: list[str]) -> DataFrame:
    """Read framed JSON of any version of ``subject`` as one table.

    Fields a version lacks, or that are JSON null, are null.  ``reason`` is
    'frame' (no frame), 'unknown id', 'json' (payload not an object) or null.
    """
    versions = bounded_broadcast(
        registry.filter(F.col("subject") == subject).select("schema_id", "version"), REGISTRY_ROWS
    )
    d = with_schema_id(records.filter(F.col("value").isNotNull())).join(versions, "schema_id", "left")
    d = d.withColumn("_doc", J.strict_json(frame_payload("value").cast("string")))
    doc = F.col("_doc")
    reason = (
        F.when(F.col("schema_id").isNull(), F.lit("frame"))
        .when(F.col("version").isNull(), F.lit("unknown id"))
        .when(~J.is_object(doc), F.lit("json"))
    )
    typed = [F.when(J.is_string(J.field(doc, f)), J.get(doc, f, "string")).alias(f) for f in fields]
    read = d.select("*", reason.alias("reason"), *typed).drop("_doc")
    return evaluate_once(read.withColumn("valid", F.col("reason").isNull()))
