"""Jobs over people: decode the people topic, export the roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import avro
from recordflow.functions.framing import frame
from recordflow.operators.payloads import Field, decode_json, required_reasons, to_json_records
from recordflow.session import work_path
from recordflow.sources.archive import table_path, topic_records
from recordflow.sources.sinks import as_records, publish, read_split, write_split
from recordflow.sources.tables import read_people

TOPIC = "people"

PERSON = [Field("firstName", "string"), Field("lastName", "string"), Field("age", "int")]
PERSON_JSON = [("first_name", "firstName"), ("last_name", "lastName"), ("age", "age")]
# Writer schema of the framed Avro export of the roster.
PERSON_AVRO_SCHEMA = (
    '{"type":"record","name":"Person","fields":['
    '{"name":"person_id","type":"long"},'
    '{"name":"first_name","type":["null","string"]},'
    '{"name":"last_name","type":["null","string"]},'
    '{"name":"age","type":["null","int"]}]}'
)


def decoded_people(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """People records decoded with ``valid``/``reason``; tombstones skipped."""
    recs = records if records is not None else topic_records(
        spark, table_path(root, "topic_log"), TOPIC, ["partition", "offset", "value"]
    )
    return decode_json(recs, PERSON)


def person_json_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed people; malformed, incomplete, mistyped or over-full records are
    quarantined with partition, offset, raw value and reason."""
    out = out or work_path(spark, "person_json_ingest")
    d = decoded_people(spark, root)
    schema = write_split(d.select("partition", "offset", "firstName", "lastName", "age", "raw_value", "reason", "valid"), out)
    return read_split(spark, out, schema).select("partition", "offset", "firstName", "lastName", "age")


def friends(people: DataFrame) -> DataFrame:
    """Valid people as friend records: key firstName, value {firstName, lastName}."""
    return to_json_records(
        people.filter("valid"), [("firstName", "firstName"), ("lastName", "lastName")]
    ).select("partition", "offset", F.col("firstName").alias("key"), "value")


def rekey_by_full_name(people: DataFrame) -> DataFrame:
    """Valid people keyed by 'first last' with the age as text for value."""
    return people.filter("valid").select(
        "partition",
        "offset",
        F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("key"),
        F.col("age").cast("string").alias("value"),
    )


def roster(spark: SparkSession, root: str) -> DataFrame:
    return read_people(spark, table_path(root, "person_roster"))


def person_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every roster person as compact JSON {firstName, lastName, age}, nulls kept."""
    df = to_json_records(roster(spark, root), PERSON_JSON).select("person_id", "value")
    publish(as_records(df, "value"), out or work_path(spark, "person_json_export"), "people_json")
    return df


def person_json_export_mapped(
    spark: SparkSession, root: str, mapping: Sequence[tuple[str, str]] = (("first_name", "name"), ("age", "years"))
) -> DataFrame:
    """Roster people as JSON through an ordered column-to-name mapping."""
    return to_json_records(roster(spark, root), list(mapping)).select("person_id", "value")


def validated_person_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roster people as JSON, each checked against the person schema.

    firstName, lastName and age are required and null counts as missing;
    ``reason`` lists failing fields.  Valid rows are published to the
    output topic; invalid ones to an error topic with an 'error' header.
    """
    p = to_json_records(roster(spark, root), PERSON_JSON)
    reason = required_reasons(p, PERSON_JSON)
    df = p.select("person_id", "value", reason.isNull().alias("valid"), reason.alias("reason"))
    out = out or work_path(spark, "validated_person_export")
    header = F.array(F.struct(F.lit("error").alias("key"), F.encode(F.col("reason"), "UTF-8").alias("value")))
    routed = df.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.when(~F.col("valid"), header).alias("headers"),
        F.when(F.col("valid"), F.lit("people_valid")).otherwise(F.lit("people_errors")).alias("topic"),
    )
    routed.write.mode("overwrite").partitionBy("topic").parquet(out)
    return df


def avro_person_values(people: DataFrame, schema_id: int = 100) -> DataFrame:
    """Framed Avro values of roster rows (person_id long, names and age optional)."""
    payload = F.concat(
        avro.encode_long("person_id"),
        avro.encode_optional("first_name", avro.encode_string),
        avro.encode_optional("last_name", avro.encode_string),
        avro.encode_optional("age", avro.encode_long),
    )
    return people.select("person_id", frame(schema_id, payload).alias("value"))


def avro_person_export(spark: SparkSession, root: str, schema_id: int = 100, out: str | None = None) -> DataFrame:
    """Every roster person as a framed Avro record under ``schema_id``.

    The writer schema is supplied with the output as ``<out>/schema``
    (id and text), so readers can resolve the id.
    """
    df = avro_person_values(roster(spark, root), schema_id)
    out = out or work_path(spark, "avro_person_export")
    spark.createDataFrame([(schema_id, "people-value", PERSON_AVRO_SCHEMA)], "schema_id int, subject string, schema_text string") \
        .write.mode("overwrite").parquet(f"{out}/schema")
    publish(as_records(df, "value"), out, "people_avro")
    return df
