"""Readers for the entity tables, the schema registry and the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType(), True),
        T.StructField("book_name", T.StringType(), True),
        T.StructField("book_author", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("schema_type", T.StringType(), True),
        T.StructField("schema_text", T.StringType(), True),
        T.StructField("registered_at", T.TimestampType(), True),
        T.StructField("deleted", T.BooleanType(), True),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("next_offset", T.LongType(), True),
        T.StructField("commit_time", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)


def read_books(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BOOK_SCHEMA).parquet(path)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PERSON_SCHEMA).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)
