"""Sinks: topics stored as files, all-or-nothing batch writes, split outputs.

A topic on files is a Parquet folder ``<root>/topic=<name>/`` holding key
and value columns, so the archive layout and a Kafka topic look alike to a
reader.  ``publish`` writes rows as records; ``read_topic`` reads them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_records(df: DataFrame, value: Column | str, key: Column | str | None = None,
               headers: Column | None = None) -> DataFrame:
    """Shape rows as producer records: binary key (null when not given) and value."""
    def to_bin(c):
        col = F.col(c) if isinstance(c, str) else c
        return F.when(col.isNull(), F.lit(None).cast("binary")).otherwise(col.cast("binary"))

    cols = [
        (to_bin(key) if key is not None else F.lit(None).cast("binary")).alias("key"),
        to_bin(value).alias("value"),
    ]
    if headers is not None:
        cols.append(headers.alias("headers"))
    return df.select(*cols)


def publish(records: DataFrame, root: str, topic: str, mode: str = "append", records_per_file: int = 0) -> None:
    """Write producer records (key, value[, headers]) to a topic on files.

    ``records_per_file`` caps each file (a produce batch); 0 leaves file
    sizes to the writer.
    """
    w = records.write.mode(mode)
    if records_per_file:
        w = w.option("maxRecordsPerFile", records_per_file)
    w.parquet(f"{root.rstrip('/')}/topic={topic}")


def publish_kafka(records: DataFrame, bootstrap: str, topic: str, **options) -> None:
    """Write producer records to a Kafka topic with Spark's Kafka sink."""
    w = records.withColumn("topic", F.lit(topic)).write.format("kafka")
    w = w.option("kafka.bootstrap.servers", bootstrap)
    for k, v in options.items():
        w = w.option(k, str(v))
    w.save()


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Read back a topic on files with its name as the ``topic`` column."""
    return spark.read.parquet(f"{root.rstrip('/')}/topic={topic}").withColumn("topic", F.lit(topic))


def write_split(df: DataFrame, path: str, flag: str = "valid") -> StructType:
    """Write a frame once, split by a boolean column into two outputs.

    Valid and rejected rows land in ``<path>/<flag>=true`` and
    ``<path>/<flag>=false`` from one pass over the input.  Returns the schema
    to read them with, since a side without rows has no files.
    """
    df.write.mode("overwrite").partitionBy(flag).parquet(path)
    return df.schema


def read_split(spark: SparkSession, path: str, schema: StructType, flag: str = "valid", value: bool = True) -> DataFrame:
    """Read one side of a ``write_split`` output; it may have no rows."""
    return spark.read.schema(schema).parquet(path).where(F.col(flag) == value).drop(flag)


def write_batch_atomically(batch: DataFrame, root: str, batch_id: int) -> None:
    """All-or-nothing, replayable write of one micro-batch.

    Each batch owns the folder ``microbatch=<id>``; it is written with
    overwrite semantics through Spark's commit protocol, so files of an
    aborted attempt never become visible and a retried batch replaces its
    earlier output instead of adding to it.  ``read_batches`` passes over a
    batch whose write has not committed.
    """
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/microbatch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of the committed micro-batches below ``root``; none if there is no such batch."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/microbatch=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    folders = [f.getPath().getParent().toString() for f in found or []]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
