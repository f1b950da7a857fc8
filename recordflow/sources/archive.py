"""The record frame and readers for archived topics.

An archive is Parquet holding records of many topics.  It may contain exact
copies of a record (the same topic, partition and offset written twice);
``distinct_records`` keeps one of each.  Producer retries, which repeat a
record at a new offset, are records of their own and are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType(), True),
            T.StructField("value", T.BinaryType(), True),
        ]
    ),
    True,
)

# Column names and types of Spark's Kafka source, plus headers.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("headers", HEADER_TYPE, True),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

# An empty file of this name in an archive's folder says that it holds no
# copies, so jobs skip the shuffle that drops them.  Spark's readers pass over
# it, and overwriting the folder removes it.
DISTINCT_MARK = "_distinct_records"


def _marker(spark: SparkSession, path: str):
    """The file system and place of an archive's marker."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{DISTINCT_MARK}")
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def archive_is_distinct(spark: SparkSession, path: str) -> bool:
    """Whether the archive at ``path`` is marked as free of copies."""
    files, place = _marker(spark, path)
    return is_folder(spark, path) and files.exists(place)


def mark_distinct(spark: SparkSession, path: str) -> None:
    """Mark a folder that was written without copies."""
    files, place = _marker(spark, path)
    files.create(place).close()


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables.

    Tables are stored as ``<root>/<name>.parquet``; that path may be one
    file or a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parquet"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive with the declared record schema, never an inferred one.

    The offsets of an archive without copies carry that as metadata, which
    ``distinct_records`` reads; remove it before a union with other records.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return records.withMetadata("offset", {DISTINCT_MARK: True}) if archive_is_distinct(spark, path) else records


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system that Spark reads, is a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def archive_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Read an archive folder as a stream of records.

    A micro-batch takes so many files, or files of about so many bytes, and at
    least one; Spark allows one of the two limits.

    ``path`` is a folder of Parquet files, or one ``.parquet`` file, in
    which case its folder is watched with a filter on the file name.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    clean = path.rstrip("/")
    if is_folder(spark, clean):
        return reader.load(clean)
    folder, name = clean.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(folder)


def kafka_stream(spark: SparkSession, bootstrap: str, topics: Sequence[str], **options) -> DataFrame:
    """Read live topics through Spark's Kafka source with headers.

    The result has the record frame; ``options`` pass through to the
    source, for example ``startingOffsets`` or ``maxOffsetsPerTrigger``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("includeHeaders", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load().select(*RECORD_COLUMNS)


def of_topics(df: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Keep records of the given topic or topics (pushed to the scan)."""
    if isinstance(topics, str):
        return df.filter(F.col("topic") == topics)
    return df.filter(F.col("topic").isin(list(topics)))


def distinct_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record: drop exact archive copies of (topic, partition, offset).

    ``columns`` names the other columns to keep; pruning them before the
    shuffle keeps the exchange narrow.  Records of an archive that is marked as
    free of copies are not shuffled.  The shuffle is keyed on the record id,
    which has no hot values, so it spreads evenly whatever the skew of keys or
    topics.
    """
    keep = list(RECORD_ID)
    for c in columns if columns is not None else RECORD_COLUMNS:
        if c not in keep:
            keep.append(c)
    if df.schema["offset"].metadata.get(DISTINCT_MARK):
        return df.select(*keep)
    return df.select(*keep).dropDuplicates(RECORD_ID)


def topic_records(
    spark: SparkSession, path: str, topics: str | Iterable[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """The distinct records of some topics of an archive."""
    return distinct_records(of_topics(read_archive(spark, path), topics), columns)

