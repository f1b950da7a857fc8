"""Which offsets and times each file of an archive holds, so that jobs on positions open only files they need."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.archive import RECORD_SCHEMA, is_folder, read_archive

TP = ["topic", "partition"]
# A hidden folder in the archive's own: readers of records pass over it, and overwriting the archive removes it.
INDEX = "_spans"


def find_spans(records: DataFrame) -> DataFrame:
    """For each file and topic partition the first and last offset, and the latest time stamp."""
    return records.groupBy(F.col("_metadata.file_path").alias("file"), *TP).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.max("timestamp").alias("latest")
    )


def write_spans(spark: SparkSession, path: str) -> None:
    """Save the spans of an archive's folder inside it."""
    find_spans(spark.read.schema(RECORD_SCHEMA).parquet(path)).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{INDEX}")


def saved_spans(spark: SparkSession, path: str) -> DataFrame | None:
    """The archive's saved spans, with those of files that were added since; none if it has no saved ones."""
    if not is_folder(spark, path):
        return None
    try:
        saved = spark.read.parquet(f"{path.rstrip('/')}/{INDEX}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    known = {r["file"] for r in saved.select("file").distinct().collect()}  # Spark's driver lists all files anyway
    added = [f for f in spark.read.schema(RECORD_SCHEMA).parquet(path).inputFiles() if f not in known]
    if not added:
        return saved
    return saved.unionByName(find_spans(_files(spark, path, added)))


def _files(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).option("basePath", path).parquet(*(unquote(f) for f in files))


def read_from(spark: SparkSession, path: str, spans: DataFrame | None, bounds: DataFrame | None) -> DataFrame:
    """Records of the files that may hold offsets at or past ``bound`` in the topic partitions of ``bounds``.

    Other records of those files come along, so filter the result.  Without
    spans the whole archive is read.
    """
    whole = read_archive(spark, path)
    if spans is None:
        return whole
    chosen = [r["file"] for r in spans.join(bounds, TP).where("last >= bound").select("file").distinct().collect()]
    if not chosen:
        return whole.limit(0)
    return _files(spark, path, chosen).withMetadata("offset", whole.schema["offset"].metadata)
