"""From raw documents to token ids: filter, remove copies, decontaminate, encode.

Every stage takes the session, the documents that the one before it kept and
the folder of the other tables.  Its result is written as Parquet and read
again by the next, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm import decontaminate, exact_dedup, jaccard_join, pieces, quality_cnn
from recordflow.llm.texts import read_table
from recordflow.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality_cnn.keep_good(spark, docs, root)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without much benchmark text."""
    return decontaminate.drop_contaminated(spark, docs, root)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.piece_ids(spark, docs, root)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("benchmark text", clean_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the ``documents`` table below ``root``."""
    docs, out = read_table(spark, root, "documents"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
