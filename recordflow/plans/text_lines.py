"""Jobs over the text_lines topic: words, filters, case and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import text
from recordflow.operators import records as R
from recordflow.operators import sketches
from recordflow.sources.archive import table_path, topic_records

TOPIC = "text_lines"


def lines(spark: SparkSession, root: str, columns=("key", "value")) -> DataFrame:
    """Distinct text_lines records with their position and the given columns."""
    return topic_records(spark, table_path(root, "topic_log"), TOPIC, ["partition", "offset", *columns])


def line_tokens(spark: SparkSession, root: str, lower: bool = True) -> DataFrame:
    """One row per token: partition, offset, key, pos, value (the token)."""
    return R.tokens(lines(spark, root), lower=lower)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every lower-cased word over all text lines."""
    toks = line_tokens(spark, root).select(F.col("value").alias("word"))
    return toks.groupBy("word").count()


def _matching(spark: SparkSession, root: str, word: str, keep: bool) -> DataFrame:
    toks = R.select_key(line_tokens(spark, root), F.col("value"))
    pred = F.col("value").eqNullSafe(F.lit(word.lower()))
    toks = R.filter_records(toks, pred) if keep else R.filter_not(toks, pred)
    return toks.select("partition", "offset", "pos", "key", "value")


def keep_matching_words(spark: SparkSession, root: str, word: str = "orange") -> DataFrame:
    """Tokens keyed by themselves, keeping only those equal to ``word``."""
    return _matching(spark, root, word, keep=True)


def drop_matching_words(spark: SparkSession, root: str, word: str = "orange") -> DataFrame:
    """Tokens keyed by themselves, dropping those equal to ``word``."""
    return _matching(spark, root, word, keep=False)


def lowercase_values(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its value lower-cased; key and position unchanged."""
    recs = R.map_values(lines(spark, root), F.lower(text("value")))
    return recs.select("partition", "offset", "key", "value")


def split_values(spark: SparkSession, root: str) -> DataFrame:
    """One record per single-space token of each line, case unchanged."""
    toks = line_tokens(spark, root, lower=False)
    return toks.select("partition", "offset", "pos", "key", F.col("value").alias("token"))


def approx_top_words(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, found with bounded-memory summaries."""
    toks = line_tokens(spark, root).select(F.col("value").alias("word"))
    return sketches.top_words(toks, n=n)
