"""Exact duplicate removal that shuffles only rows whose text may repeat.

The first pass hashes every text to two positions of a Bloom filter and keeps
the positions that more than one row hit, as 64-bit words of the filter.  The
second pass tests each row against those words: a row that misses has a text
of its own and passes straight through.  The others shuffle by the SHA-256 of
their text.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.texts import read_table
from recordflow.session import checkpoint_root

FILTER_BITS = 1 << 40
BROADCAST_WORDS = 2_000_000  # 16 bytes of data each


def _positions(text: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(text, F.lit(k)), F.lit(FILTER_BITS)) for k in (1, 2)]


def repeated_bits(texts: DataFrame, text: str) -> DataFrame:
    """Filter words (``word``, ``bits``) with the positions that at least two rows hit.

    Counts are added up within each task first, so a text that a third of all
    rows share sends one row from each.
    """
    position = F.explode(F.array(*_positions(F.coalesce(F.col(text), F.lit("")))))
    hit = texts.select(position.alias("position")).groupBy("position").count().where("count > 1")
    return hit.groupBy((F.col("position") / 64).cast("long").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(position % 64 as int))")).alias("bits")
    )


def split_repeats(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` as (rows whose text is surely unique, rows whose text may repeat).

    Both have the columns ``row``, a struct of all columns of ``docs``, and
    ``sha``.  The filter is written to the checkpoint folder, counted, and
    broadcast only below ``BROADCAST_WORDS`` words; a larger one is joined by
    shuffling.
    """
    checkpoint_root(docs.sparkSession)
    words = repeated_bits(docs.select(text), text).checkpoint()
    if words.count() <= BROADCAST_WORDS:
        words = F.broadcast(words)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), F.sha2(whole, 256).alias("sha"), *(p.alias(f"p{k}") for k, p in enumerate(_positions(whole)))
    )
    for k in (0, 1):
        own = words.select(F.col("word").alias(f"w{k}"), F.col("bits").alias(f"b{k}"))
        rows = rows.join(own, (F.col(f"p{k}") / 64).cast("long") == F.col(f"w{k}"), "left")
    may = F.lit(True)
    for k in (0, 1):
        may &= F.coalesce(F.expr(f"getbit(b{k}, cast(p{k} % 64 as int))") == 1, F.lit(False))
    return rows.where(~may).select("row", "sha"), rows.where(may).select("row", "sha")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the copy that stays, the size of its group and whether it is the one.

    Of equal texts the row with the largest key stays; null counts as an empty
    text.  Rows that share key and text are all marked as kept.  An empty
    table gives no rows.  Columns: ``key``, keep_id, group_size, kept, text_sha256.
    """
    unique, repeats = split_repeats(docs.select(key, text), text)
    own = F.col(f"row.{key}")
    groups = repeats.groupBy("sha").agg(F.max(own).alias("keep_id"), F.count("*").alias("group_size"))
    marked = repeats.select(own.alias(key), "sha").join(groups, "sha")
    alone = unique.select(own.alias(key), "sha", own.alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return alone.unionByName(marked).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest key, all columns kept.

    Exactly one row stays even where key and text both repeat.  Hot groups
    shrink to one row within each task before they shuffle.
    """
    unique, repeats = split_repeats(docs, text)
    kept = repeats.groupBy("sha").agg(F.max_by("row", F.coalesce(F.col(f"row.{key}"), F.lit(-(2**63)))).alias("row"))
    return unique.select("row.*").unionByName(kept.select("row.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents."""
    return mark_copies(read_table(spark, root, "documents"))
