"""Benchmark passages in training text, found in suffix arrays of the training text.

Each task indexes its share of the training words, a few megabytes at a time,
as a suffix array.  Every suffix of every benchmark item is then looked up by
binary search, which gives all places where its next words stand verbatim;
each place is extended to the longest match.  Documents that hold too much of
the benchmark can be dropped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from recordflow.llm.texts import ALNUM, annotate, flat, read_table, words

WINDOW = 13  # words that must match; a shorter item must match whole
BLOCK_BYTES = 16 << 20  # benchmark text that is broadcast at once
PLACES_AT_ONCE = 1 << 21
MATCH = StructType(
    [StructField("word", IntegerType()), StructField("length", IntegerType()), StructField("item", StringType()), StructField("item_word", IntegerType())]
)
FOUND = StructType([StructField("n_words", LongType()), StructField("matches", ArrayType(MATCH))])


class Benchmark(NamedTuple):
    """Words of all items in a row, as numbers in ``vocabulary`` from 1, each item followed by a 0."""

    vocabulary: np.ndarray
    word: np.ndarray
    item: np.ndarray
    begin: np.ndarray
    starts: np.ndarray
    width: np.ndarray
    names: list[str]


def index_items(names: list[str], texts: list[str | None]) -> Benchmark:
    """``starts`` are the suffixes that have a whole window, ``width`` its words."""
    found = words(*flat(pa.array(texts, pa.string())), ALNUM)
    vocabulary, number = np.unique(found.hash, return_inverse=True)
    first = found.per_text(len(texts))
    size = np.diff(first)
    begin = first[:-1] + np.arange(len(texts))
    place = np.arange(len(number)) + found.text
    word = np.zeros(len(number) + len(texts) + 1, np.int64)
    word[place] = number + 1
    item = np.zeros(len(word), np.int64)
    item[place] = found.text
    width = np.minimum(size, WINDOW)[found.text]
    whole = place + width <= (begin + size)[found.text]
    return Benchmark(vocabulary, word, item, begin, place[whole], width[whole], names)


def suffix_array(word: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes by their first ``depth`` words or more, by prefix doubling."""
    rank, reach = word, 1
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        later = np.zeros_like(rank)
        later[:-reach] = rank[reach:] + 1
        pair = rank * (later.max() + 1) + later
        order = np.argsort(pair, kind="stable")
        ranked = pair[order]
        step = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        rank = np.empty_like(step)
        rank[order] = step
        reach *= 2
        if step[-1] == len(word) - 1 or reach >= len(word):
            break
    return order


def _bound(word: np.ndarray, order: np.ndarray, items: Benchmark, after: bool) -> np.ndarray:
    """For each benchmark suffix, the first training suffix not before its window, or the first one past it."""
    low, high = np.zeros(len(items.starts), np.int64), np.full(len(items.starts), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        at, own, width = order[middle], items.starts[open_], items.width[open_]
        sign = np.zeros(len(open_), np.int64)
        rest = np.arange(len(open_))
        for k in range(WINDOW):
            rest = rest[width[rest] > k]
            if not len(rest):
                break
            sign[rest] = np.sign(word[at[rest] + k] - items.word[own[rest] + k])
            rest = rest[sign[rest] == 0]
        up = sign <= 0 if after else sign < 0
        low[open_[up]] = middle[up] + 1
        high[open_[~up]] = middle[~up]
    return low


def find_matches(texts: pa.Array, items: Benchmark) -> list[pa.Array]:
    """Word count and maximal verbatim matches of each text.

    Words that no item has end every match, so runs of known words shorter
    than the shortest window are left out of the index.
    """
    found = words(*flat(texts), ALNUM)
    counts = pa.array(np.diff(found.per_text(len(texts))))
    number = np.searchsorted(items.vocabulary, found.hash)
    number[number == len(items.vocabulary)] = 0
    known = items.vocabulary[number] == found.hash if len(items.vocabulary) else np.zeros(len(number), bool)
    own = np.flatnonzero(known)
    breaks = np.concatenate([[True], (np.diff(own) > 1) | (np.diff(found.text[own]) > 0)]) if len(own) else np.zeros(0, bool)
    run = np.cumsum(breaks) - 1
    long = np.bincount(run)[run] >= (items.width.min() if len(items.width) else WINDOW) if len(own) else breaks
    own, run = own[long], np.cumsum(breaks[long])
    if not len(own) or not len(items.starts):
        return [counts, _lists(len(texts), *[np.zeros(0, np.int64)] * 5, items)]
    place = np.arange(len(own)) + run
    size = int(place[-1]) + 2
    word = np.zeros(size + max(WINDOW, int(np.diff(np.append(items.begin, len(items.word))).max())) + 1, np.int64)
    word[place] = number[own] + 1
    source = np.zeros(len(word), np.int64)
    source[place] = own
    order = suffix_array(word[:size], int(items.width.max()))
    low, high = _bound(word, order, items, False), _bound(word, order, items, True)
    many = high - low
    parts, step, total = [], 0, np.cumsum(many)
    while step < len(many):
        stop = max(step + 1, int(np.searchsorted(total, (total[step - 1] if step else 0) + PLACES_AT_ONCE, side="right")))
        here = many[step:stop]
        suffix = np.repeat(np.arange(step, stop), here)
        at = order[np.repeat(low[step:stop] - np.cumsum(here) + here, here) + np.arange(len(suffix))]
        q = items.starts[suffix]
        fresh = (items.word[q - 1] != word[at - 1]) | (q == items.begin[items.item[q]]) | (word[at - 1] == 0)
        at, q, length = at[fresh], q[fresh], items.width[suffix][fresh].copy()
        more = np.arange(len(at))
        while len(more):
            after = items.word[q[more] + length[more]]
            more = more[(after > 0) & (after == word[at[more] + length[more]])]
            length[more] += 1
        parts.append((at, q, length))
        step = stop
    at, q, length = (np.concatenate(x) for x in zip(*parts))
    at = source[at]
    text = found.text[at]
    order = np.lexsort((q, at))
    at, q, length, text = at[order], q[order], length[order], text[order]
    return [counts, _lists(len(texts), text, at - found.per_text(len(texts))[text], length, items.item[q], q - items.begin[items.item[q]], items)]


def _lists(texts: int, text: np.ndarray, word: np.ndarray, length: np.ndarray, item: np.ndarray, item_word: np.ndarray, items: Benchmark) -> pa.Array:
    names = pa.array(items.names, pa.string()).take(pa.array(item))
    matches = pa.StructArray.from_arrays(
        [pa.array(word, pa.int32()), pa.array(length, pa.int32()), names, pa.array(item_word, pa.int32())], [f.name for f in MATCH]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), matches)


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``n_words`` and ``matches``, an array of ``MATCH``.

    Words are runs of letters and digits, A-Z lower-cased.  Null or empty texts
    have no words, and an item without words matches nothing.  Items that
    repeat an id count as one item.  The benchmark is broadcast in blocks of
    about ``BLOCK_BYTES`` of text; each block is looked up in one more pass
    over the documents' rows, which are not shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out, path, matches = docs, [text], []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("name", "text").collect()
        index = spark.sparkContext.broadcast(index_items([r["name"] for r in rows], [r["text"] for r in rows]))
        out = annotate(out, path, FOUND, lambda index=index: lambda texts: find_matches(texts, index.value))
        path = ["row", *path]
        matches.append(".".join(["row"] * (blocks - 1 - k) + ["found.matches"]))
    return out.select(
        F.col(".".join(path[:-1])).alias("row"), F.col("found.n_words").alias("n_words"), F.array_sort(F.concat(*(F.col(m) for m in matches))).alias("matches")
    )


def words_hit(matches: Column) -> Column:
    """How many words lie in at least one of the sorted matches."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(done: Column, m: Column) -> Column:
        end = m["word"] + m["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(done["end"], m["word"]))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["hit"] + fresh).alias("hit"))

    return F.aggregate(matches, zero, add, lambda done: done["hit"])


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth or more of a document's words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text every document holds, from which items, and whether that is too much."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = match_benchmark(docs, read_table(spark, root, "benchmark")).withColumn("n_hit", words_hit(F.col("matches")))
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.withColumn("items", names).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "matches",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the documents that hold too much benchmark text."""
    found = match_benchmark(docs, read_table(spark, root, "benchmark"))
    return found.where(~contaminated(words_hit(F.col("matches")), F.col("n_words"))).select("row.*")
