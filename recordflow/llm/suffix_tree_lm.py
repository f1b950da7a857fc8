"""Text probabilities from a probabilistic suffix tree, beside a word-count baseline.

A text is read as its lower-cased words, one space between them and an end
sign.  The tree predicts each character's next byte from the longest of its
contexts that ends there, up to ``DEPTH`` bytes.  A context stays in the tree
only if its next-byte distribution differs enough from that of the context one
byte shorter, weighted by how often it occurs; each distribution is smoothed
with the shorter one's.

All training text is counted and no context is left out for its rarity.  The
tree is a table split by the last three bytes of its contexts.  It gives every
sequence of the documents its probability.  The ``MOST_SEQUENCES`` most frequent
ones are broadcast, and the few others that a text has are joined to theirs.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from recordflow.llm.exchange import bucket_count, exchange, groups
from recordflow.llm.lookup import Lookup
from recordflow.llm.texts import LOWER, Words, annotate, flat, read_table, slices, words
from recordflow.llm.units import ragged
from recordflow.session import checkpoint_root

DEPTH = 5
MOST_SEQUENCES = 1 << 20  # that are broadcast; the others are joined
DIVERGENCE = 6.0  # natural log units that a context must save over its training text
SMOOTHING = 8.0
FOLDS, HELD_OUT = 7, 2
COUNTED_BYTES = 2 << 20  # text whose words are sent together
SUMMED_BYTES = 8 << 20  # text whose equal sequences are added up before they are sent
END = 10
THREE_BYTES = (1 << 24) - 1


def fold(key: int) -> int:
    return zlib.crc32(str(key).encode()) % FOLDS


def held_out(key: Column) -> Column:
    return F.pmod(F.crc32(key.cast("string")), F.lit(FOLDS)) == HELD_OUT


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the normalised texts with the ``DEPTH`` bytes before it as one number, and its text."""
    data, offsets = flat(texts)
    found: Words = words(data, offsets)
    size = found.end - found.start + 1
    body = np.append(LOWER[data], 0)[ragged(found.start, size)].astype(np.uint64)
    stops = np.cumsum(size)
    body[stops - 1] = 32
    per = found.per_text(len(texts))
    length = np.append(0, stops)[per[1:]] - np.append(0, stops)[per[:-1]]
    whole = np.maximum(length, 1)
    first = np.cumsum(whole + DEPTH) - whole
    stream = np.full(int((whole + DEPTH).sum()), END, np.uint64)
    stream[ragged(first, length)] = body
    stream[(first + whole - 1)] = END
    gram = np.zeros(len(stream), np.uint64)
    for k in range(DEPTH, 0, -1):
        gram[k:] = gram[k:] << np.uint64(8) | stream[:-k]
    gram = gram << np.uint64(8) | stream
    return gram[ragged(first, whole)], np.repeat(np.arange(len(texts)), whole)


class Tree(NamedTuple):
    """``chance[n]`` holds the probability of each known sequence of ``n + 1`` bytes' last byte after the others.

    ``keep[n]`` holds, for each context of ``n`` bytes in the tree, the share
    of its next bytes that the shorter context decides.
    """

    known: list[Lookup]
    chance: list[np.ndarray]
    contexts: list[Lookup]
    rest: list[np.ndarray]


def grow(grams: np.ndarray, length: np.ndarray, count: np.ndarray) -> Tree:
    """The tree of counted sequences; ``length`` is how many of a sequence's bytes before the last are known."""
    tree = Tree([], [], [], [])
    for n in range(DEPTH + 1):
        own = length >= n
        known, which = np.unique(grams[own] & np.uint64((1 << 8 * (n + 1)) - 1), return_inverse=True)
        times = np.bincount(which, weights=count[own], minlength=len(known))
        contexts, of = np.unique(known >> np.uint64(8), return_inverse=True)
        total = np.bincount(of, weights=times, minlength=len(contexts))
        shorter = tree.chance[-1][tree.known[-1](known & np.uint64((1 << 8 * n) - 1))] if n else np.full(len(known), 1 / 256)
        chance = (times + SMOOTHING * shorter) / (total + SMOOTHING)[of]
        stays = np.bincount(of, weights=times * np.log(chance / shorter), minlength=len(contexts)) > DIVERGENCE
        tree.known.append(Lookup(known))
        tree.chance.append(np.where(stays[of], chance, shorter))
        tree.contexts.append(Lookup(contexts[stays]))
        tree.rest.append((SMOOTHING / (total + SMOOTHING))[stays])
    return tree


def log_chances(grams: np.ndarray, tree: Tree) -> np.ndarray:
    """Log10 probability of each sequence's last byte after the longest context in the tree."""
    at = tree.known[DEPTH](grams)
    result = np.log10(tree.chance[DEPTH])[at] if len(tree.chance[DEPTH]) else np.zeros(len(grams))
    new = np.flatnonzero(at < 0)
    own = grams[new]
    chance = np.full(len(new), 1 / 256)
    for n in range(DEPTH + 1):
        at = tree.known[n](own & np.uint64((1 << 8 * (n + 1)) - 1))
        context = tree.contexts[n](own >> np.uint64(8) & np.uint64((1 << 8 * n) - 1))
        share = np.where(context >= 0, tree.rest[n][context] if len(tree.rest[n]) else 1, 1)
        chance = np.where(at >= 0, tree.chance[n][at] if len(tree.chance[n]) else 0, chance * share)
    result[new] = np.log10(chance)
    return result


def _count_sequences(texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sequences of the texts with their number in training texts, all under one text."""
    learned = np.array([fold(k) != HELD_OUT for k in keys.tolist()], np.uint64)
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for first, stop in slices(texts):
        grams, of = sequences(texts.slice(first, stop - first))
        marked = np.sort(grams << np.uint64(1) | learned[first:stop][of])
        start, _ = groups(marked >> np.uint64(1))
        parts.append((marked[start] >> np.uint64(1), np.add.reduceat(marked & np.uint64(1), start)))
    grams, count = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(grams, kind="stable")
    start, _ = groups(grams[order])
    return np.zeros(len(start), np.int64), grams[order][start], np.add.reduceat(count[order], start) if len(start) else count


def _sum_sequences(most: int):
    def meet(keys: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Each distinct sequence with its number, and whether it is among the ``most`` frequent ones here."""
        grams, which = np.unique(hashes & np.uint64((1 << 48) - 1), return_inverse=True)
        count = np.bincount(which, weights=counts, minlength=len(grams))
        frequent = np.zeros(len(grams), bool)
        frequent[np.argsort(-count, kind="stable")[:most]] = True
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (grams.astype(np.int64), count.astype(np.int64), frequent)], ["gram", "times", "frequent"])

    return meet


def _columns(table: pa.Table) -> list[np.ndarray]:
    return [c.to_numpy() for c in table.columns]


def learn(docs: DataFrame, buckets: int, key: str = "doc_id", text: str = "text", most: int = MOST_SEQUENCES) -> DataFrame:
    """Every sequence ``gram`` of the documents with ``score``, its log10 probability in the tree of those outside the held-out fold.

    About ``most`` of them, the most frequent ones, are marked ``frequent``.
    What the tree says of a sequence depends on the contexts that end in the
    same three bytes, which meet in one task, and on how often any three bytes
    follow each other, which is broadcast.  Rows without a key are not
    learned from.
    """
    keyed = docs.select(F.coalesce(key, F.lit(next(k for k in itertools.count() if fold(k) == HELD_OUT))).alias(key), text)
    found = exchange(keyed, key, text, _count_sequences, np.uint32, "gram long, times long, frequent boolean", _sum_sequences(most // buckets), buckets, SUMMED_BYTES).checkpoint()
    three = F.col("gram").bitwiseAND(THREE_BYTES)
    shared = docs.sparkSession.sparkContext.broadcast(_columns(found.where("times > 0").groupBy(three.alias("end")).agg(F.sum("times")).orderBy("end").toArrow()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        grams, count, frequent = _columns(pa.Table.from_batches(rows))
        own = count > 0
        ends, times = shared.value
        here = np.bincount(np.searchsorted(ends, grams[own] & THREE_BYTES), weights=count[own], minlength=len(ends))
        known = np.concatenate([grams[own], ends]).astype(np.uint64)
        length = np.repeat([DEPTH, 2], [own.sum(), len(ends)])
        tree = grow(known, length, np.concatenate([count[own], times - here]))
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(log_chances(grams.astype(np.uint64), tree)), pa.array(frequent)], ["gram", "score", "frequent"])

    return found.repartition(buckets, F.shiftright("gram", 8).bitwiseAND(THREE_BYTES)).mapInArrow(score, "gram long, score double, frequent boolean").checkpoint()


def _count_words(texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text; the value is twice their number, and one more in training texts."""
    found = words(*flat(texts))
    order = np.lexsort((found.hash, found.text))
    hashes, text = found.hash[order], found.text[order]
    first = np.ones(len(order), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(first)
    learned = np.array([fold(k) != HELD_OUT for k in keys.tolist()], np.int64)
    return text[start], hashes[start], np.diff(np.append(start, len(order))) * 2 + learned[text[start]]


def _meet_words(keys: np.ndarray, hashes: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's share of the baseline from this bucket's words, and the number of distinct training words without a document."""
    order = np.argsort(hashes)
    start, size = groups(hashes[order])
    times = (values >> 1).astype(np.int64)
    count = np.add.reduceat((times * (values & 1))[order], start) if len(start) else start
    total = np.empty(len(order), np.int64)
    total[order] = np.repeat(count, size)
    order = np.argsort(keys, kind="stable")
    start, _ = groups(keys[order])
    sums = [np.add.reduceat(x[order], start) if len(start) else x for x in (times, times * (total > 0), times * np.log10(total + 1.0))]
    names = ["doc_id", "words", "known", "base"]
    yield pa.RecordBatch.from_arrays([pa.array(keys[order][start]), *(pa.array(x) for x in sums)], names)
    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([0]), pa.array([int((count > 0).sum())]), pa.array([0.0])], names)


def baseline(docs: DataFrame, buckets: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words, known words and the sum of log10(count + 1) of each document; the null key has the number of distinct training words."""
    found = exchange(docs, key, text, _count_words, np.uint32, "doc_id long, words long, known long, base double", _meet_words, buckets, COUNTED_BYTES)
    return found.groupBy("doc_id").agg(F.sum("words").alias("words"), F.sum("known").alias("known"), F.sum("base").alias("base")).checkpoint()


def score_texts(docs: DataFrame, sequence_scores: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each row of ``docs`` with ``score``, the log10 probability of its text.

    ``sequence_scores`` is what ``learn`` returns for the same texts.  Only
    sequences that are not frequent are shuffled.
    """
    grams, chance = _columns(sequence_scores.where("frequent").select("gram", "score").orderBy("gram").toArrow())
    shared = docs.sparkSession.sparkContext.broadcast((Lookup(grams), np.append(chance, 0.0)))

    def score(texts: pa.Array) -> list[pa.Array]:
        known, chance = shared.value
        grams, of = sequences(texts)
        at = known(grams)
        rare = at < 0
        ends = np.searchsorted(of[rare], np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.array(np.bincount(of, weights=chance[at], minlength=len(texts))), pa.ListArray.from_arrays(ends, grams[rare].astype(np.int64))]

    kind = StructType([StructField("score", DoubleType()), StructField("rare", ArrayType(LongType()))])
    rows = annotate(docs, text, kind, lambda: score).select(F.col("row")[key].alias(key), "found.*")
    others = sequence_scores.where("not frequent").select("gram", F.col("score").alias("_each"))
    if others.isEmpty():
        return rows.drop("rare")
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rest = rows.select("_row", F.explode("rare").alias("gram")).join(others, "gram").groupBy("_row").agg(F.sum("_each").alias("_rest"))
    return rows.join(rest, "_row", "left").select(key, (F.col("score") + F.coalesce("_rest", F.lit(0.0))).alias("score"))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", most_sequences: int = MOST_SEQUENCES) -> DataFrame:
    """Both scores for every document, learned from those outside the held-out fold.

    ``most_sequences`` is how many sequences are broadcast; it changes no score.

    A null or empty text has only its end sign.  Keys must be whole numbers.
    Rows that repeat a key count as one document for the baseline; rows without
    one are scored but have no baseline.  Without training text every byte is
    equally likely.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    buckets = bucket_count(own, "text")
    sums = baseline(own, buckets)
    learned = own.where(~held_out(F.col("doc_id"))).select("doc_id").distinct()
    ends = learned.count()
    distinct = sums.where("doc_id is null").agg(F.sum("known")).first()[0] or 0
    total = ends + (sums.join(learned, "doc_id").agg(F.sum("words")).first()[0] or 0)
    per_token = float(np.log10(total + distinct + (ends > 0) + 1))
    scored = score_texts(own, learn(own, buckets, most=most_sequences))
    n = F.coalesce("words", F.lit(0)) + 1
    return scored.join(sums, "doc_id", "left").select(
        F.col("doc_id").alias(key),
        held_out(F.col("doc_id")).alias("held_out"),
        n.alias("n_tokens"),
        (F.coalesce("known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.coalesce("base", F.lit(0.0)) + F.lit(float(np.log10(ends + 1))) - n * F.lit(per_token)).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, root, "documents"))
