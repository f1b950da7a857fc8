"""Passages that several documents share, found by seeds, chains and alignment.

Each text gives seeds: the runs of ``SEED`` words whose hash is the smallest
of ``WINDOW`` neighbours.  Equal seeds meet, and each names a pair of documents
to compare, at first its own with the first other one that has it.  The words
of both are aligned: runs of equal words in the same order are chained by a
Fenwick tree, the words between them are compared, and a chain is split where
too few agree.

A seed that very many documents have cannot name them all.  Where shared seeds
are left that no passage found explains, whole runs of
``LEAST_WORDS + 1`` words meet instead.  Equal ones are a passage already, so one
document stands for all that have the run, however many share a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.exchange import bucket_count, exchange, groups
from recordflow.llm.texts import flat, mix, read_table, shingles, slices, words
from recordflow.session import work_path

SEED, WINDOW = 6, 5
GAP_COST = 0.25  # matched words that a word between two segments costs
LEAST_ALIKE = 0.8  # share of a passage's words that agree
LEAST_WORDS = 50  # a passage has more words than that
LEAST_SPAN = 25  # words over which seeds must name a document for it to be compared; whole runs meet where they name several
PLACES = "doc_id long, partner long, word int, rank int"
ALIGNED = "doc_id long, partner long, first_word int, end_word int, matched_words int, partner_word int"
RUNS = "doc_id long, run long"
COVERS = "array<struct<first_word:int,end_word:int,earlier:boolean>>"
PASSAGES = "doc_id long, first_word int, n_words int, matched_words int, partners array<long>, partner_word int, original boolean"


def find_seeds(texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and first word of the seeds of each text.

    A shared run of ``SEED + WINDOW - 1`` words always has a shared seed.
    """
    found = words(*flat(texts))
    hashes, at = shingles(found, SEED)
    text, count = found.text[at], len(at)
    best, low = np.arange(count), hashes.copy()
    for k in range(1, WINDOW):
        near = np.minimum(np.arange(count) + k, count - 1)
        less = (text[near] == text) & (hashes[near] < low)
        best, low = np.where(less, near, best), np.where(less, hashes[near], low)
    own = np.unique(best)
    return text[own], hashes[own], (at - found.per_text(len(texts))[found.text[at]])[own]


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in schema.split(", ")])


def _meet(keys: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shared seeds with the first other document, and the rank of their own among those that have them."""
    order = np.lexsort((at, keys, hashes))
    keys, hashes, at = keys[order], hashes[order], at[order]
    start, count = groups(hashes)
    other = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (keys[1:] != keys[:-1])])[: len(keys)]
    total, step = np.cumsum(other), np.append(np.flatnonzero(other), len(keys))
    second = step[np.searchsorted(step, start)]
    shared = np.repeat(second < start + count, count)
    first, second = np.repeat(start, count)[shared], np.repeat(second, count)[shared]
    rank = total[shared] - total[first]
    partner = keys[np.where(rank == 0, second, first)]
    yield _batch([keys[shared], partner, at[shared].astype(np.int32), rank.astype(np.int32)], PLACES)


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds that may be in a passage not found yet.

    A seed is settled if a passage with an earlier document covers it, or one
    with a later document where no earlier one has the seed.  What another
    passage needs is a seed that is not settled, in a chain of over
    ``LEAST_WORDS`` words of shared seeds.
    """
    for batch in batches:
        places, covers = batch.column(1), batch.column(2)
        doc = np.repeat(np.arange(len(batch)), np.diff(places.offsets.to_numpy()))
        partner, word, rank = (places.flatten().field(k).to_numpy() for k in range(3))
        at = (doc << 32) + word
        order = np.argsort(at, kind="stable")
        at, doc, partner, word, rank = (x[order] for x in (at, doc, partner, word, rank))
        settled = np.zeros(len(at), bool)
        for k, found in enumerate(covers.to_pylist()):
            for c in found or []:
                own = slice(*np.searchsorted(at, [(k << 32) + c["first_word"] - WINDOW, (k << 32) + c["end_word"] - SEED + WINDOW + 1]))
                settled[own] |= c["earlier"] | (rank[own] == 0)
        wanted = np.concatenate([[-1 << 40], at[~settled], [1 << 62]])
        after = np.searchsorted(wanted, at)
        near = np.minimum(wanted[after] - at, at - wanted[after - 1]) <= LEAST_WORDS
        at, doc, partner, word, rank = (x[near] for x in (at, doc, partner, word, rank))
        first = np.flatnonzero(np.diff(at, prepend=-1 << 40) > SEED)
        stop = np.append(first[1:], len(at))[: len(first)]
        start, end = at[first] - WINDOW + 1, at[stop - 1] + SEED + WINDOW - 1
        chain, score, last = [], 0.0, -1 << 40
        for a, b in zip(start.tolist(), end.tolist()):
            score = max(0.0, score - GAP_COST * max(0, a - last))
            chain.append(chain[-1] if score else len(chain))
            score, last = score + b - a, b
        chain = np.array(chain, np.int64)
        reach = np.zeros(len(chain), np.int64)
        np.maximum.at(reach, chain, end)
        kept = np.repeat(reach[chain] - start[chain] > LEAST_WORDS, stop - first)
        yield _batch([batch.column(0).to_numpy()[doc[kept]], *(x[kept] for x in (partner, word, rank))], PLACES)


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for each run of ``LEAST_WORDS + 1`` words that seeds without a gap may be part of."""
    length = LEAST_WORDS + 1
    factors = np.cumprod(np.full(length, 0x9E3779B97F4A7C15, np.uint64))
    for batch in batches:
        docs, runs = [], []
        for doc, places, text in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            text, at = np.frombuffer(text.as_buffer(), "<u2").astype(np.uint64), np.sort(places.values.to_numpy())
            first = np.flatnonzero(np.diff(at, prepend=-1 << 30) > SEED)
            last = np.append(first[1:], len(at)) - 1
            for a, b in zip(np.maximum(at[first] - WINDOW + 1, 0).tolist(), (at[last] + SEED + WINDOW - 1).tolist()):
                own = text[a:b]
                if len(own) >= length:
                    runs.append(np.unique(mix(np.lib.stride_tricks.sliding_window_view(own, length) @ factors)))
                    docs.append(np.full(len(runs[-1]), doc, np.int64))
        columns = [np.concatenate([np.zeros(0, np.int64), *docs]), np.concatenate([np.zeros(0, np.uint64), *runs]).view(np.int64)]
        yield _batch(columns, RUNS)


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            found = words(*flat(batch.column(1).slice(start, stop - start)))
            ends, low = found.per_text(stop - start), found.hash.astype("<u2")
            rows = pa.array([low[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), rows], ["doc_id", "words"])


def best_chains(start: np.ndarray, end: np.ndarray, partner_start: np.ndarray, partner_end: np.ndarray, weight: np.ndarray) -> list[list[int]]:
    """Chains of segments between two documents, best first; each segment is in one at most.

    ``start`` must not fall.  The tree keeps, for every place in the partner,
    the best chain that ends before it.
    """
    rank = np.searchsorted(np.unique(partner_start), partner_start) + 1
    size = int(rank.max())
    tree = [(-1e18, -1)] * (size + 1)
    score, before = [0.0] * len(start), [-1] * len(start)
    for k in range(len(start)):
        best, i = (-1e18, -1), int(rank[k]) - 1
        while i:
            best = max(best, tree[i])
            i -= i & -i
        gain = best[0] - GAP_COST * (start[k] + partner_start[k])
        score[k] = float(weight[k])
        if gain > 0:
            score[k] += gain
            before[k] = best[1]
        entry, i = (score[k] + GAP_COST * (end[k] + partner_end[k]), k), int(rank[k])
        while i <= size:
            tree[i] = max(tree[i], entry)
            i += i & -i
    used, chains = [False] * len(start), []
    for k in sorted(range(len(start)), key=score.__getitem__, reverse=True):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = before[k]
        if chain:
            chains.append(chain[::-1])
    return chains


def _runs(text: np.ndarray) -> np.ndarray:
    """A hash for each run of ``SEED`` words."""
    count = len(text) - SEED + 1
    total = np.zeros(count, np.uint64)
    for k in range(SEED):
        total = total * np.uint64(0x9E3779B97F4A7C15) + text[k : k + count]
    return total ^ (total >> np.uint64(32))


def _among(runs: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Places of runs that ``others`` may hold; all that it does hold are there."""
    known = np.zeros(1 << 16, bool)
    known[others.astype(np.uint16)] = True
    return np.flatnonzero(known[runs.astype(np.uint16)])


def _numbered(runs: np.ndarray) -> np.ndarray:
    """Different hashes for each time that a run occurs."""
    order = np.argsort(runs, kind="stable")
    start, length = groups(runs[order])
    runs = runs.copy()
    runs[order] += mix((np.arange(len(runs)) - np.repeat(start, length)).astype(np.uint64))
    return runs


def agreeing(one: list[int], two: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``one``."""
    places: dict[int, int] = {}
    for k, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(one)) - 1
    rest = full
    for word in two:
        both = rest & places.get(word, 0)
        rest = ((rest + both) | (rest - both)) & full
    return len(one) - rest.bit_count()


def align(one: np.ndarray, two: np.ndarray) -> list[tuple[int, int, int, int]]:
    """First word, end, agreeing words and place in ``two`` of each passage of ``one`` that ``two`` has too.

    A passage starts and ends with ``SEED`` equal words.  Runs that repeat
    within a text are matched in order, from the front and from the back.
    """
    if min(len(one), len(two)) <= SEED:
        return []
    runs, others = _runs(one), _runs(two)
    word = _among(runs, others)
    if not len(word) or word[-1] + SEED - word[0] <= LEAST_WORDS:
        return []
    place = _among(others, runs[word])
    runs, others = runs[word], others[place]
    _, a, b = np.intersect1d(_numbered(runs), _numbered(others), True, True)
    _, c, d = np.intersect1d(_numbered(runs[::-1])[::-1], _numbered(others[::-1])[::-1], True, True)
    word, place = word[np.concatenate([a, c])], place[np.concatenate([b, d])]
    if not len(word) or word.max() + SEED - word.min() <= LEAST_WORDS:
        return []
    order = np.lexsort((word, word - place))
    word, place = word[order], place[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(word - place) != 0) | (np.diff(word) > 1)]))
    last = np.append(first[1:], len(word)) - 1
    order = np.lexsort((place[first], word[first]))
    start, end, other, other_end = (x[order] for x in (word[first], word[last] + SEED, place[first], place[last] + SEED))
    found = []
    for chain in best_chains(start, end, other, other_end, end - start):
        found += _split([(int(start[k]), int(end[k]), int(other[k])) for k in chain], one, two)
    return found


def _split(chain: list[tuple[int, int, int]], one: np.ndarray, two: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The parts of a chain that are long and alike enough; others are cut where most words differ."""
    if chain[-1][1] - chain[0][0] <= LEAST_WORDS:
        return []
    runs, gaps = [chain[0]], []
    for start, end, other in chain[1:]:
        _, stop, place = runs[-1]
        other_stop = place + stop - runs[-1][0]
        twice = max(0, stop - start, other_stop - other)
        start, other = start + twice, other + twice
        if start < end:
            same = agreeing(one[stop:start].tolist(), two[other_stop:other].tolist())
            gaps.append((max(start - stop, other - other_stop) - same, same))
            runs.append((start, end, other))
    found, parts = [], [(0, len(runs) - 1)]
    while parts:
        a, b = parts.pop()
        length = runs[b][1] - runs[a][0]
        if length <= LEAST_WORDS:
            continue
        same = sum(r[1] - r[0] for r in runs[a : b + 1]) + sum(g[1] for g in gaps[a:b])
        if same >= LEAST_ALIKE * (same + sum(g[0] for g in gaps[a:b])):
            found.append((runs[a][0], runs[b][1], same, runs[a][2]))
        else:
            cut = max(range(a, b), key=gaps.__getitem__)
            parts += [(a, cut), (cut + 1, b)]
    return found


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, partner, one, two in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:]):
            texts = (np.frombuffer(x.as_buffer(), "<u2") for x in (one, two))
            rows += [(doc, partner, *found) for found in align(*texts)]
        columns = np.array(rows, np.int64).reshape(-1, 6).T
        yield _batch([*columns[:2], *columns[2:].astype(np.int32)], ALIGNED)


def _joined(doc: int, found: list[dict], original: bool) -> list[list]:
    rows: list[list] = []
    for p in sorted(found, key=lambda p: (p["first_word"], p["partner"])):
        if rows and p["first_word"] < rows[-1][2]:
            rows[-1][2] = max(rows[-1][2], p["end_word"])
            rows[-1][3] += p["matched_words"]
            rows[-1][4].add(p["partner"])
        else:
            rows.append([doc, p["first_word"], p["end_word"], p["matched_words"], {p["partner"]}, p["partner_word"], original])
    return rows


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a document's passages that overlap; those with earlier documents stay apart from the others."""
    for batch in batches:
        rows: list[list] = []
        for doc, found in zip(*(c.to_pylist() for c in batch.columns)):
            copies = _joined(doc, [p for p in found if p["partner"] < doc], False)
            rows += copies
            for row in _joined(doc, [p for p in found if p["partner"] > doc], True):
                if row[2] - row[1] - sum(max(0, min(row[2], c[2]) - max(row[1], c[1])) for c in copies) > LEAST_WORDS:
                    rows.append(row)
        columns = [[r[0] for r in rows], [r[1] for r in rows], [r[2] - r[1] for r in rows], [min(r[3], r[2] - r[1]) for r in rows], [sorted(r[4]) for r in rows], [r[5] for r in rows], [r[6] for r in rows]]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [field.split()[0] for field in PASSAGES.split(", ")])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each passage of over ``LEAST_WORDS`` words that another document has too.

    Words are parted by white space, A-Z lower-cased, and counted from 0.
    ``partners`` are documents that have passages which overlap to make up this
    one.  ``original`` says that all of them have larger keys, so this copy may
    stay; such a passage is listed if more than ``LEAST_WORDS`` of its words are
    in none that an earlier document has.  Texts that are null, empty or short have no passages.
    Keys must be whole numbers; rows without one are left out, and rows that
    repeat one count as one document.  A passage in many documents gives as
    many rows, not all their pairs.

    Every passage copied word for word is found.  Of copies of 80 words with
    every tenth word changed, over nine in ten are; shorter or more changed ones
    are missed more often.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    met = exchange(docs, key, text, find_seeds, np.uint32, PLACES, _meet, bucket_count(docs, text))

    def still_open(rows: DataFrame, covers: DataFrame | None, name: str) -> DataFrame:
        by_doc = rows.groupBy("doc_id").agg(F.collect_list(F.struct("partner", "word", "rank")).alias("places"))
        by_doc = by_doc.join(covers, "doc_id", "left") if covers is not None else by_doc.withColumn("covers", F.lit(None).cast(COVERS))
        return stored(by_doc.mapInArrow(_open, PLACES), name)

    places = still_open(met, None, "places-0")
    hashed = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(_word_hashes, "doc_id long, words binary")
    texts = stored(hashed.join(places.select("doc_id").distinct(), "doc_id", "left_semi"), "words")
    others = texts.select(F.col("doc_id").alias("partner"), F.col("words").alias("partner_words"))

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(texts, "doc_id").join(others, "partner").select("doc_id", "partner", "words", "partner_words")
        return stored(both.mapInArrow(_align, ALIGNED), name)

    span = F.max("word") - F.min("word") + SEED
    pairs = stored(places.groupBy("doc_id", "partner").agg(span.alias("span")).where(F.col("span") >= LEAST_SPAN).select("doc_id", "partner"), "pairs-0")
    found = compare(pairs, "found-0")
    cover = F.struct("first_word", "end_word", (F.col("partner") < F.col("doc_id")).alias("earlier"))
    left = still_open(places, found.groupBy("doc_id").agg(F.collect_list(cover).alias("covers")), "places-1")
    left = left.groupBy("doc_id").agg(F.collect_list("word").alias("places")).join(texts, "doc_id")
    runs = stored(left.mapInArrow(_whole_runs, RUNS), "runs")
    ends = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(F.col("first") < F.col("last"))
    partner = F.when(F.col("doc_id") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    named = runs.join(ends, "run").select("doc_id", partner.alias("partner")).distinct()
    found = found.union(compare(named.join(pairs, ["doc_id", "partner"], "left_anti"), "found-1"))
    passages = found.groupBy("doc_id").agg(F.collect_list(F.struct("partner", "first_word", "end_word", "matched_words", "partner_word")).alias("found"))
    return passages.mapInArrow(_merge, PASSAGES).withColumnRenamed("doc_id", key)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Long passages that repeat across documents."""
    return repeated_passages(read_table(spark, root, "documents"))
