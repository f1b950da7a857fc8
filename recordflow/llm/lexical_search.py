"""The documents that match each query text best by their words, found by a dual-tree search.

A first pass over all documents keeps, of each one, the terms that some query
has, and counts documents and terms.  The second pass scores.  Documents and
queries stand in trees of ``FAN_OUT`` children a node, sorted so that
neighbours share their weightiest term.  A node holds the largest value that
any text below it has for each term, so the product of two nodes bounds every
score between their texts.  Where that bound is below the weakest of the best
scores known for all queries of a node, both branches are passed over.  No
document that belongs to a result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.exchange import binary_rows, groups
from recordflow.llm.lookup import Lookup
from recordflow.llm.texts import ALNUM, flat, read_table, slices, words
from recordflow.session import work_path

BEST = 20
FAN_OUT = 8
QUERY_BYTES = 256 << 10  # text of the queries that one pass over the documents serves
QUERIES = 1024  # in one pass
NODE_VALUES = 1 << 22  # of the documents held at a time
MERGED = 64  # parts that the tasks' results are merged in before the last step
TERMS = "id long, length long, terms binary, times binary"
FOUND = "query int, id long, score long"


class Queries(NamedTuple):
    """Query keys, their sorted distinct terms, and how often each query has each term."""

    keys: list
    terms: np.ndarray
    times: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and the documents that have each query term."""

    documents: int
    length: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.holders + 1))).astype(np.int64)

    def impact(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight in a document of ``length`` terms."""
        norm = 75 + 25 * length * self.documents // max(1, self.length)
        return 1_000_000_000 * times // (1000 * times + 12 * norm)


def read_queries(rows: list[tuple]) -> Queries:
    found = words(*flat(pa.array([text for _, text in rows], pa.string())), ALNUM)
    terms, which = np.unique(found.hash, return_inverse=True)
    times = np.zeros((len(rows), len(terms)), np.int64)
    np.add.at(times, (found.text, which), 1)
    return Queries([key for key, _ in rows], terms, times)


def known_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document's number of terms, and those of ``terms`` that it has with how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, size = Lookup(shared.value), len(shared.value)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                own = batch.slice(start, stop - start)
                found = words(*flat(own["text"]), ALNUM)
                term = find(found.hash)
                known, times = np.unique(found.text[term >= 0] * size + term[term >= 0], return_counts=True)
                ends = np.searchsorted(known, np.arange(len(own) + 1) * size)
                packed = [binary_rows(x.astype("<i4"), ends[:-1], np.diff(ends)) for x in (known % max(size, 1), times)]
                yield pa.RecordBatch.from_arrays([own["id"], pa.array(np.diff(found.per_text(len(own)))), *packed], ["id", "length", "terms", "times"])

    return docs.mapInArrow(count, TERMS)


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all values of a binary column, and how many each value has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").astype(np.int64), np.array([len(r) // 4 for r in rows], np.int64)


def count_corpus(known: DataFrame, terms: int) -> Corpus:
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch["terms"])[0], minlength=terms)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["term", "n"])

    sums = known.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    counted = np.zeros(terms, np.int64)
    for term, n in known.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # the queries' terms
        counted[term] = n
    return Corpus(*sums, counted)


def tree(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of ``rows`` in the leaves, -1 for none, and each level's largest values from the leaves up."""
    order = np.argsort((rows * weights).argmax(axis=1), kind="stable")
    order = np.append(order, np.full(-len(order) % FAN_OUT**2, -1))
    levels = [np.where(order[:, None] >= 0, rows[order], 0)]
    for _ in range(2):
        levels.append(levels[-1].reshape(-1, FAN_OUT, rows.shape[1]).max(axis=1))
    return order, levels


def _below(nodes: np.ndarray) -> np.ndarray:
    return (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()


class Search:
    """The best documents met so far for each query."""

    def __init__(self, times: np.ndarray, corpus: Corpus):
        weights = times * corpus.weights()
        # Doubles are exact, and fast to multiply, as long as no score can pass 2^53.
        self.kind = np.float64 if weights.sum(axis=1).max(initial=0) < 2**53 // 1_000_000 else np.int64
        self.order, self.levels = tree(weights.astype(self.kind), np.ones(times.shape[1], self.kind))
        self.term_weights = corpus.weights().astype(self.kind)
        self.weakest = np.where(self.order >= 0, 1, np.iinfo(np.int64).max)
        self.found = np.zeros((0, 3), np.int64)  # place of the query, negative score, document

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Search documents, one row of impacts each, beside those met before."""
        order, levels = tree(rows.astype(self.kind), self.term_weights)
        bounds = self.levels[2] @ levels[2].T
        for top in np.argsort(-bounds.max(axis=0), kind="stable"):
            lowest = self.weakest.reshape(-1, FAN_OUT).min(axis=1)
            queries = _below(np.flatnonzero(bounds[:, top] >= lowest.reshape(-1, FAN_OUT).min(axis=1)))
            docs = _below(np.array([top]))
            near = self.levels[1][queries] @ levels[1][docs].T >= lowest[queries][:, None]
            queries, docs = _below(queries[near.any(axis=1)]), _below(docs[near.any(axis=0)])
            score = (self.levels[0][queries] @ levels[0][docs].T).astype(np.int64)
            query, doc = np.nonzero(score >= self.weakest[queries][:, None])
            if len(query):
                self._keep(np.stack([queries[query], -score[query, doc], ids[order[docs[doc]]]], axis=1))

    def _keep(self, new: np.ndarray) -> None:
        rows = np.concatenate([self.found, new])
        rows = rows[np.lexsort(rows.T[::-1])]
        start, count = groups(rows[:, 0])
        rank = np.arange(len(rows)) - np.repeat(start, count)
        last = rows[rank == BEST - 1]
        self.weakest[last[:, 0]] = -last[:, 1]
        self.found = rows[rank < BEST]


def best_in_tasks(known: DataFrame, times: np.ndarray, corpus: Corpus) -> DataFrame:
    """The best documents of each task for each query."""
    shared = known.sparkSession.sparkContext.broadcast((times, corpus))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, corpus = shared.value
        search, terms = Search(times, corpus), times.shape[1]
        step = max(FAN_OUT**2, NODE_VALUES // max(1, terms))
        for batch in batches:
            for start in range(0, len(batch), step):
                own = batch.slice(start, step)
                (term, count), (often, _) = _joined(own["terms"]), _joined(own["times"])
                doc = np.repeat(np.arange(len(own)), count)
                rows = np.zeros((len(own), terms), search.kind)
                rows[doc, term] = corpus.impact(often, own["length"].to_numpy()[doc])
                search.add(own["id"].to_numpy(), rows)
        query, score, doc = search.found.T
        yield pa.RecordBatch.from_arrays([pa.array(search.order[query], pa.int32()), pa.array(doc), pa.array(-score)], ["query", "id", "score"])

    return known.where(F.octet_length("terms") > 0).mapInArrow(run, FOUND)


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """For each query the ``BEST`` documents with the highest score above 0, fewer if there are no more.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased.  Columns: ``query_key``, rank from 1, ``key`` and score; equal
    scores go by smaller ``key``.  Queries that are null or without terms find
    nothing, and documents like that are not found.  Rows without a key are
    left out on both sides.  Queries that repeat a key count once, with the
    smallest text; documents that repeat one are ranked each.  An empty table
    on either side gives no rows.
    """
    spark = docs.sparkSession
    asked = queries.where(F.col(query_key).isNotNull()).groupBy(F.col(query_key).alias("key")).agg(F.min(query_text).alias("text")).where("text is not null")
    size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(size[0] // QUERIES, size[1] // QUERY_BYTES) + 1
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    kind = asked.schema["key"].dataType.simpleString()
    found = spark.createDataFrame([], f"{query_key} {kind}, rank int, {key} long, score long")
    for k in range(passes):
        own = read_queries([tuple(r) for r in asked.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == k).orderBy("key").collect()])
        if not len(own.terms):
            continue
        path = work_path(spark, "terms")
        known_terms(rows, own.terms).write.parquet(path)
        known = spark.read.parquet(path)
        best = best_in_tasks(known, own.times, count_corpus(known, len(own.terms)))
        for part in (["query", F.pmod(F.xxhash64("id"), F.lit(MERGED))], ["query"]):
            order = Window.partitionBy(*part).orderBy(F.desc("score"), "id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
        names = spark.createDataFrame([(n, key) for n, key in enumerate(own.keys)], f"query int, key {kind}")
        found = found.union(best.join(F.broadcast(names), "query").select("key", "rank", "id", "score"))
    return found


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
