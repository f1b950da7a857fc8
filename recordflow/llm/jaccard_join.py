"""Near copies: documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Shingles are ordered from rare to frequent, over the whole corpus.  Documents
that link share so many shingles that the first fifth of both, their prefix,
must meet.  Rare shingles are indexed one by one.  Frequent ones would bring
too many documents together, so they are indexed in pairs, for which the
prefix is extended.  Candidates are then verified on their whole sets.

Three facts keep this small.  A shingle that one document alone has cannot
link it to another, so a document with more than a fifth of them is out
before any candidate is formed.  Equal sets are one class with one
representative.  And a class already connected to another through verified
links is not compared with it again, so large groups of copies do not produce
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from recordflow.llm.components import components
from recordflow.llm.exchange import binary_rows, bucket_count, exchange, groups
from recordflow.llm.texts import annotate, flat, mix, read_table, shingles, words
from recordflow.session import checkpoint_root

WORDS = 5
FREQUENT = 64  # documents; shingles in more of them are indexed in pairs
BITS = 512
SETS = StructType([StructField("size", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType())])
SHARED = StructType([StructField("id", LongType()), StructField("size", LongType()), StructField("hashes", BinaryType()), StructField("counts", BinaryType())])
SIGNATURES = "signature long, id long, size long, place long"


def allowed_loss(size: int) -> int:
    """How many of its shingles a document may lack in a partner: a fifth, rounded down."""
    return size // 5


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct shingles, ordered by both."""
    found = words(*flat(texts))
    hashes, at = shingles(found, WORDS)
    text = found.text[at]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[keep], hashes[keep]


def _digest(texts: pa.Array) -> list[pa.Array]:
    text, hashes = _distinct(texts)
    start = np.searchsorted(text, np.arange(len(texts) + 1))
    total = np.zeros((2, len(hashes) + 1), np.uint64)
    for k in (0, 1):
        np.cumsum(mix(hashes + np.uint64(k)), out=total[k, 1:])
    return [pa.array(np.diff(start)), *(pa.array((t[start[1:]] - t[start[:-1]]).view(np.int64)) for t in total)]


def _find(texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with the size of their set."""
    text, hashes = _distinct(texts)
    return text, hashes, np.bincount(text, minlength=len(texts))[text]


def _meet(keys: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's shingles that another one has too, with their number of documents."""
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    if len(np.unique(keys[first])) < len(first):  # rows that repeat a document
        order = np.lexsort((keys, hashes))
        again = (np.diff(hashes[order]) == 0) & (np.diff(keys[order]) == 0)
        new = order[np.append(True, ~again)]
        keys, hashes, sizes = keys[new], hashes[new], sizes[new]
    order = np.argsort(hashes)
    start, count = groups(hashes[order])
    many = np.repeat(count, count)
    order, many = order[many > 1], many[many > 1]
    by_doc = np.argsort(keys[order], kind="stable")
    order, many = order[by_doc], many[by_doc].astype("<u4")
    start, count = groups(keys[order])
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys[order[start]]), pa.array(sizes[order[start]].astype(np.int64)), binary_rows(hashes[order].astype("<u8"), start, count), binary_rows(many, start, count)],
        SHARED.names,
    )


def pair_classes(size: int) -> set[int]:
    """How many classes the frequent shingles of a set of this size fall into.

    Partners must agree on it, so it comes from the size's step on a ladder of
    quarters.  A set also takes the next step, where a larger partner may be.
    """
    step = int(np.log(max(size, 1)) / np.log(1.25) + 1e-9)
    return {max(1, int(1.25 ** (s + 1) / 5)) for s in (step, step + 1)}


def signatures(size: int, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of one set, each with a number of its shingles that no partner by that signature shares.

    ``hashes`` are the shingles that other sets have too; all others come
    before them.  A prefix of rare shingles has one more than the set may
    lose.  Where frequent ones must fill it up, each of their classes needs one
    more, and every two that fall into one class make a signature.
    """
    wanted = allowed_loss(size) + 1 - (size - len(hashes))
    order = np.lexsort((hashes, counts > FREQUENT))
    hashes, rare = hashes[order], int((counts <= FREQUENT).sum())
    single = max(0, min(rare, wanted))
    found, places = [hashes[:single]], [size - len(hashes) + np.arange(single)]
    if wanted > rare:
        rest = hashes[rare:]
        for classes in pair_classes(size):
            own = (rest % np.uint64(classes)).astype(np.int64)
            repeats = np.ones(len(own), np.int64)
            repeats[np.unique(own, return_index=True)[1]] = 0
            stop = int(np.searchsorted(np.cumsum(repeats), wanted - rare)) + 1
            by_class = np.argsort(own[:stop], kind="stable")
            start, count = groups(own[:stop][by_class])
            for s, n in zip(start.tolist(), count.tolist()):
                a, b = np.triu_indices(n, 1)
                one, two = rest[by_class[s + a]], rest[by_class[s + b]]
                found.append(mix(one * np.uint64(3) + mix(two + np.uint64(classes))))
                places.append(np.full(len(a), size - len(hashes)))
    return np.concatenate(found), np.concatenate(places)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, size, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
            found, place = signatures(size, np.frombuffer(hashes, "<u8"), np.frombuffer(counts, "<u4"))
            columns = [found.view(np.int64), np.full(len(found), key), np.full(len(found), size), place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "id", "size", "place"])


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the shingles of a document from all buckets into one value."""
    for batch in batches:
        key, size, hashes, counts = (c.to_pylist() for c in batch.columns)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), pa.array(size, pa.int64()), *(pa.array([b"".join(x) for x in c], pa.binary()) for c in (hashes, counts))], SHARED.names
        )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        a, b, size_a, size_b, one, two = (c.to_pylist() for c in batch.columns)
        good = []
        for k in range(len(a)):
            both = np.concatenate([np.frombuffer(one[k], "<u8"), np.frombuffer(two[k], "<u8")])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            good.append(100 * shared >= 80 * (size_a[k] + size_b[k] - shared))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that link, written to the checkpoint folder."""
    one = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("hashes").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("hashes").alias("two"))
    rows = pairs.join(one, "a").join(two, "b").where("least(size_a, size_b) * 5 >= greatest(size_a, size_b) * 4")
    return rows.select("a", "b", "size_a", "size_b", "one", "two").mapInArrow(_verify, "a long, b long").checkpoint()


def shared_sets(docs: DataFrame, classes: DataFrame, key: str, text: str) -> DataFrame:
    """Representatives that share enough shingles with other documents to link to one, with those shingles."""
    found = exchange(docs, key, text, _find, np.uint32, SHARED, _meet, bucket_count(docs, text))
    enough = F.sum(F.octet_length("hashes") / 8) >= F.first("size") - F.floor(F.first("size") / 5)
    whole = found.groupBy("id").agg(F.first("size").alias("size"), F.collect_list("hashes").alias("hashes"), F.collect_list("counts").alias("counts"), enough.alias("enough"))
    joined = whole.where("enough").drop("enough").join(classes.select("id"), "id", "left_semi")
    return joined.mapInArrow(_join_parts, SHARED).checkpoint()


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of each set's shingles that no other has, and a bitmap of the rest."""
    for batch in batches:
        key, size, hashes, _ = (c.to_pylist() for c in batch.columns)
        shared = [np.frombuffer(h, "<u8") for h in hashes]
        bits = np.zeros((len(key), BITS), bool)
        for k, own in enumerate(shared):
            bits[k, (mix(own) % np.uint64(BITS)).astype(np.int64)] = True
        words = np.packbits(bits, axis=1).view(np.int64).reshape(len(key), -1)
        alone = [n - len(own) for n, own in zip(size, shared)]
        names = ["id", "alone", *(f"bits{k}" for k in range(words.shape[1]))]
        yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(alone, pa.int64()), *(pa.array(w) for w in words.T)], names)


def _may_link() -> str:
    """Whether two rows can be similar enough, as far as their outlines tell.

    A bit that only one of them has stands for at least one shingle that the
    other lacks, besides those that no other set has.
    """
    kept = []
    for a, b in ((1, 2), (2, 1)):
        lost = " + ".join(f"bit_count(bits{k}_{a} & ~bits{k}_{b})" for k in range(BITS // 64))
        kept.append(f"9 * (size_{a} - alone_{a} - ({lost})) >= 4 * (size_1 + size_2)")
    return " and ".join(kept)


def links(sets: DataFrame) -> DataFrame:
    """Verified links that connect every two sets which a chain of similar ones connects.

    Sets are first compared with one partner each: of all that lead one of
    their signatures, the one that leads most.  Signatures whose sets are then
    still in several components remain.  Their sets outside the main component
    are compared with those in other components, unless their outlines already
    differ too much.
    """
    signed = sets.mapInArrow(_sign, SIGNATURES).checkpoint()
    leaders = signed.groupBy("signature").agg(F.min_by("id", F.struct("place", "id")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    led = signed.join(leaders, "signature").where("id != leader").groupBy("id", "leader").count()
    pairs = led.groupBy("id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b")).select(F.col("id").alias("a"), "b")
    found = verified(pairs, sets)
    label = signed.join(components(found), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = label.groupBy("signature").agg(F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    outlines = sets.mapInArrow(_outline, "id long, alone long, " + ", ".join(f"bits{k} long" for k in range(BITS // 64)))
    rows = label.join(mixed.where("low < high").select("signature", "main"), "signature").join(outlines, "id").checkpoint()
    one, two = (rows.select("signature", *(F.col(c).alias(f"{c}_{k}") for c in rows.columns if c != "signature")) for k in (1, 2))
    rest = one.where("component_1 != main_1").join(two, "signature").where(f"component_1 != component_2 and {_may_link()}")
    others = rest.select(F.least("id_1", "id_2").alias("a"), F.greatest("id_1", "id_2").alias("b")).distinct()
    return found.union(verified(others, sets))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``.

    The component is the smallest key that links lead to, the document's own
    included.  A document of fewer than five words has its whole word sequence
    as one shingle; one without words, or null, links to nothing.  Keys must be
    whole numbers.  Rows without a key stay, without a component.  Rows that
    repeat a key must repeat its text too; they count as one document and have
    its result each.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sized = annotate(own, "text", SETS, lambda: _digest).select(F.col("row.id").alias("id"), "found.*").checkpoint()
    same = ["size", "set_a", "set_b"]
    classes = sized.where("size > 0").groupBy(*same).agg(F.min("id").alias("class"))
    sets = shared_sets(own, classes.select(F.col("class").alias("id")), "id", "text")
    found = classes.join(components(links(sets)).withColumnRenamed("id", "class"), "class", "left")
    known = found.select(*same, F.coalesce("component", "class").alias("component"))
    return sized.join(known, same, "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, root, "documents"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near copies of another document; the smallest key of each group stays."""
    extra = near_copies(docs, key, text).where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_extra"))
    return docs.join(extra, docs[key] == extra["_extra"], "left_anti")
