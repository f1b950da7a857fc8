"""Hard negatives: wrong answers that score nearly as high as the right ones.

An anchor's positives are the vectors of its own label that score highest with
it.  For each of them the hardest negatives are vectors of other labels whose
score is at most the positive's, and not far below it.

Anchors meet all vectors in blocks, as matrix products, of which only the best
positives and then the negatives inside some positive's window leave a task.
These scores are packed into keys of anchor, falling score and id, and one
shuffle that sorts within partitions puts each anchor's in order.  A stream
over them opens a window at each positive and emits negatives as they pass, so
no anchor is ever held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.vectors import finite, matrix
from recordflow.session import checkpoint_root

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80  # of the positive's score
ANCHOR_BLOCK, ROW_BLOCK = 2048, 32_768  # rows that meet in one task
LONGEST = 2**27  # of a vector once scaled; a hundred times any score then fits into a long
SCORES = "anchor long, score long, id long, positive boolean"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles are used where they hold every sum."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if largest < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def best(score: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores in each row; of equal ones the first columns."""
    columns = score.shape[1]
    count = min(count, columns)
    # The first ``count`` scores and all that equal the last of them, before ties are cut.
    masked = np.where(allowed, score, np.iinfo(np.int64).min)
    least = np.partition(masked, columns - count, axis=1)[:, columns - count]
    row, column = np.nonzero(allowed & (score >= least[:, None]))
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _components(table: pa.Table) -> np.ndarray:
    return np.floor(SCALE * matrix(table["vector"]))


def _distinct(table: pa.Table) -> pa.Table:
    """Rows in order of id, exact copies once."""
    table = table.sort_by("id")
    seen, kept = set(), []
    ids = table["id"].to_numpy()
    twice = np.flatnonzero(np.isin(ids, ids[1:][ids[1:] == ids[:-1]]))
    for k in twice.tolist():
        row = (int(ids[k]), table["label"][k].as_py(), tuple(table["vector"][k].as_py()))
        kept.append(row not in seen)
        seen.add(row)
    keep = np.ones(len(table), bool)
    keep[twice] = kept
    return table.filter(pa.array(keep))


def _meet(anchors: pa.Table, rows: pa.Table, pick) -> pa.Table:
    """What ``pick`` chooses from the scores of a block of anchors with a block of rows, a few anchors at a time."""
    found = [np.zeros((0, 4), np.int64)]
    if len(anchors) and len(rows):
        rows = _distinct(rows)
        a, r, ids = _components(anchors), _components(rows), rows["id"].to_numpy()
        labels = pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks]).dictionary_encode().indices.to_numpy()
        step = max(1, (1 << 21) // len(rows))
        for start in range(0, len(a), step):
            part = anchors.slice(start, step)
            score = scores(a[start : start + step], r)
            same = labels[start : start + len(part)][:, None] == labels[len(a) :]
            other = part["id"].to_numpy()[:, None] != ids
            row, column, positive = pick(part, score, same & other, ~same)
            found.append(np.stack([part["id"].to_numpy()[row], score[row, column], ids[column], positive], axis=1))
    columns = np.concatenate(found).T
    return pa.table([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3] > 0)], ["anchor", "score", "id", "positive"])


def _positives(anchors: pa.Table, score: np.ndarray, same: np.ndarray, other: np.ndarray):
    row, column = best(score, same, POSITIVES)
    return row, column, np.ones(len(row), np.int64)


def _negatives(anchors: pa.Table, score: np.ndarray, same: np.ndarray, other: np.ndarray):
    """Negatives that may be among the first of some positive's window, each once."""
    limits = anchors["limits"].to_pylist()
    chosen = np.zeros(score.shape, bool)
    for k in range(POSITIVES):
        limit = np.array([x[k] if k < len(x) else None for x in limits], float)
        there = np.flatnonzero(~np.isnan(limit))
        top = np.array([limits[i][k] for i in there.tolist()], np.int64)[:, None]
        own = score[there]
        inside = other[there] & (own <= top) & (LEAST_PERCENT * top <= 100 * own)
        row, column = best(own, inside, NEGATIVES)
        chosen[there[row], column] = True
    row, column = np.nonzero(chosen)
    return row, column, np.zeros(len(row), np.int64)


def _against_all(anchors: DataFrame, rows: DataFrame, columns: int, blocks: int, pick) -> DataFrame:
    """Every block of ``anchors`` with every block of ``rows`` that holds vectors of the same length."""
    left = anchors.withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))).withColumn("block", _spread(blocks))
    right = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("column", _spread(columns))
    met = ["size", "block", "column"]
    return left.groupBy(*met).cogroup(right.groupBy(*met)).applyInArrow(lambda a, r: _meet(a, r, pick), SCORES)


def _spread(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def windows(rows: Iterator[tuple[tuple[int, int, int, int], None]]) -> Iterator[tuple]:
    """Negatives of each positive, from keys of anchor, falling score, kind and id in order.

    Positives come before negatives of the same score.  At most ``POSITIVES``
    windows are open at a time.
    """
    anchor, opened = None, []
    for (own, score, negative, other), _ in rows:
        score = -score
        if own != anchor:
            anchor, opened, last, count = own, [], None, 0
        if last == (score, negative, other):
            continue
        last = (score, negative, other)
        if not negative:
            opened.append([other, score, 0])
            continue
        opened = [w for w in opened if w[2] < NEGATIVES and LEAST_PERCENT * w[1] <= 100 * score]
        for window in opened:
            window[2] += 1
            yield own, window[0], window[2], other, window[1], score


def mine(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The hardest negatives of each of the best positives of every row that ``anchor`` marks.

    Scores are inner products of components that are scaled by ``SCALE`` and
    rounded down, so they are exact.  Higher scores come first, equal ones by
    smaller key.  Rows without a key or label take no part, nor do those whose
    vector is null, empty, of a scaled length beyond ``LONGEST``, or holds a
    component that is null or not finite.  Vectors meet only those with as many
    components.  Exact repeats of a row count once; of different rows under one
    key, each may be found, and the smallest is the anchor.  An empty table, or
    one without anchors, gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    short = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")) < (LONGEST / SCALE) ** 2
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & finite(vector) & short
    marked = F.coalesce(anchor, F.lit(False))
    own = vectors.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.size(vector).alias("size"), marked.alias("anchor"))
    asked = own.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "size")).alias("row")).select("id", "row.*").checkpoint()
    parts, count = int(spark.conf.get("spark.sql.shuffle.partitions")), own.count()
    grid = max(-(-count // ROW_BLOCK), min(parts, count // 2048 + 1)), asked.count() // ANCHOR_BLOCK + 1
    rows = own.drop("anchor")
    order = F.struct((-F.col("score")).alias("score"), "id")
    first = F.slice(F.array_sort(F.collect_set(order)), 1, POSITIVES)  # of a few from each block
    positives = _against_all(asked, rows, *grid, _positives).groupBy("anchor").agg(first.alias("best")).checkpoint()
    limits = positives.select(F.col("anchor").alias("id"), F.transform("best", lambda b: -b["score"]).alias("limits"))
    far = _against_all(asked.join(limits, "id"), rows, *grid, _negatives)
    opened = positives.select("anchor", F.explode("best").alias("b")).select("anchor", "b.score", F.lit(0).alias("negative"), "b.id")
    keys = opened.union(far.select("anchor", -F.col("score"), F.lit(1), "id")).rdd.map(lambda r: (tuple(r), None))
    mined = keys.repartitionAndSortWithinPartitions(parts, lambda k: hash(k[0])).mapPartitions(windows)
    return spark.createDataFrame(mined, MINED)
