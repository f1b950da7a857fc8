"""Near copies among embeddings: spherical k-means cells, compared by blocked cosine products.

Two vectors link when their labels are equal and their cosine is ``SIMILAR`` or
more.  Each vector has a home, the cell of its nearest centre, and is sent
besides to every cell with a lower number whose border is so near that a
partner may be at home there.  So each pair meets in one cell, or in none if
the partner lies further across the border than ``SPREAD`` allows.

Large groups of nearly equal vectors would still give all their pairs.  The
sample that the centres are fitted on shows such groups.  Around each stands a
ball so narrow that any two vectors inside link: their links are counted, not
compared.  What remains is cut into blocks, and every two blocks of a cell are
one small matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.components import components
from recordflow.llm.texts import read_table
from recordflow.llm.vectors import finite, matrix, unit
from recordflow.session import checkpoint_root

SIMILAR = 0.93
BLOCK_ROWS = 1024  # vectors of one side of a matrix product
SAMPLE_ROWS = 16_384  # vectors that the centres are fitted on
SAMPLE_PER_CELL = 8
BALL_SHARE = 500  # a ball stands around groups with one in so many of the sample
SPREAD = 3.0  # standard deviations of a random difference's part in one direction
CELL = ["label", "size", "cell"]
LINKED = "row long, id long, links long, lowest long"


class Cells(NamedTuple):
    """Centres of the cells and of the balls, all of length 1."""

    centres: np.ndarray
    balls: np.ndarray


def k_means(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """``count`` centres of length 1 at most, each the direction of the vectors nearest to it."""
    centres = np.unique(sample[np.random.default_rng(seed).permutation(len(sample))[:count]], axis=0)
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(np.abs(sums).max(axis=1, keepdims=True) > 1e-9, unit(sums), centres)
    return centres


def dense_balls(sample: np.ndarray) -> np.ndarray:
    """Centres of balls that hold many vectors of the sample, the fullest first."""
    near, left, found = np.sqrt((1 + SIMILAR) / 2), sample, []
    while len(left):
        tried = left[:: max(1, len(left) // 512)]
        around = tried @ left.T >= near
        centre = unit(left[around[around.sum(axis=1).argmax()]].mean(axis=0, keepdims=True))
        inside = (left @ centre.T)[:, 0] >= near
        if inside.sum() * BALL_SHARE < len(sample) or inside.sum() < 8:
            break
        found.append(centre)
        left = left[~inside]
    return np.concatenate([np.zeros((0, sample.shape[1])), *found])


def border(dimensions: int) -> float:
    """How far from a border a partner across it may be expected.

    The distance is exact up to ten dimensions.  Beyond, only differences that
    point straight at the border reach further.
    """
    return float(np.sqrt(1 - SIMILAR**2) * min(1.0, SPREAD / np.sqrt(max(1, dimensions - 1))))


def place(rows: np.ndarray, cells: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row number, cell and whether it is the home for each place that a vector takes; the ball of each vector or -1."""
    near = rows @ cells.centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * cells.centres @ cells.centres.T, 1e-18))
    distance = (near[np.arange(len(rows)), home][:, None] - near) / apart[home]
    sent = (distance <= border(rows.shape[1])) & (np.arange(len(cells.centres)) < home[:, None])
    sent[np.arange(len(rows)), home] = True
    row, cell = np.nonzero(sent)
    ball = np.full(len(rows), -1)
    if len(cells.balls):
        near = rows @ cells.balls.T
        ball = np.where(near.max(axis=1) >= np.sqrt((1 + SIMILAR) / 2) + 1e-12, near.argmax(axis=1), -1)
    return row, cell, cell == home[row], ball


def fit(rows: DataFrame) -> dict[int, Cells]:
    """Cells for the most frequent length of vectors, by that length; none without vectors."""
    sizes = rows.groupBy("size", "label").count().groupBy("size").agg(F.sum("count").alias("n"), F.max("count").alias("most"))
    top = sizes.orderBy(F.desc("n"), "size").first()
    if top is None:
        return {}
    sample = unit(matrix(rows.where(F.col("size") == top["size"]).orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]))
    count = min(top["most"] // BLOCK_ROWS + 1, len(sample) // SAMPLE_PER_CELL + 1)
    return {top["size"]: Cells(k_means(sample, count), dense_balls(sample))}


def placed(rows: DataFrame, fitted: dict[int, Cells]) -> DataFrame:
    """Every vector once for each cell that it is sent to.  Vectors of a rare length share one cell."""
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch["size"].to_numpy()).tolist():
                own = batch.filter(pa.array(batch["size"].to_numpy() == size))
                for start in range(0, len(own), BLOCK_ROWS):
                    part = own.slice(start, BLOCK_ROWS)
                    every = np.arange(len(part))
                    row, cell, home, ball = every, np.zeros(len(part), int), every >= 0, np.full(len(part), -1)
                    if size in shared.value:
                        row, cell, home, ball = place(unit(matrix(part["vector"])), shared.value[size])
                    more = [pa.array(cell, pa.int32()), pa.array(home), pa.array(ball[row], pa.int32())]
                    yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, *more], [*part.schema.names, "cell", "home", "ball"])

    vector = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(assign, f"row long, id long, label {rows.schema['label'].dataType.simpleString()}, size int, vector {vector}, cell int, home boolean, ball int")


def lowest_linked(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The lowest number that links (``one``, ``two``) lead to from each of ``count`` numbers."""
    lowest = np.arange(count)
    while len(one):
        both = np.minimum(lowest[one], lowest[two])
        if (both == lowest[one]).all() and (both == lowest[two]).all():
            break
        np.minimum.at(lowest, one, both)
        np.minimum.at(lowest, two, both)
        lowest = lowest[lowest]
    return lowest


def compare(group: pa.Table) -> pa.Table:
    """Links between two blocks of a cell, or inside one, with the lowest id that they lead to."""
    group = group.sort_by("id")
    rows, home, block = unit(matrix(group["vector"])), group["home"].to_numpy(), group["block"].to_numpy()
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    one, two = np.nonzero(rows[left] @ rows[right].T >= SIMILAR)
    one, two = left[one], right[two]
    # A pair of which neither is at home here meets elsewhere.
    new = (home[one] | home[two]) & ((one < two) | (low != high))
    one, two = one[new], two[new]
    links = np.bincount(one, minlength=len(rows)) + np.bincount(two, minlength=len(rows))
    linked = np.flatnonzero(links)
    lowest = group["id"].to_numpy()[lowest_linked(len(rows), one, two)]
    columns = [group["row"].to_numpy()[linked], group["id"].to_numpy()[linked], links[linked], lowest[linked]]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["row", "id", "links", "lowest"])


def found_links(places: DataFrame) -> DataFrame:
    """Numbers of links, and the lowest id that they lead to, from every ball and every two blocks of a cell."""
    groups = places.groupBy(*CELL, "ball").agg(F.count("*").alias("n"), F.count_if("home").alias("at_home"), F.min("id").alias("lowest"))
    sure = places.drop("vector").where("ball >= 0").join(groups, [*CELL, "ball"])
    sure = sure.select("row", "id", F.expr("if(home, n - 1, at_home)").alias("links"), "lowest").where("links > 0")
    parts = F.struct("ball", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts"))
    cut = groups.groupBy(*CELL).agg(F.collect_list(parts).alias("balls"))  # one entry for each ball
    own = F.filter("balls", lambda b: b["ball"] == F.col("ball"))[0]["parts"]

    def blocks(b):
        return F.transform(F.sequence(F.lit(0), b["parts"] - 1), lambda k: (b["ball"].cast("long") + 1) * F.lit(1 << 32) + k)

    others = F.flatten(F.transform(F.filter("balls", lambda b: (b["ball"] != F.col("ball")) | (b["ball"] < 0)), blocks))
    block = (F.col("ball").cast("long") + 1) * F.lit(1 << 32) + F.pmod(F.xxhash64("row"), own)
    met = places.join(cut, CELL).withColumn("block", block).withColumn("other", F.explode(others))
    pairs = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    compared = pairs.select(*CELL, "low", "high", "block", "home", "row", "id", "vector").groupBy(*CELL, "low", "high").applyInArrow(compare, LINKED)
    return sure.union(compared)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links lead to, the vector's own
    included, and the vector with that key is kept.  Keys must be whole
    numbers.  Rows whose label is null, or whose vector is null, empty, zero or
    holds a component that is null or not finite, link with nothing; nor do
    vectors of different lengths, or rows without a key.  Rows that repeat a
    key are each compared as they are and share a component.  An empty table
    gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    own = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = own.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
    compared = rows.where(usable).select("row", "id", "label", F.size("vector").alias("size"), "vector")
    links = found_links(placed(compared, fit(compared)).checkpoint()).checkpoint()
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = components(links.where("id != lowest").select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    result = rows.select("row", "id").join(counts, "row", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))
