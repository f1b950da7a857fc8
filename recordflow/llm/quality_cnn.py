"""Document quality from a small convolutional network over bytes.

Every filter looks at ``WIDTH`` neighbouring bytes, at every position of the
text.  Its largest response within each chunk is kept; chunks overlap by half
and cover the whole document.  The mean of these maxima over all chunks goes
through one logistic unit.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from recordflow.llm.texts import annotate, flat, read_table

WIDTH, FILTERS, HALF_CHUNK = 5, 16, 128
TRAINING_ROWS = 3000  # labelled documents that training reads
CHUNKS_AT_ONCE = 1024  # that training looks at together
THRESHOLD = 0.3


class Model(NamedTuple):
    """``filters[j, b]`` is what byte ``b`` at place ``j`` adds to each filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _peaks(data: np.ndarray, model: Model) -> np.ndarray:
    """Largest response of each filter in every half chunk; ``data`` has ``WIDTH - 1`` bytes more than those."""
    n = len(data) - WIDTH + 1
    places = data.astype(np.intp)
    total = np.take(model.filters[0], places[:n], axis=0, mode="clip")
    part = np.empty_like(total)
    for j in range(1, WIDTH):
        total += np.take(model.filters[j], places[j : j + n], axis=0, out=part, mode="clip")
    total = total.reshape(-1, HALF_CHUNK, FILTERS)
    while total.shape[1] > 1:
        middle = total.shape[1] // 2
        total = np.maximum(total[:, :middle], total[:, middle:])
    return total[:, 0]


def features(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """Mean over overlapping chunks of each filter's largest response, for every text.

    Texts are padded with zero bytes to whole half chunks, at least two, so
    filters never reach into the next text and an empty text is one chunk.
    """
    halves = np.maximum(2, -(-(np.diff(offsets) + WIDTH) // HALF_CHUNK))
    at = np.concatenate([[0], np.cumsum(halves)])
    padded = np.zeros(at[-1] * HALF_CHUNK + WIDTH - 1, np.uint8)
    for place, start, stop in zip((at * HALF_CHUNK).tolist(), offsets.tolist(), offsets[1:].tolist()):
        padded[place : place + stop - start] = data[start:stop]
    peaks = np.concatenate(
        [_peaks(padded[k : k + (HALF_CHUNK << 9) + WIDTH - 1], model) for k in range(0, len(padded) - WIDTH + 1, HALF_CHUNK << 9)]
    )
    chunks = np.maximum(np.maximum(peaks[:-1], peaks[1:]) + model.bias, 0)
    chunks[at[1:-1] - 1] = 0  # these would span two texts
    return np.add.reduceat(chunks, at[:-1]) / (halves - 1)[:, None]


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of good quality for each text; null counts as empty."""
    if len(texts) == 0:
        return np.zeros(0)
    logits = features(*flat(texts), model).astype(np.float64) @ model.weights + model.offset
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def _chunks(text: bytes) -> np.ndarray:
    """The overlapping chunks that cover a text, one a row, without copying it for each."""
    halves = max(2, -(-(len(text) + WIDTH) // HALF_CHUNK))
    padded = np.frombuffer(text.ljust(halves * HALF_CHUNK + WIDTH - 1, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * HALF_CHUNK + WIDTH - 1)[::HALF_CHUNK]


def _together(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The chunks of all texts in order, about ``CHUNKS_AT_ONCE`` at a time."""
    held: list[np.ndarray] = []
    for chunks in texts:
        for k in range(0, len(chunks), CHUNKS_AT_ONCE):
            held.append(chunks[k : k + CHUNKS_AT_ONCE])
            if sum(map(len, held)) >= CHUNKS_AT_ONCE:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def _strongest(texts: list[np.ndarray], filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter in each chunk, and the ``WIDTH`` bytes that gave it."""
    peaks, seen = [], []
    for x in _together(texts):
        n = x.shape[1] - WIDTH + 1
        places = x.astype(np.intp)
        total = np.take(filters[0], places[:, :n], axis=0, mode="clip")
        for j in range(1, WIDTH):
            total += np.take(filters[j], places[:, j : j + n], axis=0, mode="clip")
        best = total.argmax(axis=1)
        peaks.append(np.take_along_axis(total, best[:, None], 1)[:, 0])
        seen.append(np.stack([np.take_along_axis(x, best + j, 1) for j in range(WIDTH)]))
    return np.concatenate(peaks), np.concatenate(seen, axis=1)


def train(texts: list[str | None], labels: list[int], seed: int = 7, epochs: int = 6, batch: int = 32, rate: float = 0.01) -> Model:
    """Fit filters and weights on whole texts, with Adam on the logistic loss, both classes weighted alike.

    With no rows, or labels of one kind only, the model gives their share
    (one half for none) to every text.
    """
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, np.float32)
    p = [
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    if len(y) == 0 or y.min() == y.max():
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999))
        return Model(p[0], p[1], np.zeros(FILTERS), float(np.log(share / (1 - share))))
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    raw = [(t or "").encode() for t in texts]
    first, second = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    step, places = 0, np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for begin in range(0, len(order), batch):
            own = order[begin : begin + batch]
            whole = [_chunks(raw[k]) for k in own]
            of = np.repeat(np.arange(len(own)), [len(x) for x in whole])
            peak, seen = _strongest(whole, p[0])
            peak += p[1]
            active = np.maximum(peak, 0)
            per = np.bincount(of, minlength=len(own)).astype(np.float32)
            pooled = np.zeros((len(own), FILTERS), np.float32)
            np.add.at(pooled, of, active)
            pooled /= per[:, None]
            out = 1 / (1 + np.exp(-np.clip(pooled @ p[2] + p[3], -30, 30)))
            error = (out - y[own]) * weight[own] / len(own)
            down = (error / per)[of, None] * p[2] * (peak > 0)
            grad = [np.zeros_like(p[0]), down.sum(0), pooled.T @ error, np.array([error.sum()], np.float32)]
            for j in range(WIDTH):
                np.add.at(grad[0][j], (seen[j], places[None, :]), down)
            step += 1
            for k, g in enumerate(grad):
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        rate *= 0.7
    return Model(p[0].astype(np.float32), p[1].astype(np.float32), p[2].astype(np.float64), float(p[3][0]))


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS, key: str = "doc_id") -> tuple[list, list]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of their key."""
    marked = labels.where(F.col("quality").isNotNull()).select(F.col(key).alias("_key"), F.col("quality").alias("_label"))
    chosen = marked.where(usable).dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(rows)
    got = docs.select(F.col(key).alias("_key"), "text").join(F.broadcast(chosen), "_key").collect()
    got.sort(key=lambda r: (r["_key"], r["text"] or ""))
    return [r["text"] for r in got], [int(r["_label"]) for r in got]


def score_documents(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` beside ``found.score``, from 0 to 1.  Reads whole texts; no shuffle."""
    return annotate(docs, text, StructType([StructField("score", DoubleType())]), lambda: lambda texts: [pa.array(score(texts, model))])


def _held_out(key: Column) -> Column:
    return F.pmod(F.crc32(key.cast("string")), F.lit(5)) == 0


def fit(spark: SparkSession, docs: DataFrame, root: str) -> Model:
    """A model from the labelled part of ``docs``, without the fifth that is held out."""
    return train(*training_rows(docs, read_table(spark, root, "labels"), ~_held_out(F.col("_key"))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows = score_documents(docs, fit(spark, docs, root))
    return rows.select(
        "row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    return score_documents(docs, fit(spark, docs, root)).where(F.col("found.score") >= THRESHOLD).select("row.*")
