"""Shuffle the hashed words or shingles of all documents to where equal ones meet.

A row for each word would cost more than the word.  Each task therefore packs
what a few megabytes of text send to one bucket of hashes into a single row of
byte arrays.  The number of buckets follows the amount of text, so a bucket
stays within a task's memory at any size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.llm.texts import SLICE_BYTES, mix, slices

BUCKET_BYTES = 40 << 20  # text for each bucket beyond the first ones
LEAST_BUCKETS = 32
PACKED = "bucket int, docs binary, runs binary, hashes binary, values binary"
HASH_BYTES = 6  # the rest of a hash is its bucket's number


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets for all text of ``docs``, at most 65,536."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(min(65_536, size // BUCKET_BYTES + LEAST_BUCKETS))


def pack(buckets: int, docs: np.ndarray, doc: np.ndarray, hashes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket.  ``doc`` gives each hash's place in ``docs`` and must not fall.

    The first bytes of all hashes stand together, then the second ones and so
    on, which compresses well where hashes are sorted.
    """
    bucket = ((mix(hashes) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    low = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
    rows = []
    for k in range(buckets):
        own = order[ends[k] : ends[k + 1]]
        if len(own):
            first = np.flatnonzero(np.diff(doc[own], prepend=-1))
            runs = np.diff(np.append(first, len(own))).astype("<u4")
            rows.append((k, docs[doc[own[first]]].tobytes(), runs.tobytes(), low[own].T.tobytes(), values[own].tobytes()))
    columns = list(zip(*rows)) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["bucket", "docs", "runs", "hashes", "values"])


def exchange(docs: DataFrame, key: str, text: str, find: Callable, value: type, schema: StructType | str, meet: Callable, buckets: int, most: int = SLICE_BYTES) -> DataFrame:
    """What ``meet`` makes of each bucket.

    ``find`` takes an Arrow text array and the keys beside it, and returns the
    text number, hash and ``value`` of every item, ordered by text.  ``meet``
    takes the keys, hashes and values of all items of a bucket and returns
    record batches of ``schema``.  ``most`` is about how many bytes of text are
    packed at once.  Rows without a key are left out.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1), most):
                keys = batch.column(0).slice(start, stop - start).to_numpy(zero_copy_only=False).astype(np.int64)
                doc, hashes, values = find(batch.column(1).slice(start, stop - start), keys)
                yield pack(buckets, keys, doc, hashes, values.astype(value))

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() if k == 0 else c for k, c in enumerate(batch.columns))):
                found[bucket].append([x.as_buffer() for x in row])
        for bucket in sorted(found):
            rows = found.pop(bucket)
            keys = np.concatenate([np.repeat(np.frombuffer(r[0], np.int64), np.frombuffer(r[1], "<u4")) for r in rows])
            low = np.concatenate([np.frombuffer(r[2], np.uint8).reshape(HASH_BYTES, -1).T for r in rows])
            hashes = np.zeros((len(low), 8), np.uint8)
            hashes[:, :HASH_BYTES] = low
            values = np.concatenate([np.frombuffer(r[3], value) for r in rows])
            del rows, low
            yield from meet(keys, hashes.view("<u8").ravel() | np.uint64(bucket << 48), values)

    sent = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(send, PACKED)
    return sent.repartition(buckets, "bucket").mapInArrow(receive, schema)


def groups(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))
    return start, np.diff(np.append(start, len(sorted_values)))


def binary_rows(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``; runs follow each other without gaps."""
    ends = np.concatenate([start[:1], start + length]) * values.itemsize if len(start) else np.zeros(1, np.int64)
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def octets(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text; null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
