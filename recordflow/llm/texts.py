"""Arrow text columns as flat byte arrays, with their words and shingles as numpy arrays.

The functions here run inside Spark tasks, on a few megabytes of text at a
time.  Words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 1 << 20
STEP = 1 << 16
LONG = 128  # bytes of a range that is hashed on its own
_MULTIPLIER = 0x9E3779B97F4A7C17
_RANDOM = np.random.default_rng(20_260_101).integers(1, 2**64, 512, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Everything but ASCII white space; in UTF-8 all bytes of other characters are 128 or more.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
# Letters, digits and every character outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True


class Words(NamedTuple):
    """Words of several texts: byte range, text number and hash of each, in order."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def per_text(self, texts: int) -> np.ndarray:
        """Where the words of each text begin; one more entry ends the last."""
        return np.searchsorted(self.text, np.arange(texts + 1))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@functools.lru_cache(maxsize=2)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` from 0 to ``STEP`` - 1, and those of its ``STEP``-th power; a product of two gives any other."""
    tables = []
    for factor in (base, pow(base, STEP, 2**64)):
        table = np.full(STEP, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each byte range of ``data``; equal bytes give equal hashes."""
    small, large = _powers(_MULTIPLIER)
    total = np.zeros(len(data) + 1, np.uint64)
    for k in range(0, len(data), STEP):
        part = data[k : k + STEP]
        total[k + 1 : k + 1 + len(part)] = _RANDOM[part] * (small[: len(part)] * large[k // STEP])
    np.cumsum(total, out=total)
    small, large = _powers(pow(_MULTIPLIER, -1, 2**64))
    found = mix((total[end] - total[start]) * (small[start % STEP] * large[start // STEP]) + (end - start).astype(np.uint64))
    for k in np.flatnonzero(end - start > LONG).tolist():  # sums of powers modulo 2^64 are equal for some long ranges
        found[k] = int.from_bytes(hashlib.blake2b(data[start[k] : end[k]], digest_size=8).digest())
    return found


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``members`` bytes within each text, hashed with A-Z lower-cased."""
    inside = members[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, end, text, hash_ranges(LOWER[data], start, end))


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``n`` words; a shorter text gives its whole word sequence as one."""
    count = len(found.hash)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([found.hash, np.zeros(n, np.uint64)])
    text = np.concatenate([found.text, np.full(n, -1)])
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += np.where(text[k : k + count] == found.text, padded[k : k + count] * _RANDOM[256 + k], np.uint64(0))
    first = np.concatenate([[True], found.text[1:] != found.text[:-1]])
    full = text[n - 1 : n - 1 + count] == found.text
    at = np.flatnonzero(full | first)
    return mix(total[at]), at


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges with about ``most`` bytes of text each; a longer text stays whole in its own range."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
    start = 0
    while start < len(texts):
        base = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, base + most, side="right")))
        yield start, stop
        start = stop


def annotate(df: DataFrame, text: str | list[str], schema: StructType, make: Callable[[], Callable], most: int = SLICE_BYTES) -> DataFrame:
    """Each row of ``df`` as struct ``row``, beside the struct ``found`` computed from its text.

    ``make()`` is called once in each task and returns the function from an
    Arrow text array to a list of Arrow arrays, one for each field of
    ``schema``.  ``text`` names a column, or the path to a field of a struct.
    Rows keep all their columns, whatever their names, and no row is shuffled.
    """
    kind = to_arrow_type(schema)
    path = [text] if isinstance(text, str) else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make()
        for batch in batches:
            rows = batch.column(0)
            texts = pc.struct_field(rows, path)
            for start, stop in slices(texts, most):
                arrays = [a.cast(f.type) for a, f in zip(find(texts.slice(start, stop - start)), kind, strict=True)]
                found = pa.StructArray.from_arrays(arrays, fields=list(kind))
                yield pa.RecordBatch.from_arrays([rows.slice(start, stop - start), found], ["row", "found"])

    packed = df.select(F.struct("*").alias("row"))
    return packed.mapInArrow(run, StructType([packed.schema["row"], StructField("found", schema, False)]))


def read_table(spark, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root``, a file or a folder of part files."""
    return spark.read.parquet(f"{root}/{name}.parquet")
