"""Token ids of a corpus on disk, as directly addressable codes.

An id is split into bytes, lowest first, one level for each.  A bitmap beside
every level says which ids go on to the next one, and a directory holds the
number of set bits before every ``STEP`` of them.  The bits before an id give
its place on the next level, so any token can be read without decoding those
before it.

The file format is a Parquet table with one row per document in ascending
``doc_id`` order: ``part`` (range of documents), ``before`` (ids of the part's
earlier documents), ``n_tokens`` and ``levels``.  Spark commits its files, so
a lost executor leaves no half-written one.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from recordflow.llm.texts import NOT_SPACE, flat, read_table, slices
from recordflow.llm.units import Memory, cut, ragged
from recordflow.session import work_path

END_OF_TEXT = 0
STEP = 512  # ids for each entry of the rank directory
LINES = 2000  # parts that are tokenised as one text
LEVEL = StructType([StructField("chunks", BinaryType()), StructField("more", BinaryType()), StructField("ranks", BinaryType())])
CODED = StructType([StructField("n_tokens", LongType()), StructField("levels", ArrayType(LEVEL))])


LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
BREAK = np.zeros(256, bool)
BREAK[[9, 10, 13]] = True


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where byte-level tokenisers that split words, marks and white space always split.

    That is at a space behind anything but white space, between an ASCII
    letter and an ASCII mark, digit or line break, and behind a single line
    break.  Characters of two bytes from C2, or three from E1 to E3, may be
    white space too, so no place behind them counts.
    """
    solid = NOT_SPACE[data] & ((data < 28) | (data > 31))
    behind = np.zeros(len(data), bool)
    behind[1:] = solid[:-1]
    behind[2:] &= data[:-2] != 0xC2
    behind[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    first = (data == 32) & behind
    first[1:] |= LETTER[data[:-1]] & ~LETTER[data[1:]] & (data[1:] < 128)
    first[2:] |= BREAK[data[1:-1]] & behind[1:-1] & LETTER[data[2:]]
    return first


def encode_levels(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """The levels of one sequence of ids; none for an empty one."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.uint32))[:-1]])
        levels.append((rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.astype("<u4").tobytes()))
        rest = rest[more] >> 8
    return levels


def decode_levels(levels: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
    """All ids of one document, from its last level up."""
    ids = np.zeros(0, np.uint32)
    for chunks, more, _ in reversed(levels):
        low = np.frombuffer(chunks, np.uint8).astype(np.uint32)
        if len(ids):
            low[np.unpackbits(np.frombuffer(more, np.uint8), count=len(low), bitorder="little").view(bool)] |= ids << 8
        ids = low
    return ids


def token_at(levels: list[tuple[bytes, bytes, bytes]], index: int) -> int:
    """The id at ``index``, from one byte of each of its levels and at most ``STEP`` bits."""
    value = 0
    for k, (chunks, more, ranks) in enumerate(levels):
        value |= chunks[index] << (8 * k)
        if not more[index // 8] >> (index % 8) & 1:
            break
        block = index // STEP
        bits = int.from_bytes(more[block * STEP // 8 : index // 8 + 1], "little") & ((1 << (index - block * STEP)) - 1)
        index = int.from_bytes(ranks[4 * block : 4 * block + 4], "little") + bits.bit_count()
    return value


@functools.lru_cache(maxsize=1)
def _memory(vocabulary: str) -> Memory:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    [line_break] = tokenizer.encode("\n", add_special_tokens=False).ids

    def encode(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts without white space inside go through the tokenizer many at a time, as lines: a line break is a token of its own there."""
        raw = data.tobytes()
        parts = [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        line = np.array([(p[1:] if p[0] == " " else p).split() == [p.lstrip(" ")] for p in parts])
        lines, others = [p for p, own in zip(parts, line) if own], [p for p, own in zip(parts, line) if not own]
        texts = ["\n".join(lines[k : k + LINES]) + "\n" for k in range(0, len(lines), LINES)]
        ids = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts + others, add_special_tokens=False)]
        joined = np.concatenate([np.zeros(0, np.int32), *ids[: len(texts)]])
        stops = np.flatnonzero(joined == line_break)
        length, begin = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        length[line] = np.diff(stops, prepend=-1) - 1
        begin[line] = stops - length[line]
        length[~line] = [len(x) for x in ids[len(texts) :]]
        begin[~line] = len(joined) + np.cumsum(length[~line]) - length[~line]
        return length, np.concatenate([joined, *ids[len(texts) :]])[ragged(begin, length)]

    return Memory(encode)


@functools.lru_cache(maxsize=1)
def _added_tokens(vocabulary: str) -> re.Pattern[bytes] | None:
    """Texts such as <|endoftext|> that the tokenizer takes as one token before it splits the rest."""
    contents = sorted((t["content"].encode() for t in json.loads(vocabulary)["added_tokens"]), key=len, reverse=True)
    return re.compile(b"|".join(map(re.escape, contents))) if contents else None


def _part_starts(data: np.ndarray, offsets: np.ndarray, vocabulary: str) -> np.ndarray:
    """``word_starts``, with each added token as a part of its own."""
    first, added, raw = word_starts(data), _added_tokens(vocabulary), data.tobytes()
    if added and added.search(raw):
        for begin, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            for match in added.finditer(raw, begin, stop):
                first[match.start() : match.end()] = False
                first[match.start()] = True
                first[match.end() : match.end() + 1] = True
    return first


def _code(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, pa.Array]:
    """How many ids each text has with the end id, and their levels."""
    data, offsets = flat(texts)
    start, end, text = cut(_part_starts(data, offsets, vocabulary), offsets)
    length, ids = _memory(vocabulary)(data, start, end)
    size = np.bincount(text, weights=length, minlength=len(texts)).astype(np.int64)
    stop = np.cumsum(size).tolist()
    levels = [encode_levels(np.append(ids[b - n : b], END_OF_TEXT)) for b, n in zip(stop, size.tolist())]
    chunks, more, ranks = (pa.array([level[k] for one in levels for level in one], pa.binary()) for k in range(3))
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(one) for one in levels])]), pa.int32())
    return size + 1, pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([chunks, more, ranks], LEVEL.names))


def write_tokens(docs: DataFrame, vocabulary: str, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise every document and write the ids below ``path`` in ascending order of ``key``.

    ``vocabulary`` is the JSON of a byte-level tokenizer.  Each document ends
    with id 0; null or empty texts have that id alone.  Null keys come first,
    and rows that repeat a key all stay.  Texts are shuffled once, into ranges
    of keys, and each range is tokenised and written by one task.
    """
    ranges = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stored = StructType([StructField("part", LongType()), StructField("before", LongType()), ranges.schema["doc_id"], *CODED.fields])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                own = batch.slice(start, stop - start)
                count, levels = _code(own.column(1), vocabulary)
                total = before + np.cumsum(count)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), part)), pa.array(total - count), own.column(0), pa.array(count), levels], stored.names)
                before = int(total[-1])

    ranges.mapInArrow(code, stored).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids before each in the whole corpus.

    Only one row for each written part takes part in the running sum.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    firsts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    return stored.join(firsts, "part").withColumn("start", F.col("first") + F.col("before")).drop("part", "first", "before")


def _checksums(levels: pa.Array) -> pa.Array:
    fields = [levels.values.field(k).to_pylist() for k in range(3)]
    at = levels.offsets.to_pylist()
    return pa.array([zlib.crc32(decode_levels([tuple(f[i] for f in fields) for i in range(a, b)]).astype("<u4").tobytes()) for a, b in zip(at, at[1:])])


def document_tokens(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where each document's ids lie in the written corpus, and a checksum of the ids read back."""
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = work_path(spark, "tokens")
    write_tokens(read_table(spark, root, "documents"), vocabulary, path)
    stored = read_tokens(spark, path).select("doc_id", "start", "n_tokens", "levels")
    result = StructType([*stored.schema.fields[:3], StructField("ids_crc32", LongType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _checksums(batch.column(3))], result.names)

    return stored.mapInArrow(check, result)
