"""SentencePiece ids of texts, and texts of ids, by matching pieces in a suffix array.

New parts of a batch are laid out in one byte array, which is indexed by a
suffix array.  Binary search gives every piece its range of occurrences.  Each
occurrence is an edge from its first byte to the byte behind it; edges are
sorted by where they end and relaxed in that order, for all parts at once.

The vocabulary is a byte-pair model.  There, a text's last piece up to any
place is the one edge into that place whose piece cannot merge with, or take
bytes from, the piece before it.  ``Vocabulary.apart`` decides that from the
merges that build both pieces.  Characters without a piece become byte pieces.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from recordflow.llm.lookup import Lookup
from recordflow.llm.texts import annotate, flat, read_table
from recordflow.llm.units import Memory, cut, ragged

SPACE = "▁"
NEVER = 1 << 40


class Vocabulary:
    """Pieces of a byte-pair SentencePiece model, with spaces as plain spaces.

    ``left[p]`` and ``right[p]`` list what stands at the left and right edge of
    piece ``p`` while it is built, from one character to ``p`` itself.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [reader.id_to_piece(k) for k in range(len(reader))]
        special = [reader.is_control(k) or reader.is_unknown(k) or reader.is_byte(k) for k in range(len(reader))]
        self.byte_id = np.zeros(256, np.int32)
        for k, name in enumerate(names):
            if reader.is_byte(k):
                self.byte_id[int(name[3:-1], 16)] = k
        self.text = [b"" if s and not reader.is_byte(k) else bytes([int(n[3:-1], 16)]) if s else n.replace(SPACE, " ").encode() for k, (n, s) in enumerate(zip(names, special))]
        self.id = {n.replace(SPACE, " "): k for k, (n, s) in enumerate(zip(names, special)) if not s}
        self.rank = np.array([-reader.get_score(k) for k in range(len(names))]).astype(np.int64)
        self.spaces = self.id.get(" ", 0)
        words = {n: k for n, k in self.id.items() if n.strip(" ") or n == " "}
        left, right = {}, {}
        for name, k in sorted(words.items(), key=lambda x: len(x[0])):
            built = self._build(name)
            if built:
                left[k], right[k] = built
        self.usable = np.array(sorted(left))
        depth = max(map(len, [*left.values(), *right.values(), [0]]))
        self.left, self.right = np.full((len(names), depth + 1), -1), np.full((len(names), depth + 1), -1)
        for table, rows in ((self.left, left), (self.right, right)):
            for k, row in rows.items():
                table[k, : len(row)] = row
        pairs = [(self.id[n[:i]] << 32 | self.id[n[i:]], self.rank[k]) for n, k in words.items() for i in range(1, len(n)) if n[:i] in self.id and n[i:] in self.id]
        self.pair, self.pair_rank = (np.array(x, np.int64) for x in zip(*sorted(pairs)))
        self.find_pair = Lookup(self.pair)
        self.joined = np.zeros((256, 256), bool)
        for text in self.text:
            self.joined[list(text[:-1]), list(text[1:])] = True

    def merge_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """When each two neighbours merge; ``NEVER`` if together they are no piece."""
        at = self.find_pair(x << 32 | y)
        return np.where(at >= 0, self.pair_rank[at], NEVER)

    def part_starts(self, data: np.ndarray) -> np.ndarray:
        """Characters whose first byte stands behind its left neighbour in no piece."""
        first = np.zeros(len(data), bool)
        first[1:] = ~self.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
        return first

    def merge(self, parts: list[str]) -> Iterator[list[str]]:
        """The parts after each merge: always the best known pair, the leftmost of equals."""
        while True:
            options = [(self.rank[self.id[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.id]
            if not options:
                return
            k = min(options)[1]
            parts = [*parts[:k], parts[k] + parts[k + 1], *parts[k + 2 :]]
            yield parts

    def _build(self, name: str) -> tuple[list[int], list[int]] | None:
        """Ids at both edges of a piece while it is built; nothing if merging its characters gives other pieces."""
        steps = [list(name), *self.merge(list(name))]
        if steps[-1] != [name] or any(c not in self.id for c in name):
            return None
        return [list(dict.fromkeys(self.id[s[side]] for s in steps)) for side in (0, -1)]

    @functools.lru_cache(maxsize=4096)
    def run_of_spaces(self, n: int) -> tuple[int, ...]:
        """Ids of ``n`` spaces, which merge after everything else."""
        most = max(len(x) for x in self.id if not x.strip(" "))
        if n > 8 * most:
            return (self.id[" " * most],) * ((n - 4 * most) // most) + self.run_of_spaces(n - (n - 4 * most) // most * most)
        return tuple(self.id[x] for x in [[" "] * n, *self.merge([" "] * n)][-1])

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``a`` stays beside piece ``b`` when their characters are merged together.

        Follows what stands at both sides of the border while the two are
        built.  They fall if the two sides would merge before either goes into
        a larger part of its own piece.
        """
        good = np.ones(len(a), bool)
        i, j, rest = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), np.arange(len(a))
        while len(rest):
            x, y = self.right[a[rest], i[rest]], self.left[b[rest], j[rest]]
            next_x, next_y = self.right[a[rest], i[rest] + 1], self.left[b[rest], j[rest] + 1]
            time_x, time_y = np.where(next_x < 0, NEVER, self.rank[next_x]), np.where(next_y < 0, NEVER, self.rank[next_y])
            time = self.merge_rank(x, y)
            falls = (time < time_x) & (time <= time_y) & (time < NEVER)
            good[rest[falls]] = False
            first = time_x <= time_y
            i[rest[first]] += 1
            j[rest[~first]] += 1
            rest = rest[~falls & (np.minimum(time_x, time_y) < NEVER)]
        return good


def _keys(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The 32 bytes from each place on, as big-endian numbers of 8 bytes each."""
    padded = np.concatenate([data, np.zeros(64, np.uint8)])
    view = np.lib.stride_tricks.as_strided(padded, (len(data) + 32, 8), (1, 1))
    return [np.ascontiguousarray(view[at + k]).view(">u8").ravel().astype(np.uint64) for k in (0, 8, 16, 24)]


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Where each wanted string of 32 bytes goes among the sorted ones."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        less, same = np.zeros(len(open_), bool), np.ones(len(open_), bool)
        for own, other in zip(keys, wanted):
            less |= same & (own[middle] < other[open_])
            same &= own[middle] == other[open_]
        up = less | same if after else less
        low[open_[up]] = middle[up] + 1
        high[open_[~up]] = middle[~up]
    return low


class Encoder:
    """Ids of parts that begin with at most one space, from edges in a suffix array."""

    def __init__(self, model: bytes):
        self.words = Vocabulary(model)
        pieces = [self.words.text[k] for k in self.words.usable]
        self.size = np.array([len(p) for p in pieces])
        if self.size.max() > 32:
            raise ValueError("a piece is longer than 32 bytes")
        self.low, self.high = (
            [np.frombuffer(b"".join(p.ljust(32, fill)[k : k + 8] for p in pieces), ">u8").astype(np.uint64) for k in (0, 8, 16, 24)] for fill in (b"\0", b"\xff")
        )

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, byte behind and id of every occurrence of every piece."""
        keys = _keys(data, np.arange(len(data)))
        order = np.argsort(keys[0])
        ranked = [keys[0][order]]
        equal = ranked[0][1:] == ranked[0][:-1]
        ties = np.flatnonzero(np.append(equal, False) | np.insert(equal, 0, False))
        own = order[ties]
        order[ties] = own[np.lexsort([k[own] for k in keys[::-1]])]
        ranked += [k[order] for k in keys[1:]]
        first, last = _search(ranked, self.low, False), _search(ranked, self.high, True)
        many = last - first
        start = order[ragged(first, many)]
        return start, start + np.repeat(self.size, many), np.repeat(self.words.usable, many)

    def __call__(self, data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each part, and all ids in a row."""
        size = stop - begin
        data = data[ragged(begin, size)]
        stop = np.cumsum(size)
        begin = stop - size
        spaces = np.zeros(len(size), np.int64)
        solid = np.flatnonzero(data != 32)
        at = np.searchsorted(solid, begin)
        spaces = np.minimum(np.append(solid, len(data))[at], stop) - begin
        core = np.minimum(begin + np.maximum(spaces - 1, 0), stop)
        part = np.repeat(np.arange(len(size)), size)
        start, end, piece = self.edges(data)
        inside = (end <= stop[part[start]]) & (start >= core[part[start]])
        start, end, piece = start[inside], end[inside], piece[inside]
        # A character that is no piece itself becomes one piece for each of its bytes.
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.zeros(len(data), np.int64)
        width[lead] = np.diff(np.append(lead, len(data)))
        alone = np.zeros(len(data), bool)
        alone[start[end - start == width[start]]] = True
        lost = lead[~alone[lead]]
        start, end = np.concatenate([start, lost]), np.concatenate([end, lost + width[lost]])
        piece = np.concatenate([piece, np.full(len(lost), -1)])
        # Relax by distance from the part's first byte, so one step serves all parts.
        step = end - core[part[start]]
        order = np.argsort(step, kind="stable")
        start, end, piece, step = start[order], end[order], piece[order], step[order]
        last, back = np.full(len(data) + 1, -2), np.zeros(len(data) + 1, np.int64)
        bounds = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            s, e, p = start[a:b], end[a:b], piece[a:b]
            opens = s == core[part[s]]
            before = np.where(opens, -1, last[s])
            free = (before == -1) | (p == -1)
            good = free.copy()
            check = np.flatnonzero(~free & (before >= 0))
            good[check] = self.words.apart(before[check], p[check])
            last[e[good]], back[e[good]] = p[good], s[good]
        return self._collect(data, core, stop, spaces, last, back)

    def _collect(self, data, core, stop, spaces, last, back) -> tuple[np.ndarray, np.ndarray]:
        """Walk back from the end of every part at once."""
        owner, place, ids = [], [], []
        rest = np.flatnonzero(core < stop)
        at = stop[rest]
        while len(rest):
            piece, before = last[at], back[at]
            if (piece == -2).any():
                raise ValueError("a part has no chain of pieces")
            lost = piece == -1
            owner.append(rest[~lost])
            place.append(before[~lost])
            ids.append(piece[~lost])
            if lost.any():
                size = at[lost] - before[lost]
                spot = ragged(before[lost], size)
                owner.append(np.repeat(rest[lost], size))
                place.append(spot)
                ids.append(self.words.byte_id[data[spot]])
            on = before > core[rest]
            rest, at = rest[on], before[on]
        owner, place, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (owner, place, ids))
        order = np.argsort(place)
        owner, ids = owner[order], ids[order]
        count = np.bincount(owner, minlength=len(core))
        for k in np.flatnonzero(spaces > 1)[::-1].tolist():
            at = int(count[:k].sum())
            single = count[k] > 0 and ids[at] == self.words.spaces
            run = self.words.run_of_spaces(int(spaces[k]) - (not single))
            ids = np.concatenate([ids[:at], run, ids[at + single :]])
            count[k] += len(run) - single
        return count, ids


@functools.lru_cache(maxsize=1)
def _memory(model: bytes) -> Memory:
    return Memory(Encoder(model))


def encode(texts: pa.Array, model: bytes) -> pa.Array:
    """The ids of each text as a list; null and empty texts have none."""
    marked = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    marked = pc.replace_substring_regex(marked, r"(?s)\A(.)", r" \1")
    data, offsets = flat(marked)
    memory = _memory(model)
    start, end, text = cut(memory.encode.words.part_starts(data), offsets)
    length, ids = memory(data, start, end)
    count = np.bincount(text, weights=length, minlength=len(texts)).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(ids, pa.int32()))


def decode(ids: pa.Array, model: bytes) -> pa.Array:
    """The text of each list of ids, without the space that encoding puts first."""
    texts = _memory(model).encode.words.text
    size = np.array([len(t) for t in texts])
    pool, begin = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(size) - size
    flat_ids = ids.flatten().to_numpy(zero_copy_only=False)
    data = pool[ragged(begin[flat_ids], size[flat_ids])]
    ends = np.concatenate([[0], np.cumsum(size[flat_ids])])[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
    found = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    return pc.replace_substring_regex(found.cast(pa.large_string()), r"\A ", "")


ENCODED = StructType([StructField("ids", ArrayType(IntegerType())), StructField("restored", BooleanType())])


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``found.ids`` and ``found.restored``.

    ``restored`` says whether decoding the ids gives the text again.  It is
    false only for texts that hold the piece sign for spaces themselves.  Null
    counts as empty, which has no ids.  No row is shuffled.
    """

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = encode(texts, model)
        return [ids, pc.equal(decode(ids, model), pc.fill_null(texts.cast(pa.large_string()), ""))]

    return annotate(docs, text, ENCODED, lambda: both)


def piece_ids(spark: SparkSession, docs: DataFrame, root: str, model_file: str | None = None) -> DataFrame:
    """Ids of every document, their number, and whether they decode to the text."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = encode_documents(docs.select("doc_id", "text"), file.read())
    return found.select("row.doc_id", F.size("found.ids").cast("long").alias("n_ids"), "found.restored", "found.ids")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of all documents."""
    return piece_ids(spark, read_table(spark, root, "documents"), root)
