"""Shards of nearly equal size from groups that must stay whole, by Karmarkar-Karp differencing.

Equal texts form one group.  A partial partition starts as one group in one
of the shards.  The two partial partitions with the largest spread between
their fullest and emptiest shard are joined again and again, fullest to
emptiest, until one is left.  Each task does this for its own groups, half of
them first, then half of the rest and so on, and so packs them into lumps of
falling size.  The lumps of all tasks are then joined in the same way, each free
to go to any shard, so small ones make up for a group that fills a lump alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.texts import read_table
from recordflow.session import checkpoint_root

SHARDS = 16
LEVELS = 8  # sizes of lumps, each half of the one before
BLOCK_ROWS = 1_000_000  # rows that one task numbers
HOT = 1000  # groups with more than one in so many rows are broadcast; there are fewer than that


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join partial partitions, one row of shard sizes each, into one.

    Returns the final sizes and, for every row and column of ``parts``, the
    shard it ends in.
    """
    count, shards = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sizes = [row.tolist() for row in np.take_along_axis(parts, order, 1)]
    heap = [(row[-1] - row[0], k) for k, row in enumerate(sizes)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = [x + y for x, y in zip(sizes[a], reversed(sizes[b]))]
        place = sorted(range(shards), key=total.__getitem__, reverse=True)
        sizes[a] = sizes[b] = None
        joined.append((a, b, place))
        sizes.append([total[k] for k in place])
        heapq.heappush(heap, (sizes[-1][-1] - sizes[-1][0], len(sizes) - 1))
    final = {len(sizes) - 1: list(range(shards))}
    for node, (a, b, place) in zip(range(len(sizes) - 1, count - 1, -1), reversed(joined)):
        shard = [0] * shards
        for k, old in zip(final.pop(node), place):
            shard[old] = k
        final[a], final[b] = shard, shard[::-1]
    where = np.empty((count, shards), np.int32)
    np.put_along_axis(where, order, np.array([final[k] for k in range(count)], np.int32), 1)
    return np.array(sizes[-1]), where


def _local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lump of each group among the groups of this task, with the task's number."""
    from pyspark import TaskContext

    rows = [b for b in batches if len(b)]
    if rows:
        own = pa.Table.from_batches(rows).combine_chunks()
        size = own["bytes"].to_numpy()
        place = np.empty(len(own), np.int64)
        place[np.argsort(-size, kind="stable")] = np.arange(1, len(own) + 1)
        level = np.minimum(np.log2(place & -place).astype(np.int64), LEVELS - 1)
        where = level * SHARDS
        for k in np.unique(level).tolist():
            chosen = np.flatnonzero(level == k)
            parts = np.zeros((len(chosen), SHARDS), np.int64)
            parts[:, 0] = size[chosen]
            where[chosen] += difference(parts)[1][:, 0]
        task = np.full(len(own), TaskContext.get().partitionId())
        yield from own.append_column("task", pa.array(task, pa.int32())).append_column("part", pa.array(where, pa.int32())).to_batches()


def balance(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32 and its shard, equal texts together.

    A text's size is its UTF-8 bytes and one more; null counts as empty.  Shard
    sizes are nearly equal unless one group of equal texts is larger than a
    shard.  Rows may repeat a key.  An empty table gives no rows.  The result
    is written to the checkpoint folder.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"), F.xxhash64(whole).alias("hash")
    ).checkpoint()
    group = ["hash", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    local = groups.repartition("hash").mapInArrow(_local, "hash long, text_crc32 long, size long, bytes long, n long, task int, part int").checkpoint()
    sums = local.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).collect()  # SHARDS * LEVELS numbers from each task
    lumps = np.zeros((max(1, len(sums)), SHARDS), np.int64)
    lumps[: len(sums), 0] = [r["bytes"] for r in sums]
    where = difference(lumps)[1][:, 0].tolist()
    final = docs.sparkSession.createDataFrame([(r["task"], r["part"], shard) for r, shard in zip(sums, where)], "task int, part int, shard int")
    placed = local.join(F.broadcast(final), ["task", "part"]).select(*group, "n", "shard")
    hot = placed.where(F.col("n") * HOT > rows.count()).select(*group, F.col("shard").alias("hot_shard"))
    marked = rows.join(F.broadcast(hot), group, "left")
    # Rows of a hot group have their shard already and spread over all tasks.
    spread = F.when(F.col("hot_shard").isNull(), F.col("hash")).otherwise(F.xxhash64(key, F.lit("spread")))
    others = placed.select("shard", *(F.col(c).alias(f"_{c}") for c in group))
    found = marked.withColumn("_own", spread).join(
        others, (F.col("_own") == F.col("_hash")) & (F.col("text_crc32") == F.col("_text_crc32")) & (F.col("size") == F.col("_size")), "left"
    )
    return found.select(key, "size", "text_crc32", F.coalesce("hot_shard", "shard").alias("shard")).checkpoint()


def number_slots(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``slot``, which counts the rows of each shard from 0 without gaps.

    Blocks of about ``BLOCK_ROWS`` rows are numbered in tasks of their own and
    start where the shard's earlier blocks end.
    """
    blocks = rows.count() // BLOCK_ROWS * 2 + 8
    cut = rows.withColumn("_block", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(blocks)))
    sizes = cut.groupBy("shard", "_block").count()
    before = sizes.select("shard", "_block", (F.sum("count").over(Window.partitionBy("shard").orderBy("_block")) - F.col("count")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key, "text_crc32")) - 1
    return cut.withColumn("_inside", inside).join(before, ["shard", "_block"]).withColumn("slot", F.col("_before") + F.col("_inside")).drop("_block", "_before", "_inside")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a place in it for every document, with shards of nearly equal bytes."""
    rows = number_slots(balance(read_table(spark, root, "documents")))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
