"""Ordered scans within groups that stay parallel when one group is hot.

A running aggregate over a group ordered by some key is usually a window
``partitionBy(group).orderBy(key)``, which puts the whole group in one task.
Here the order is cut into blocks (ranges of the order key): each block is
scanned on its own, block totals are scanned per group (one row per block,
so small), and the two are combined.  A hot topic partition or customer is
then spread over as many tasks as it has blocks.  The join of block
prefixes and the per-block window share one hash partitioning on
(group, block), so the big side is shuffled once.

Rows and block totals both come from the input, which is therefore written
to the checkpoint folder first: it is read and decoded once, whatever made it.
Hand in the columns that the result needs and no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import checkpoint_root

BLOCK = "_block"


def written_once(df: DataFrame) -> DataFrame:
    """``df`` in the checkpoint folder, so that later steps do not compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def offset_blocks(offset: str = "offset", size: int = 1 << 20) -> Column:
    """Blocks of ``size`` consecutive offsets."""
    return F.floor(F.col(offset) / F.lit(size)).cast("bigint")


def time_blocks(ts: str = "timestamp", seconds: float = 10) -> Column:
    """Blocks of ``seconds`` of record time."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def running(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    how: str,
    out: str,
    inclusive: bool = True,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the running ``how`` ('sum' or 'max') of ``value`` over rows
    of the same group ordered by ``order``, up to and including the row
    (``inclusive``) or strictly before it.

    ``block`` must not decrease along ``order`` within a group.  Group
    columns must not be null.  ``start`` has the group columns and ``start``,
    the value that a group's scan goes on from; groups it lacks begin anew.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    d = written_once(df.withColumns({BLOCK: block, "_v": value}))
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*group, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    per_block = d.groupBy(*group, BLOCK).agg(agg("_v").alias("_total"))
    w_b = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(*group, BLOCK, agg("_total").over(w_b).alias("_before"))
    if start is not None:
        first, then = F.col("_start"), F.col("_before")
        both = F.greatest(first, then) if how == "max" else F.coalesce(first + then, first, then)
        before = before.join(start.select(*group, F.col("start").alias("_start")), group, "left").withColumn("_before", both).drop("_start")
    joined = d.join(before, [*group, BLOCK], "left")
    within = agg("_v").over(w_in)
    if how == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(within, F.lit(0))
        if not inclusive:
            combined = F.when(F.col("_before").isNull() & within.isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(F.col("_before"), within)
    return joined.withColumn(out, combined).drop(BLOCK, "_v", "_before")


def previous_row(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    block: Column,
    cols: Sequence[str],
    out: str = "prev",
) -> DataFrame:
    """Add ``out``: a struct of ``order`` and ``cols`` of the row just before,
    within the group in ``order`` (null for the group's first row).

    Rows must be unique in (group, order).
    """
    fields = [order, *[c for c in cols if c != order]]
    d = written_once(df.withColumn(BLOCK, block))
    row = F.struct(*[F.col(c) for c in fields])
    w_in = Window.partitionBy(*group, BLOCK).orderBy(order)
    last = d.groupBy(*group, BLOCK).agg(F.max_by(row, F.col(order)).alias("_last"))
    w_b = Window.partitionBy(*group).orderBy(BLOCK)
    before = last.select(*group, BLOCK, F.lag("_last").over(w_b).alias("_prev_block"))
    joined = d.join(before, [*group, BLOCK], "left")
    return joined.withColumn(out, F.coalesce(F.lag(row).over(w_in), F.col("_prev_block"))).drop(
        BLOCK, "_prev_block"
    )


def global_rank(df: DataFrame, group: Sequence[str], order: str, block_size: int = 1 << 20, kept: bool = False) -> DataFrame:
    """Add ``_rank``: the 0-based place of each row in (group, order) order.

    Rows are counted per block (group, order // block_size); the block
    counts, one row per block, are summed in order to give each block's
    first rank, and rows are numbered within their block.  ``kept`` says that
    the caller has persisted the rows, so they are not written again.
    """
    blocks = df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(block_size)).cast("bigint"))
    d = blocks if kept else written_once(blocks)
    sizes = d.groupBy(*group, BLOCK).count()
    w_all = Window.orderBy(*group, BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, BLOCK, F.coalesce(F.sum("count").over(w_all), F.lit(0)).alias("_first"))
    w_in = Window.partitionBy(*group, BLOCK).orderBy(order)
    return (
        d.join(starts, [*group, BLOCK])
        .withColumn("_rank", F.col("_first") + F.row_number().over(w_in) - 1)
        .drop(BLOCK, "_first")
    )
