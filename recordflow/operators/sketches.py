"""Approximate answers in bounded memory: distinct keys and frequent words."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_keys(records: DataFrame, group: str = "topic", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per group.

    With relative standard deviation 1% the estimate is within 5% with
    overwhelming probability; sketches are merged across tasks, so memory
    per task is fixed and the result does not depend on row order.
    """
    return records.groupBy(group).agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))


def _misra_gries(k: int):
    """Per-task Misra-Gries summary with ``k`` counters over a 'word' column.

    Each Arrow batch is counted exactly, merged into the counters, and the
    counters are cut back to ``k`` by subtracting the (k+1)-th largest
    count.  Any word with more than n/(k+1) occurrences in the task keeps a
    counter; counts are under by at most n/(k+1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = pd.Series(dtype="int64")
        for b in batches:
            words = b.column(0).to_pandas()
            if len(words) == 0:
                continue
            counts = words.value_counts(dropna=False)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame({"word": counters.index.astype(object), "count": counters.values.astype("int64")}),
            preserve_index=False,
        )

    return run


def top_words(tokens: DataFrame, n: int = 20, counters: int = 4000, candidates: int = 400) -> DataFrame:
    """The ``n`` most frequent values of column ``word`` with their counts.

    Pass one builds mergeable Misra-Gries summaries per task (bounded by
    ``counters``) and merges them; every word above T/(counters+1) survives.
    Pass two counts the best ``candidates`` exactly with a broadcast
    semi-join, so returned counts are exact and the candidate set is bounded.
    Both bounds rise with ``n``.
    """
    counters, candidates = max(counters, 10 * n), max(candidates, 2 * n)
    summary = tokens.select("word").mapInArrow(_misra_gries(counters), "word string, count long")
    merged = summary.groupBy("word").agg(F.sum("count").alias("est"))
    best = merged.orderBy(F.col("est").desc(), F.col("word")).limit(candidates).select("word")
    exact = tokens.join(F.broadcast(best), "word", "left_semi").groupBy("word").count()
    w = Window.orderBy(F.col("count").desc(), F.col("word"))
    top = exact.orderBy(F.col("count").desc(), F.col("word")).limit(n)
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


# Executors receive this module's code with the task, so they need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
