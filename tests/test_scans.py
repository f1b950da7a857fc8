"""Blocked scans equal plain window scans, whatever the block size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.operators import scan


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for p in range(3):
        off = rnd.randint(100, 1000)
        for _ in range(400 if p == 0 else 40):  # partition 0 is hot
            off += rnd.choice([1, 1, 1, 2, 7])
            data.append(("t", p, off, rnd.randint(-50, 100), rnd.choice(["a", "b", None])))
    return spark.createDataFrame(data, "topic string, partition int, offset long, v long, k string")


@pytest.mark.parametrize("size", [1, 16, 1 << 20])
@pytest.mark.parametrize("how,inclusive", [("sum", True), ("max", False), ("max", True)])
def test_running_matches_window(spark, rows, size, how, inclusive):
    got = scan.running(rows, ["topic", "partition"], ["offset"], scan.offset_blocks("offset", size),
                       F.col("v"), how, "out", inclusive)
    agg = {"sum": F.sum, "max": F.max}[how]
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    want = rows.withColumn("out", agg("v").over(w))
    key = ["topic", "partition", "offset"]
    assert sorted(got.select(*key, "out").collect()) == sorted(want.select(*key, "out").collect())


@pytest.mark.parametrize("size", [1, 16, 1 << 20])
def test_previous_row_matches_lag(spark, rows, size):
    got = scan.previous_row(rows, ["topic", "partition"], "offset", scan.offset_blocks("offset", size), ["v", "k"])
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    want = rows.withColumn("pv", F.lag("v").over(w)).withColumn("po", F.lag("offset").over(w))
    g = sorted((r.offset, r.partition, r.prev and (r.prev.offset, r.prev.v)) for r in got.collect())
    e = sorted((r.offset, r.partition, r.po is not None and (r.po, r.pv) or None) for r in want.collect())
    assert g == e


@pytest.mark.parametrize("size", [1, 16, 1 << 20])
def test_global_rank_is_dense_in_order(spark, rows, size):
    ranked = scan.global_rank(rows, ["topic", "partition"], "offset", size).collect()
    ordered = sorted(ranked, key=lambda r: (r.topic, r.partition, r.offset))
    assert [r["_rank"] for r in ordered] == list(range(len(ordered)))
