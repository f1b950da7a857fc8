"""Streaming jobs: restarts, replays, caps and state across runs."""

import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.sources.archive import RECORD_COLUMNS, RECORD_SCHEMA
from recordflow.sources.sinks import write_batch_atomically
from recordflow.streaming.ledger import Ledger


def _records(spark, rows):
    """Small record frames built for the test: (topic, partition, offset, value text, seconds)."""
    full = [
        (None, bytearray(v.encode()) if v is not None else None, t, p, o, None, 0, None, s)
        for t, p, o, v, s in rows
    ]
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField("s", T.LongType())])
    df = spark.createDataFrame(full, schema)
    return df.withColumn("timestamp", F.timestamp_seconds("s")).drop("s").select(*RECORD_COLUMNS)


def _drop_file(spark, df, folder, name):
    """Write one Parquet file into a watched folder, ordered by arrival time."""
    tmp = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)


def test_failed_batch_leaves_nothing_and_retry_replaces(spark, tmp_path):
    root = str(tmp_path / "sink")
    good = spark.range(10).withColumn("v", F.col("id") * 2)
    write_batch_atomically(good, root, 0)
    bad = spark.range(10).withColumn("v", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        write_batch_atomically(bad, root, 1)
    write_batch_atomically(good, root, 0)
    back = spark.read.parquet(root)
    assert back.count() == 10
    assert [r.microbatch for r in back.select("microbatch").distinct().collect()] == [0]


def _line(offset, partition, seconds, word="x"):
    return ("text_lines", partition, offset, word, seconds)


def test_a_failed_batch_shows_none_of_its_tables(spark, tmp_path):
    ledger, good = Ledger(spark, str(tmp_path / "out")), spark.range(10)
    bad = good.withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        ledger.commit(0, {"bills": good, "positions": bad})
    assert ledger.rows("bills", good.schema).count() == 0 and ledger.commits() == []
    ledger.commit(0, {"bills": good, "positions": good})
    ledger.commit(0, {"bills": good, "positions": good})
    assert ledger.rows("bills", good.schema).count() == ledger.rows("positions", good.schema).count() == 10


def test_state_stays_newest_over_snapshots(spark, tmp_path):
    ledger, want = Ledger(spark, str(tmp_path / "out")), {}
    for n in range(23):
        rows = [(k, n) for k in range(n, n + 3)]
        want.update(rows)
        changed = spark.createDataFrame(rows, "k long, v long")
        ledger.commit(2 * n, {}, {"s": (changed, ["k"], lambda: F.col("v") < 5)})
    assert len(ledger._batches("s-whole")) == 2
    newest = lambda settled: dict(map(tuple, ledger.newest("s", ["k"], changed.schema, settled).collect()))
    assert newest(True) == want
    assert newest(False) == {k: v for k, v in want.items() if v >= 5}
