"""Tables that micro-batches build up together, each batch visible as a whole or not at all.

A batch writes all its tables into a folder of its own and is committed by one
small file, created last.  Readers see committed batches only, so outputs,
state and positions that belong together appear in the same instant, and a
crash leaves nothing.  A batch that is run again after its commit changes
nothing; one that failed before it is written anew.

State is kept as changes: each batch adds the new values of the keys that it
touched.  Every ``SNAPSHOT_EVERY`` batches the newest value of every key is
written out as a whole, and readers start from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SNAPSHOT_EVERY = 10
COMMITS, WHOLE, SETTLED = "_commits", "-whole", "-settled"


class Ledger:
    """The tables below ``path``, in any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _files(self, pattern: str) -> list[str]:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
        return [f.getPath().toString() for f in found or []]

    def commits(self) -> list[int]:
        """Numbers of the committed batches, in order."""
        return sorted(int(f.rsplit("/", 1)[1]) for f in self._files(f"{COMMITS}/[0-9]*"))

    def _batches(self, name: str) -> list[int]:
        written = {int(f.rsplit("/", 2)[1].removeprefix("_batch=")) for f in self._files(f"_batch=*/{name}")}
        return [n for n in self.commits() if n in written]

    def _read(self, name: str, batches: Sequence[int], schema: StructType) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/_batch={n}/{name}" for n in batches))

    def rows(self, name: str, schema: StructType) -> DataFrame:
        """All rows of a table that committed batches have added."""
        return self._read(name, self._batches(name), schema).select(*schema.names)

    def newest(self, name: str, keys: Sequence[str], schema: StructType, settled: bool = False) -> DataFrame:
        """The newest value of every key of a state table, with the settled ones on request."""
        whole = self._batches(name + WHOLE)[-1:]
        later = [n for n in self._batches(name) if not whole or n > whole[0]]
        numbered = StructType([*schema.fields, StructField("_batch", LongType())])
        changes = self._read(name, later, numbered)
        if whole:
            changes = changes.unionByName(self._read(name + WHOLE, whole, numbered))
        if len(later) + len(whole) > 1:
            values = F.struct(*(c for c in schema.names if c not in keys))
            last = changes.groupBy(*keys).agg(F.max_by(values, "_batch").alias("_last"))
            changes = last.select(*keys, "_last.*")
        current = changes.select(*schema.names)
        return current.unionByName(self.rows(name + SETTLED, schema)) if settled else current

    def commit(self, number: int, tables: dict[str, DataFrame], states: dict[str, tuple[DataFrame, Sequence[str], Callable[[], Column] | None]] | None = None) -> None:
        """Write the rows that a batch adds and the keys that it changes, then make them visible together.

        A state is its changed rows, its key columns, and, where values can
        become final, what returns a condition for those: a snapshot leaves
        them out and puts them into a table of settled ones.
        """
        if number in self.commits():
            return
        folder = f"{self.path}/_batch={number}"
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        for name, (changed, keys, final) in (states or {}).items():
            changed.write.mode("overwrite").parquet(f"{folder}/{name}")
            whole = self._batches(name + WHOLE)[-1:]
            since = [n for n in self._batches(name) if not whole or n > whole[0]]
            if len(since) + 1 >= SNAPSHOT_EVERY:
                self._snapshot(folder, name, changed.schema, keys, final)
        self._mark(number)

    def _snapshot(self, folder: str, name: str, schema: StructType, keys: Sequence[str], final: Callable[[], Column] | None) -> None:
        changed = self.spark.read.schema(schema).parquet(f"{folder}/{name}")
        whole = changed.unionByName(self.newest(name, keys, schema).join(changed, list(keys), "left_anti"))
        if final is not None:
            done = final()
            whole.where(done).write.mode("overwrite").parquet(f"{folder}/{name}{SETTLED}")
            whole = whole.where(~done)
        whole.write.mode("overwrite").parquet(f"{folder}/{name}{WHOLE}")

    def _mark(self, number: int) -> None:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{COMMITS}/{number}")
        place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(place, False).close()
