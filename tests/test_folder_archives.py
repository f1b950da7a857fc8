"""Jobs over archives kept as folders of part files, and over topics whose records are all valid or all invalid."""

import pytest
from pyspark.sql import functions as F

from recordflow.functions.json import strict_json
from recordflow.plans import people, purchases, registry
from recordflow.sources.archive import RECORD_SCHEMA
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folder"))
    spark.read.parquet(f"{data_dir('0.001')}/topic_log.parquet").repartition(3).write.parquet(f"{root}/topic_log.parquet")
    return root


@pytest.mark.parametrize("value, rows", [(b'{"firstName":"A","price":1}', 1), (b"{", 0), (b'{"firstName":"A","price":1},0] more', 0)])
def test_topics_of_one_kind(spark, tmp_path, value, rows):
    record = [(None, value, topic, 0, 1, None, 0, None) for topic in ("purchases", "people")]
    frame = spark.createDataFrame(record, RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())
    frame.write.parquet(f"{tmp_path}/topic_log.parquet")
    assert purchases.purchase_json_ingest(spark, str(tmp_path)).count() == rows
    assert people.person_json_ingest(spark, str(tmp_path)).count() == 0


def test_strict_json_rejects_whatever_follows(spark):
    tails = [",0]", ",0] x", ',"a"]', "]", ",0", " x", ",0,1]"]
    frame = spark.createDataFrame([('{"a":1}' + t,) for t in tails], "s string")
    assert frame.where(strict_json("s").isNotNull()).count() == 0
    assert spark.createDataFrame([(' {"a":1} ',)], "s string").where(strict_json("s").isNotNull()).count() == 1
