"""Jobs over a compacted archive skip the copy-removal shuffle and agree
with the same jobs over the raw archive."""

import os

import pytest

from recordflow.plans import archive, positions, purchases, text_lines
from recordflow.sources.archive import read_archive
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def compacted(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("compacted"))
    archive.archive_by_topic(spark, os.path.join(data_dir("0.001"), "topic_log.parquet"), os.path.join(root, "topic_log.parquet"))
    return root


@pytest.mark.parametrize("job", [text_lines.word_count, purchases.running_total, archive.topic_inventory, archive.late_records])
def test_compacted_archive_gives_same_rows(spark, compacted, job):
    raw = sorted(job(spark, data_dir("0.001")).collect())
    df = job(spark, compacted)
    got = sorted(df.collect())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert got == raw
    if job is text_lines.word_count:
        assert "keys=[topic" not in plan
        assert "ReadSchema: struct<value:binary>" in plan
        assert "PartitionFilters: [isnotnull(topic" in plan


JOBS = [positions.offset_seek_scan, positions.first_n_records, positions.last_n_records, positions.timestamp_replay]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_on_positions_open_only_files_they_need(spark, tmp_path, job):
    root = str(tmp_path)
    path = os.path.join(root, "topic_log.parquet")
    archive.archive_by_topic(spark, os.path.join(data_dir("0.001"), "topic_log.parquet"), path, records_per_file=20)
    got = job(spark, root)
    assert sorted(got.collect()) == sorted(job(spark, data_dir("0.001")).collect())
    assert len(got.inputFiles()) < len(read_archive(spark, path).inputFiles())


def test_files_added_after_the_index_are_read(spark, tmp_path):
    path = str(tmp_path / "topic_log.parquet")
    log = read_archive(spark, os.path.join(data_dir("0.001"), "topic_log.parquet"))
    archive.archive_by_topic(spark, os.path.join(data_dir("0.001"), "topic_log.parquet"), path)
    last = positions.last_n_records(spark, str(tmp_path), 1).where("topic = 'books' and partition = 0").first()
    row = log.where("topic = 'books' and partition = 0").limit(1).selectExpr("* except (offset)", f"{last['offset'] + 5}L as offset")
    row.write.mode("append").partitionBy("topic").parquet(path)
    again = positions.last_n_records(spark, str(tmp_path), 1).where("topic = 'books' and partition = 0").first()
    assert again["offset"] == last["offset"] + 5
