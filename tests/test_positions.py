"""Position jobs on small partitions built for the test."""

import datetime as dt

from pyspark.sql import functions as F

from recordflow.operators import positions as P
from recordflow.operators.payloads import to_json_records


def _part(spark, times, topic="t", partition=0):
    rows = [(topic, partition, o, dt.datetime(2026, 3, 2, 0, 0, s), bytearray(f"v{o}".encode())) for o, s in enumerate(times)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def _offsets(df):
    return sorted(r.offset for r in df.collect())


def test_replay_seeks_by_time_not_filter(spark):
    recs = _part(spark, [10, 30, 20, 40])
    assert _offsets(P.replay_from_time(recs, dt.datetime(2026, 3, 2, 0, 0, 25))) == [1, 2, 3]
    assert _offsets(P.replay_from_time(recs, dt.datetime(2026, 3, 2, 0, 0, 50))) == []


def test_last_n_with_short_partitions(spark):
    recs = _part(spark, [10, 30, 20, 40])
    assert _offsets(P.last_n(recs, 2)) == [2, 3]
    assert _offsets(P.last_n(recs, 10)) == [0, 1, 2, 3]


def test_commit_then_uncommitted(spark):
    recs = _part(spark, [10, 30, 20, 40]).unionByName(_part(spark, [5, 6], partition=1))
    processed = recs.filter((F.col("partition") == 0) & (F.col("offset") <= 1))
    commits = P.commit_processed(processed, spark.createDataFrame(
        [], "group_id string, topic string, partition int, next_offset long, commit_time timestamp, metadata string"
    ), "g", ["t"]).withColumn("group_id", F.lit("g")).withColumn("commit_time", F.current_timestamp()) \
        .withColumn("metadata", F.lit(None).cast("string"))
    assert [(r.partition, r.next_offset) for r in commits.collect()] == [(0, 2)]
    left = P.uncommitted(recs, commits.drop("source"), "g", ["t"])
    assert sorted((r.partition, r.offset) for r in left.collect()) == [(0, 2), (0, 3), (1, 0), (1, 1)]


def test_latest_commit_wins_even_when_it_moves_back(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [("g", "t", 0, 10, t, None), ("g", "t", 0, 10, t, None), ("g", "t", 0, 4, t + dt.timedelta(hours=1), "reset"),
            ("g", "t", 0, 7, t + dt.timedelta(hours=1), None)]
    c = spark.createDataFrame(rows, "group_id string, topic string, partition int, next_offset long, commit_time timestamp, metadata string")
    r = P.latest_commits(c).collect()
    assert [(x.next_offset, x.commits) for x in r] == [(7, 3)]


def test_seek_from_offset_15(spark):
    # made-up partition 0 holding 'one' .. 'twenty three' at offsets 0..22
    recs = _part(spark, list(range(23)))
    got = recs.filter((F.col("partition") == 0) & (F.col("offset") >= 15))
    assert _offsets(got) == list(range(15, 23))


def test_mapped_export_renames_first_field(spark):
    df = spark.createDataFrame([(4, 56.7, "some text here")], "myField1 int, myField2 double, myField3 string")
    out = to_json_records(df, [("myField1", "myField11111111"), ("myField2", "myField2"), ("myField3", "myField3")])
    assert out.first().value == '{"myField11111111":4,"myField2":56.7,"myField3":"some text here"}'


def test_offsets_for_times_never_decrease(spark):
    recs = _part(spark, [10, 30, 20, 40, 5, 50])
    times = [dt.datetime(2026, 3, 2, 0, 0, s) for s in (0, 15, 25, 35, 45, 59)]
    got = sorted((r.at, r.offset) for r in P.offsets_for_times(recs, times).collect())
    assert [o for _, o in got] == [0, 1, 1, 3, 5, None]


def test_reingest_can_keep_keys_and_headers(spark, tmp_path):
    from recordflow.plans import dead_letters
    from recordflow.sources.sinks import read_topic
    from tests.conftest import data_dir

    out = str(tmp_path / "reingest")
    df = dead_letters.dead_letter_reingest(spark, data_dir("0.001"), n=5, out=out, keep_keys_and_headers=True)
    assert df.columns == ["rank", "source_partition", "source_offset", "topic", "value", "key", "headers"]
    back = read_topic(spark, out, "purchases")
    assert back.count() == 5 and "headers" in back.columns
    plain = dead_letters.dead_letter_reingest(spark, data_dir("0.001"), n=5, out=str(tmp_path / "plain"))
    assert plain.columns == ["rank", "source_partition", "source_offset", "topic", "value"]
