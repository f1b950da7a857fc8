"""Token jobs, golden cases and the approximate jobs' error bounds."""

import collections

from pyspark.sql import functions as F

from recordflow.operators import records as R
from recordflow.operators import sketches
from recordflow.plans import archive, text_lines
from tests.conftest import data_dir


def _lines(spark, values):
    rows = [(None, bytearray(v.encode()) if v is not None else None, "text_lines", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")


def test_word_count_golden(spark):
    df = _lines(spark, ["orange pink red", "blue pink pink pink", "pink red red red pink blue", "red orange orange red blue"])
    got = dict(R.tokens(df).groupBy("value").count().collect())
    assert got == {"blue": 3, "orange": 3, "pink": 6, "red": 6}


def test_tokens_keep_empty_tokens_and_tag(spark):
    df = _lines(spark, [" a  b ", "", None, "This is my message"])
    toks = R.tag(R.tokens(df), "app1: ").orderBy("offset", "pos").collect()
    assert [(t.offset, t.value) for t in toks] == [
        (0, "app1: "), (0, "app1: a"), (0, "app1: "), (0, "app1: b"), (0, "app1: "), (1, "app1: "),
        (3, "app1: this"), (3, "app1: is"), (3, "app1: my"), (3, "app1: message"),
    ]


def test_keep_and_drop_split_tokens(spark):
    root = data_dir()
    keep = text_lines.keep_matching_words(spark, root).count()
    drop = text_lines.drop_matching_words(spark, root).count()
    assert keep + drop == text_lines.line_tokens(spark, root).count()


def test_split_values_joins_back(spark):
    root = data_dir()
    toks = text_lines.split_values(spark, root)
    joined = toks.groupBy("partition", "offset").agg(F.array_join(F.sort_array(F.collect_list(F.struct("pos", "token"))).getField("token"), " ").alias("j"))
    lines = text_lines.lines(spark, root).select("partition", "offset", F.col("value").cast("string").alias("v"))
    bad = joined.join(lines, ["partition", "offset"]).filter(F.col("j") != F.col("v")).count()
    assert bad == 0


def test_top_words_within_bounds(spark):
    root = data_dir()
    words = [r.value for r in text_lines.line_tokens(spark, root).select("value").collect()]
    exact = collections.Counter(words)
    total = len(words)
    got = text_lines.approx_top_words(spark, root).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    c20 = sorted(exact.values(), reverse=True)[19]
    for r in got:
        assert abs(r["count"] - exact[r.word]) <= 0.001 * total
        assert exact[r.word] >= c20 - 0.002 * total
    returned = {r.word for r in got}
    assert all(w in returned for w, c in exact.items() if c > c20 + 0.002 * total)


def test_misra_gries_with_few_counters_keeps_heavy_words(spark):
    # made-up skewed words: 'hot' is a third of the input
    data = [("hot",)] * 3000 + [(f"w{i % 500}",) for i in range(6000)]
    df = spark.createDataFrame(data, "word string").repartition(4)
    top = sketches.top_words(df, n=3, counters=20, candidates=10).collect()
    assert top[0].word == "hot" and top[0]["count"] == 3000


def test_distinct_keys_within_five_percent(spark):
    root = data_dir()
    got = {r.topic: r.distinct_keys for r in archive.approx_distinct_keys(spark, root).collect()}
    recs = archive.archive(spark, root)
    exact = {r.topic: r.n for r in recs.groupBy("topic").agg(F.count_distinct("key").alias("n")).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.05 * n
