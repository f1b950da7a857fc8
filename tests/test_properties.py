"""Property tests: strict JSON parsing, Avro and big-endian encodings, offsets for times."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.functions import json as J

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=8),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=5), inner, max_size=4)),
    max_leaves=12,
)
junk = st.sampled_from(["", "", " ", "\n", " x", "}", "]", ",0", ",{}", "{}", "0", "'", "  \t"])


def python_accepts(text: str) -> bool:
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, junk, st.booleans()), min_size=1, max_size=40))
def test_strict_json_agrees_with_python(spark, docs):
    texts = []
    for v, tail, spaced in docs:
        t = json.dumps(v, ensure_ascii=False, separators=(", ", ": ") if spaced else (",", ":"))
        texts.append(t + tail)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.ok for r in df.select("i", J.strict_json("s").isNotNull().alias("ok")).collect()}
    assert [got[i] for i in range(len(texts))] == [python_accepts(t) for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.one_of(st.none(), st.text(max_size=12))), min_size=1, max_size=40))
def test_avro_expression_encoding_round_trips(spark, rows):
    from pyspark.sql import functions as F

    from recordflow.functions import avro

    schema = '{"type":"record","name":"R","fields":[{"name":"n","type":"long"},{"name":"s","type":["null","string"]}]}'
    df = spark.createDataFrame([(i, n, s) for i, (n, s) in enumerate(rows)], "i int, n long, s string")
    enc = df.select("i", F.concat(avro.encode_long("n"), avro.encode_optional("s", avro.encode_string)).alias("b"))
    got = {r.i: avro.decode_record(bytes(r.b), schema, schema) for r in enc.collect()}
    assert [got[i] for i in range(len(rows))] == [{"n": n, "s": s} for n, s in rows]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=40))
def test_big_endian_round_trips(spark, numbers):
    from pyspark.sql import functions as F

    from recordflow.functions.framing import be_bytes, be_signed

    df = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "i int, n long")
    out = df.select("i", "n", be_signed(be_bytes("n", 8), 8).alias("l"), be_signed(be_bytes("n", 4), 4).alias("w"),
                    F.hex(be_bytes("n", 8)).alias("h")).collect()
    for r in sorted(out):
        assert r.l == r.n
        assert r.h == (r.n % 2**64).to_bytes(8, "big").hex().upper()
        low = r.n % 2**32
        assert r.w == (low - 2**32 if low >= 2**31 else low)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 100)), min_size=1, max_size=30),
       st.lists(st.integers(0, 110), min_size=1, max_size=5))
def test_offsets_for_times_matches_brute_force(spark, recs, asks):
    import datetime as dt

    from recordflow.operators.positions import offsets_for_times

    base = dt.datetime(2026, 3, 2)
    rows, seen = [], {}
    for p, s in recs:
        o = seen.get(p, 0)
        seen[p] = o + 1
        rows.append(("t", p, o, base + dt.timedelta(seconds=s)))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    times = [base + dt.timedelta(seconds=a) for a in asks]
    got = {(r.partition, r.at): r.offset for r in offsets_for_times(df, times).collect()}
    want = {}
    for p in seen:
        for t in set(times):
            hits = [o for (_, pp, o, ts) in rows if pp == p and ts >= t]
            want[(p, t)] = min(hits) if hits else None
    assert got == want


field_values = st.one_of(
    st.none(), st.booleans(), st.integers(-3, 3), st.sampled_from([0.0, 0.5, -0.0]),
    st.sampled_from(["", "ab", "abc", "2020-10-20", "2020-02-30", "2020-1", "2021-02-29", "2024-02-29", "x" * 5]),
    st.lists(st.integers(), max_size=2),
)
signup_docs = st.dictionaries(st.sampled_from(["city", "birth", "iri", "idnemail", "conditional", "extra"]), field_values)


purchase_values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**33), 2**33), st.sampled_from([4.0, 4.5, 1e2]),
    st.sampled_from(["", "Ana", " Ana ", "4", "Σοφία"]), st.lists(st.integers(), max_size=1),
)
purchase_docs = st.dictionaries(st.sampled_from(["firstName", "price", "coupon"]), purchase_values, min_size=0, max_size=3)


def _py_purchase(text):
    d = json.loads(text)
    if not isinstance(d, dict) or sorted(d) != ["firstName", "price"]:
        return None
    f, p = d["firstName"], d["price"]
    if not isinstance(f, str) or isinstance(p, bool) or not isinstance(p, int) or not -(2**31) <= p < 2**31:
        return None
    return (f, p)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(purchase_docs, min_size=1, max_size=40))
def test_purchase_decoding_matches_brute_force(spark, docs):
    from recordflow.operators.payloads import decode_json
    from recordflow.plans.purchases import PURCHASE

    texts = [json.dumps(d, ensure_ascii=False) for d in docs]
    df = spark.createDataFrame([(0, i, bytearray(t.encode())) for i, t in enumerate(texts)], "partition int, offset long, value binary")
    out = {r.offset: (r.firstName, r.price) if r.valid else None for r in decode_json(df, PURCHASE).collect()}
    assert [out[i] for i in range(len(texts))] == [_py_purchase(t) for t in texts]
