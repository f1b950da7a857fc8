"""Snapshots, merges, bills, repairs, sales and Avro publishing on small made-up topics."""

import datetime as dt
import json
import struct
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from recordflow.functions import avro
from recordflow.operators import positions as P
from recordflow.functions.partitioning import murmur2
from recordflow.plans import billing, histories, invoice_rules, invoices, loads, sales, snapshots
from recordflow.sources.archive import RECORD_SCHEMA
from recordflow.sources.tables import BOOK_SCHEMA, COMMIT_SCHEMA
from recordflow.streaming.ledger import Ledger
from tests.conftest import data_dir, odd_dir

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(second):
    return DAY + dt.timedelta(seconds=second)


def record(topic, offset, value, key=None, second=None, partition=0):
    value, key = (x.encode() if isinstance(x, str) else x for x in (value, key))
    return (key, value, topic, partition, offset, at(offset if second is None else second), 0, None)


@pytest.fixture
def folder(spark, tmp_path):
    """Write records, commits and books as a folder of tables; each record is stored twice."""

    def write(records, commits=(), books=()):
        root = str(tmp_path / "tables")
        log = spark.createDataFrame(records, RECORD_SCHEMA)
        log.union(log).write.mode("overwrite").parquet(f"{root}/topic_log.parquet")
        spark.createDataFrame(list(commits), COMMIT_SCHEMA).write.mode("overwrite").parquet(f"{root}/consumer_commits.parquet")
        spark.createDataFrame(list(books), BOOK_SCHEMA).write.mode("overwrite").parquet(f"{root}/book_catalog.parquet")
        return root

    return write


def test_snapshot_keeps_the_last_value_of_each_key(spark, folder):
    rows = [("a", "x"), ("b", "y"), ("a", None), ("b", "z"), (None, "w"), ("", "")]
    root = folder([record("t", k, value, key) for k, (key, value) in enumerate(rows, 1)])
    got = {(bytes(r.key), bytes(r.value), r.offset) for r in snapshots.keyed_topic_snapshot(spark, root).collect()}
    assert got == {(b"b", b"z", 4), (b"", b"", 6)}


def test_newest_book_record_wins(spark, folder, tmp_path):
    def book(number, name):
        return json.dumps({"bookId": number, "bookName": name, "bookAuthor": "w"})

    values = [book(1, "new"), book(1, "newest"), book(2, "old"), book(3, "added"), "{'bookId': 4}"]
    books = [(1, "a", None, at(0)), (2, "b", None, at(99)), (5, None, None, at(0))]
    root = folder([record("books", k, v, second=k + 1) for k, v in enumerate(values)], books=books)
    merged = snapshots.book_catalog_merge(spark, root, out=str(tmp_path / "out"))
    assert {tuple(r)[:2] + (r.change,) for r in merged.collect()} == {
        (1, "newest", "updated"), (2, "b", "kept"), (3, "added", "added"), (5, None, "kept")
    }


def test_bills_do_not_change_after_the_commit(spark, folder, tmp_path):
    values = ['{"firstName":"Ana","price":%d}' % n for n in (1, 2, 4)] + ["{}", '{"firstName":"Bo","price":8}']
    records = [record("purchases", k, v) for k, v in enumerate(values)]
    commits = [("billing-app", "purchases", 0, 2, at(0), None)]
    first = billing.billing_catch_up(spark, folder(records, commits), out=str(tmp_path / "one"))
    assert {tuple(r) for r in first.collect()} == {("Ana", 3, 1, 7), ("Bo", 0, 1, 8)}
    moved = Ledger(spark, str(tmp_path / "one")).newest("positions", ["partition"], loads.POSITIONS).collect()
    assert [(r.partition, r.next_offset) for r in moved] == [(0, 5)]
    same = billing.billing_catch_up(spark, folder(records, commits), out=str(tmp_path / "one"))
    assert {tuple(r) for r in same.collect()} == {("Ana", 7, 0, 7), ("Bo", 8, 0, 8)}
    records += [record("purchases", 7, '{"firstName":"Bo","price":1}')]
    more = billing.billing_catch_up(spark, folder(records, commits), out=str(tmp_path / "one"))
    assert {tuple(r) for r in more.collect()} == {("Ana", 7, 0, 7), ("Bo", 8, 1, 9)}
    records.pop()
    commits += [("billing-app", "purchases", r.partition, r.next_offset, at(9), None) for r in moved]
    again = billing.billing_catch_up(spark, folder(records, commits), out=str(tmp_path / "two"))
    assert {tuple(r) for r in again.collect()} == {("Ana", 7, 0, 7), ("Bo", 8, 0, 8)}


def test_quoted_prices_are_repaired(spark, folder, tmp_path):
    good = ['{"firstName":"Ana","price":"4"}', '{"firstName":" Ana","price":-4}']
    bad = ["{'firstName':'Ana','price':'4'}", '{"firstName":"Ana","pri', None, '{"firstName":null,"price":1}', '{"firstName":"Ana"}']
    bad += ['{"firstName":"Ana","price":%s}' % p for p in ('"4.0"', '""', '"4\\n"', "4.5", '"99999999999"', "null")]
    root = folder([record("dead_letters", k, v) for k, v in enumerate(good + bad)])
    got = {r.offset: tuple(r)[2:] for r in billing.dead_letter_repair(spark, root, out=str(tmp_path / "out")).collect()}
    assert got == {0: (True, "Ana", 4), 1: (True, " Ana", -4)} | {k: (False, None, None) for k in range(2, len(good + bad))}


def test_lag_at_the_time_of_each_commit(spark):
    records = spark.createDataFrame([record("t", k, "x", second=s) for k, s in enumerate((10, 30, 20, 40))], RECORD_SCHEMA)
    commits = [("g", "t", 0, 2, at(s), None) for s in (5, 25, 30, 50)] + [("g", "t", 0, 1, at(25), None), ("g", "none", 0, 1, at(25), None)]
    for seconds in (7, 3600):
        got = P.lag_history(records, spark.createDataFrame(commits, COMMIT_SCHEMA), seconds).orderBy("topic", "commit_time").collect()
        assert [(r.committed, r.end_offset, r.lag) for r in got] == [(1, None, None), (2, 0, -2), (2, 1, -1), (2, 3, 1), (2, 4, 2)]


ITEM = {"ItemCode": "A1", "ItemDescription": "pen", "ItemPrice": 3.5, "ItemQty": 2, "TotalValue": 7.0}


def test_sales_and_items(spark, folder, tmp_path):
    noon = int(at(43_200).timestamp() * 1000)
    sale = {"StoreID": "S", "createdTime": noon, "totalAmount": 7, "invoiceLineItems": [ITEM, None, ITEM | {"ItemQty": None}]}
    values = [json.dumps(sale)] * 2 + [json.dumps({"StoreID": "S", "createdTime": noon}), "{}", '{"StoreID": 1}', None]
    root = folder([record("pos_invoices", k, v) for k, v in enumerate(values)])
    got = {tuple(r) for r in sales.store_daily_sales(spark, root, out=str(tmp_path / "sales")).collect()}
    assert got == {("S", DAY.date(), 2, 2, 7.0), (None, None, 1, 0, 0.0)}
    items = sales.invoice_items_avro_publish(spark, root, out=str(tmp_path / "items")).collect()
    assert {(r.offset, r.pos) for r in items} == {(0, 0), (1, 0)}
    assert bytes(items[0].value).hex() == "0000000065" "04413106" "70656e" "0000000000000c40" "04" "0000000000001c40"


def test_text_lines_as_bare_avro_strings(spark, folder, tmp_path):
    lines = ["red", "", None, " Ä\t\n", "x" * 5000, b"\xff\xfe"]
    root = folder([record("text_lines", k, v) for k, v in enumerate(lines)])
    got = {r.offset: r for r in sales.avro_text_publish(spark, root, out=str(tmp_path / "out")).collect()}
    assert {k: r.text for k, r in got.items()} == dict(enumerate(lines[:5]))
    assert bytes(got[0].value).hex() == "000000006606726564" and bytes(got[1].value).hex() == "000000006600" and got[2].value is None


def test_numbers_survive_beside_bad_records(spark):
    """Large longs, NaN and infinities are exact, also when other records of the batch do not decode."""
    numbers = [(9_007_199_254_740_993, float("nan")), (-(2**63), -0.0), (2**63 - 1, float("inf")), (0, 1.5)]
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(numbers)], "k int, a long, b double").coalesce(1)
    schema = json.dumps({"type": "record", "name": "r", "fields": [{"name": "a", "type": "long"}, {"name": "b", "type": ["null", "double"]}]})
    encoded = rows.select("k", F.concat(avro.encode_long("a"), avro.encode_optional("b", avro.encode_double)).alias("bytes"))
    broken = spark.createDataFrame([(9, bytearray(b"\x02"))], "k int, bytes binary")
    decode = avro.decoder(spark.createDataFrame([], "a long, b double").schema)
    read = encoded.union(broken).coalesce(1).select("k", decode("bytes", F.lit(schema), F.lit(schema)).alias("d")).collect()
    for k, d in read:
        if k == 9:
            assert d.a is None and d.b is None and d.error
        else:
            assert (d.a, struct.pack("<d", d.b), d.error) == (numbers[k][0], struct.pack("<d", numbers[k][1]), None)


def test_violations_are_located(spark, folder, tmp_path):
    bad = {"StoreID": 1, "createdTime": 4.0, "numberOfItem": 4.5, "customerCardNo": None, "free": [], "totalAmount": None}
    bad |= {"DeliveryAddress": {"city": "x", "a/b~": 1}, "invoiceLineItems": [ITEM, None, ITEM | {"ItemQty": "2"}]}
    values = [json.dumps(bad), json.dumps({"invoiceLineItems": [ITEM], "DeliveryAddress": None}), "{} x", "[]", None]
    root = folder([record("pos_invoices", k, v) for k, v in enumerate(values)])
    got = {tuple(r)[1:] for r in invoice_rules.invoice_schema_violations(spark, root, out=str(tmp_path / "out")).collect()}
    assert got == {
        (0, "/StoreID", "string"), (0, "/numberOfItem", "integer"), (0, "/totalAmount", "number"), (0, "/DeliveryAddress/a~1b~0", "string"),
        (0, "/invoiceLineItems/1", "object"), (0, "/invoiceLineItems/2/ItemQty", "integer"), (2, "", "json"), (3, "", "object"),
    }


def test_invoices_load_with_their_positions_or_not_at_all(spark, folder, tmp_path, monkeypatch):
    """Made-up invoices: two readable, one broken, one without a value."""
    values = ['{"invoiceNumber":"1","invoiceLineItems":[{"ItemCode":"A"},null,{"ItemCode":"B"}]}', "{}", '{"invoiceNumber":1}', None]
    records = [record("pos_invoices", k, v) for k, v in enumerate(values)]
    root, out = folder(records, [("invoice-loader", "pos_invoices", 0, 0, at(0), None)]), str(tmp_path / "out")
    with monkeypatch.context() as m:
        m.setattr(Ledger, "_mark", lambda self, number: (_ for _ in ()).throw(OSError("stopped before the commit")))
        with pytest.raises(OSError):
            loads.invoice_atomic_load(spark, root, out=out)
    ledger = Ledger(spark, out)
    assert ledger.commits() == [] and ledger.newest("positions", ["partition"], loads.POSITIONS).count() == 0
    got = loads.invoice_atomic_load(spark, root, out=out).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(0, "invoices", 2, 4), (1, "invoices", 0, 4), (2, "quarantine", 0, 4), (3, "quarantine", 0, 4)]
    assert loads.invoice_atomic_load(spark, root, out=out).count() == 0
    root = folder(records + [record("pos_invoices", 9, "{}")])
    assert [tuple(r) for r in loads.invoice_atomic_load(spark, root, out=out).collect()] == [(0, 9, "invoices", 0, 10)]


def test_keys_go_where_producers_put_them(spark, folder, tmp_path):
    """Hashes that public producers give for these keys."""
    known = {"": 275646681, "21": -973932308, "foobar": -790332482, "a-little-bit-long-string": -985981536, "a-little-bit-longer-string": -1486304829}
    rows = spark.createDataFrame([(k.encode(), v) for k, v in known.items()], "key binary, hash long").select("hash", murmur2("key").alias("got"))
    assert all(r.got == r.hash % 2**32 for r in rows.collect())
    records = [record("purchases", 3 * k, f"v{k}", f"k{k % 7}" if k % 5 else None, partition=k % 3) for k in range(60)]
    got = loads.topic_repartition(spark, folder(records), partitions=4, out=str(tmp_path / "out")).collect()
    assert len(got) == 60 and len({(bytes(r.key), r.partition) for r in got if r.key is not None}) == 7
    for p in range(4):
        own = sorted((r for r in got if r.partition == p), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(range(len(own)))
        for source in range(3):
            order = [r.source_offset for r in own if r.source_partition == source]
            assert order == sorted(order)


def invoice(*codes, **more):
    return json.dumps({"invoiceLineItems": [None if c is None else {"ItemCode": c} for c in codes]} | more)


def test_items_bought_together(spark, folder):
    same = invoice("p", "q")
    values = [same, same, invoice("r", "q", None, "p", "p"), invoice("r"), '{"invoiceNumber": 7}', None, '{"a', invoice("p", "q", StoreID=4)]
    root = folder([record("pos_invoices", k, v) for k, v in enumerate(values)])
    got = {tuple(r) for r in sales.items_bought_together(spark, root).collect()}
    assert got == {("p", "q", 2, 1.5), ("p", "r", 1, 0.75), ("q", "r", 1, 0.75)}
    assert sales.items_bought_together(spark, folder([record("t", 1, "x")])).collect() == []


def test_pairs_are_shuffled_only_for_many_items(spark, folder, monkeypatch):
    root = folder([record("pos_invoices", k, v) for k, v in enumerate([invoice("p", "q"), invoice("p", "q", "r"), invoice("r")])])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, shuffled in ((3, False), (2, True)):
            monkeypatch.setattr(sales, "BROADCAST_ITEMS", most)
            got = sales.items_bought_together(spark, root)
            assert ("hashpartitioning(item" in got._jdf.queryExecution().executedPlan().toString()) == shuffled
            assert {tuple(r) for r in got.collect()} == {("p", "q", 2, 1.5), ("p", "r", 1, 0.75), ("q", "r", 1, 0.75)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("root_of", [data_dir, odd_dir], ids=["sf0.01", "odd"])
def test_items_bought_together_match_counts_in_python(spark, root_of):
    kept = spark.read.parquet(f"{root_of()}/topic_log.parquet").where("topic = 'pos_invoices'")
    readable = invoices.decode_invoices(kept).where("valid").select("raw_value").distinct().collect()
    baskets = [{i["ItemCode"] for i in json.loads(r[0]).get("invoiceLineItems") or [] if i and i.get("ItemCode") is not None} for r in readable]
    held = Counter(code for basket in baskets for code in basket)
    pairs = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    want = {pair: (n, pytest.approx(n * len(baskets) / (held[pair[0]] * held[pair[1]]))) for pair, n in pairs.items()}
    assert {(r.item_a, r.item_b): (r.invoices, r.lift) for r in sales.items_bought_together(spark, root_of()).collect()} == want


def test_sessions_join_across_blocks(spark, folder):
    seconds = [0, 1800, 3661, 3500 + 3661, 3661 + 3500 + 1800]
    values = ['{"firstName":"Ana","price":%d}' % 10**k for k in range(5)]
    root = folder([record("purchases", k, v, second=s) for k, (s, v) in enumerate(zip(seconds, values))])
    for block in (7, 600, 10**6):
        rows = histories.purchase_sessions(spark, root, block_seconds=block).orderBy("session_start").collect()
        assert [(r.purchases, r.total) for r in rows] == [(2, 11), (1, 100), (2, 11000)]
        assert rows[0].session_end - rows[0].session_start == dt.timedelta(minutes=30)


def test_sessions_of_short_pauses_and_purchases_without_a_time(spark, folder):
    times = [0, 0.2, 0.5, 0.9, None]
    rows = [record("purchases", k, '{"firstName":"Ana","price":%d}' % 10**k, second=s or 0) for k, s in enumerate(times)]
    rows[-1] = (*rows[-1][:5], None, *rows[-1][6:])
    root = folder([*rows, record("purchases", 9, '{"firstName":"Ana","price":7}', second=0)])
    for pause, want in ((0, [8, 10, 100, 1000]), (200, [18, 100, 1000]), (300, [118, 1000]), (400, [1118])):
        got = histories.purchase_sessions(spark, root, pause=dt.timedelta(milliseconds=pause)).orderBy("session_start").collect()
        assert [r.total for r in got] == want


def test_a_name_that_returns_is_a_new_version(spark, folder):
    values = [json.dumps({"bookId": 1, "bookName": name, "bookAuthor": "w"}) for name in "AABA"]
    root = folder([record("books", k, v, second=k * 5000) for k, v in enumerate(values)])
    rows = histories.book_history(spark, root).orderBy("valid_from").collect()
    assert [r.book_name for r in rows] == ["A", "B", "A"]
    assert [r.valid_to for r in rows] == [rows[1].valid_from, rows[2].valid_from, None]


def test_records_between_a_reset_and_the_next_commit_count_twice(spark):
    records = spark.createDataFrame([("t", 0, k) for k in range(10)], "topic string, partition int, offset long")
    commits = [("g", "t", 0, n, at(k), None) for k, n in enumerate((6, 2, 8))] + [("h", "t", 0, n, at(k), None) for k, n in enumerate((3, 3, 9))]
    for block in (1, 3, 4096):
        got = P.reprocessed(records, spark.createDataFrame(commits, COMMIT_SCHEMA), block).collect()
        assert sorted((r.group_id, r.offset, r.times) for r in got) == [("g", k, 2) for k in range(2, 6)]


def test_rules_that_archived_invoices_break(spark, folder):
    item = {"ItemCode": "a", "ItemQty": 1}
    good = {"invoiceNumber": None, "totalAmount": 1, "invoiceLineItems": [item]}
    docs = [good, good | {"invoiceLineItems": [{"ItemCode": "a"}, {"ItemCode": ""}, None]}, good | {"totalAmount": "1"},
            good | {"DeliveryType": "HOME-DELIVERY"}, good | {"DeliveryType": "HOME-DELIVERY", "DeliveryAddress": None},
            good | {"DeliveryType": "HOME-DELIVERY", "DeliveryAddress": {"city": None}}, {"DeliveryAddress": {}, "totalAmount": 1.5}, []]
    values = [json.dumps(d) for d in docs] + [None, "{'a': 1}"]
    got = {tuple(r) for r in invoice_rules.schema_change_impact(spark, folder([record("pos_invoices", k, v) for k, v in enumerate(values)])).collect()}
    assert got == {
        ("/invoiceLineItems/*/ItemQty", "required", 2, 1), ("/invoiceLineItems/*/ItemCode", "minLength", 1, 1),
        ("/invoiceLineItems/*", "type", 1, 1), ("/totalAmount", "type", 1, 1), ("/DeliveryAddress", "required", 1, 1),
        ("/DeliveryAddress", "type", 1, 1), ("/invoiceNumber", "required", 1, 1), ("/invoiceLineItems", "required", 1, 1),
        ("", "type", 1, 1), ("", "json", 1, 1),
    }
