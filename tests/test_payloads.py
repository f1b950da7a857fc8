"""JSON, Avro and framing jobs: golden cases, round trips and brute force."""

import json

import pytest
from pyspark.sql import functions as F

from recordflow.functions import avro
from recordflow.functions import json as J
from recordflow.functions.framing import be_bytes, be_signed, frame_id
from recordflow.operators.payloads import decode_json
from recordflow.plans import books, invoices, people, registry
from recordflow.plans.purchases import PURCHASE
from tests.conftest import data_dir, odd_dir


def test_strict_json_rejects_loose_documents(spark):
    docs = {
        '{"firstName":"a","price":4}': True,
        '  {"firstName" : "a", "price":4 }\n': True,
        "{'firstName':'a','price':4}": False,
        '{"firstName":"a","price":4} x': False,
        '{"firstName":"a","price":4}]': False,
        '{"firstName":"a","price":4},0': False,
        '{"firstName":"a","firstName":"b","price":4}': False,
        '{"firstName":"a","price":4,}': False,
        "": False,
        "null": True,
    }
    df = spark.createDataFrame([(k,) for k in docs], "s string")
    got = {r.s: r.ok for r in df.select("s", J.strict_json("s").isNotNull().alias("ok")).collect()}
    assert got == docs


def test_purchase_rules(spark):
    # made-up purchase values covering each rule
    values = {
        '{"firstName":"Ana","price":4}': None,
        '{"price":4,"firstName":"Ana"}': None,
        '{"firstName":"Ana","price":"4"}': "type:price",
        '{"firstName":"Ana","price":null}': "null:price",
        '{"firstName":"Ana"}': "fields",
        '{"firstName":"Ana","price":4,"coupon":"X"}': "fields",
        '{"firstName":null,"price":4}': "null:firstName",
        '{"firstName":"Ana","price":2147483648}': "type:price",
        '{"firstName":"Ana","price":4.5}': "type:price",
        "{'firstName':'Ana','price':4}": "json",
        '{"firstName":"Ana","price":': "json",
        '[1,2]': "json",
    }
    rows = [(0, i, bytearray(v.encode())) for i, v in enumerate(values)] + [(0, 99, None)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    out = {r.offset: r.reason for r in decode_json(df, PURCHASE).collect()}
    assert 99 not in out
    assert [out[i] for i in range(len(values))] == list(values.values())


def test_book_json_golden_and_round_trip(spark):
    df = spark.createDataFrame(
        [(23, "asdf", "asdfasdf"), (1, 'q"uo\\te\n', None), (2, " Élan ", "ü")],
        "bookId long, bookName string, bookAuthor string",
    )
    out = books.to_json_records(df, books.BOOK_JSON).select("bookId", "value").collect()
    got = {r.bookId: r.value for r in out}
    assert got[23] == '{"bookId":23,"bookName":"asdf","bookAuthor":"asdfasdf"}'
    assert json.loads(got[1]) == {"bookId": 1, "bookName": 'q"uo\\te\n', "bookAuthor": None}
    assert got[2] == '{"bookId":2,"bookName":" Élan ","bookAuthor":"ü"}'


def test_person_export_round_trips(spark):
    root = odd_dir()
    out = people.person_json_export(spark, root).collect()
    roster = {r.person_id: r for r in people.roster(spark, root).collect()}
    assert len(out) == len(roster)
    for r in out:
        assert list(json.loads(r.value)) == ["firstName", "lastName", "age"]
        p = roster[r.person_id]
        obj = {"firstName": p.first_name, "lastName": p.last_name, "age": p.age}
        assert json.loads(r.value) == obj
        if not any(ch < " " for v in (p.first_name, p.last_name) if v for ch in v):
            assert r.value == json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def test_mapped_export_keys_in_mapping_order(spark):
    out = people.person_json_export_mapped(spark, odd_dir(), (("age", "years"), ("last_name", "surname"))).collect()
    assert out and all(list(json.loads(r.value)) == ["years", "surname"] for r in out)


def test_validated_export_reasons(spark):
    out = people.validated_person_export(spark, odd_dir()).collect()
    roster = {r.person_id: r for r in people.roster(spark, odd_dir()).collect()}
    for r in out:
        p = roster[r.person_id]
        missing = [n for n, v in (("firstName", p.first_name), ("lastName", p.last_name), ("age", p.age)) if v is None]
        assert r.reason == (",".join(missing) or None)
        assert r.valid == (r.reason is None)


def test_avro_person_golden(spark):
    df = spark.createDataFrame([(5, "Ana", None, 30)], "person_id long, first_name string, last_name string, age int")
    v = people.avro_person_values(df, 100).first().value
    assert bytes(v).hex().upper() == "00000000640A0206416E6100023C"


def test_avro_person_export_decodes_back(spark):
    root = odd_dir()
    out = people.avro_person_export(spark, root).collect()
    roster = {r.person_id: r for r in people.roster(spark, root).collect()}
    for r in out:
        b = bytes(r.value)
        assert b[0] == 0 and int.from_bytes(b[1:5], "big") == 100
        got = avro.decode_record(b[5:], people.PERSON_AVRO_SCHEMA, people.PERSON_AVRO_SCHEMA)
        p = roster[r.person_id]
        assert got == {"person_id": p.person_id, "first_name": p.first_name, "last_name": p.last_name, "age": p.age}


def test_avro_decoder_golden_and_defaults():
    reading = '{"type":"record","name":"R","fields":[{"name":"myField1","type":"int"},{"name":"myField2","type":"double"},{"name":"myField3","type":"string"}]}'
    payload = bytes.fromhex("420000000000000C401C736F6D6520746578742068657265")
    assert avro.decode_record(payload, reading, reading) == {"myField1": 33, "myField2": 3.5, "myField3": "some text here"}
    v1 = '{"type":"record","name":"E","fields":[{"name":"f1","type":"string"}]}'
    v2 = '{"type":"record","name":"E","fields":[{"name":"f1","type":"string"},{"name":"f2","type":"int","default":0}]}'
    assert avro.decode_record(bytes([2]) + b"x", v1, v2) == {"f1": "x", "f2": 0}
    for bad in (payload[:-3], payload + b"\x00"):
        try:
            avro.decode_record(bad, reading, reading)
            raise AssertionError("should not decode")
        except avro.AvroError:
            pass


def test_primitive_encodings(spark):
    df = spark.createDataFrame([(-2,), (33,), (None,)], "n long")
    r = df.select(F.hex(be_bytes("n", 8)).alias("l"), F.hex(be_bytes("n", 4)).alias("i"),
                  F.hex(avro.encode_long("n")).alias("z")).collect()
    assert (r[0].l, r[0].i, r[0].z) == ("FFFFFFFFFFFFFFFE", "FFFFFFFE", "03")
    assert r[1].z == "42" and r[2].l is None
    b = spark.createDataFrame([(bytearray.fromhex("FFFFFFFE"),), (bytearray.fromhex("FFFFFFFFFFFFFFFE"),)], "k binary")
    assert [x[0] for x in b.select(be_signed("k", 4)).collect()] == [-2, None]
    assert [x[0] for x in b.select(be_signed("k", 8)).collect()] == [None, -2]
    f = spark.createDataFrame([(bytearray.fromhex("000000000141"),), (bytearray.fromhex("0100000001"),), (bytearray(b"\x00\x01"),)], "value binary")
    assert [x[0] for x in f.select(frame_id("value")).collect()] == [1, None, None]


@pytest.mark.parametrize("root_of", [data_dir, odd_dir], ids=["sf0.01", "odd"])
def test_readings_and_evolution_against_python(spark, root_of):
    root = root_of()
    got = {(r.partition, r.offset): r for r in registry.avro_readings_consume(spark, root).collect()}
    reg = {r.schema_id: r for r in registry.registry(spark, root).collect()}
    recs = registry.topic_records(spark, f"{root}/topic_log.parquet", "readings_avro", ["value"]).collect()
    want = {}
    for r in recs:
        b = bytes(r.value) if r.value is not None else None
        if b is None or len(b) < 5 or b[0] != 0:
            continue
        sid = int.from_bytes(b[1:5], "big", signed=True)
        if sid not in reg or reg[sid].schema_type != "AVRO":
            continue
        try:
            d = avro.decode_record(b[5:], reg[sid].schema_text, reg[sid].schema_text)
        except avro.AvroError:
            continue
        want[(r.partition, r.offset)] = (sid, d["myField1"], d["myField2"], d["myField3"])
    assert {k: (v.schema_id, v.myField1, v.myField2, v.myField3) for k, v in got.items()} == want
    evo = registry.evolution_avro_read(spark, root).collect()
    assert evo and all(r.f2 is not None and r.version in (1, 2) for r in evo)
    assert all(r.f2 == 0 for r in evo if r.version == 1)


def _py_signup(doc_text):
    """Brute-force check of the signup rules."""
    import datetime as dt

    try:
        d = json.loads(doc_text)
    except ValueError:
        return ["json"]
    if not isinstance(d, dict):
        return ["json"]
    codes = []
    for f in ("birth", "iri", "idnemail", "conditional"):
        if f not in d:
            codes.append(f"required:{f}")
    for f in ("city", "birth", "iri", "idnemail"):
        if f in d and not isinstance(d[f], str):
            codes.append(f"type:{f}")
    if isinstance(d.get("birth"), str):
        s = d["birth"]
        ok = len(s) == 10 and s[4] == "-" and s[7] == "-"
        try:
            ok = ok and dt.date.fromisoformat(s).isoformat() == s
        except ValueError:
            ok = False
        if not ok:
            codes.append("format:birth")
    if "conditional" in d:
        c = d["conditional"]
        if isinstance(c, str):
            if len(c) < 3:
                codes.append("minLength:conditional")
        elif not (isinstance(c, (int, float)) and not isinstance(c, bool) and c == 0):
            codes.append("const:conditional")
    return sorted(codes)


def _py_framed(b):
    if len(b) < 5 or b[0] != 0 or int.from_bytes(b[1:5], "big") != 4:
        return ["frame"]
    try:
        d = json.loads(b[5:].decode())
    except ValueError:
        return ["json"]
    if not isinstance(d, dict):
        return ["json"]
    codes = []
    if "myField1" not in d:
        codes.append("required:myField1")
    else:
        v = d["myField1"]
        if isinstance(v, bool) or not isinstance(v, (int, float)) or (isinstance(v, float) and not v.is_integer()):
            codes.append("type:myField1")
    if "myField2" in d and not isinstance(d["myField2"], str):
        codes.append("type:myField2")
    codes += [f"additional:{k}" for k in d if k not in ("myField1", "myField2")]
    return sorted(codes)


def _py_invoice(text):
    """Brute-force invoice check: strict object, declared types where present."""
    try:
        d = json.loads(text)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None

    def kind_ok(v, kind):
        if v is None:
            return True
        if kind == "string":
            return isinstance(v, str)
        if kind in ("int", "epoch_ms"):
            return isinstance(v, int) and not isinstance(v, bool) and (kind != "int" or -(2**31) <= v < 2**31)
        if kind == "number":
            return isinstance(v, (int, float)) and not isinstance(v, bool)
        raise AssertionError(kind)

    for f in invoices.INVOICE:
        if f.name in d and not kind_ok(d[f.name], f.kind):
            return None
    a = d.get("DeliveryAddress")
    if a is not None:
        if not isinstance(a, dict) or any(f.name in a and not kind_ok(a[f.name], "string") for f in invoices.ADDRESS):
            return None
    items = d.get("invoiceLineItems")
    if items is not None:
        if not isinstance(items, list):
            return None
        for it in items:
            if it is None:
                continue
            if not isinstance(it, dict) or any(f.name in it and not kind_ok(it[f.name], f.kind) for f in invoices.LINE_ITEM):
                return None
    return d


@pytest.mark.parametrize("root_of", [data_dir, odd_dir], ids=["sf0.01", "odd"])
def test_invoices_against_python(spark, root_of):
    root = root_of()
    inv = {(r.partition, r.offset): r for r in invoices.invoice_ingest(spark, root).collect()}
    items = invoices.invoice_line_items(spark, root).collect()
    recs = registry.topic_records(spark, f"{root}/topic_log.parquet", "pos_invoices", ["value"]).collect()
    want, want_items = {}, set()
    for r in recs:
        if r.value is None:
            continue
        d = _py_invoice(bytes(r.value).decode())
        if d is None:
            continue
        want[(r.partition, r.offset)] = d
        for i, it in enumerate(d.get("invoiceLineItems") or []):
            if it is not None:
                want_items.add((r.partition, r.offset, i, d.get("invoiceNumber"), it.get("ItemCode"), it.get("ItemQty")))
    assert set(inv) == set(want)
    for k, d in want.items():
        row = inv[k]
        assert row.invoiceNumber == d.get("invoiceNumber")
        assert row.totalAmount == (None if d.get("totalAmount") is None else float(d["totalAmount"]))
        items_len = None if d.get("invoiceLineItems") is None else len(d["invoiceLineItems"])
        assert row.line_items == items_len
        if d.get("createdTime") is not None:
            assert int(row.createdTime.timestamp() * 1000) == d["createdTime"]
    assert {(r.partition, r.offset, r.pos, r.invoiceNumber, r.ItemCode, r.ItemQty) for r in items} == want_items


def test_add_header_keeps_order_and_repeats(spark):
    from recordflow.operators.records import add_header, header_values

    df = spark.createDataFrame([(1, [("error", bytearray(b"a"))]), (2, None)], "id int, headers array<struct<key:string,value:binary>>")
    out = add_header(add_header(df, "error", F.lit("b")), "source-topic", F.lit(None).cast("string"))
    got = {r.id: r.v for r in out.select("id", header_values("error").alias("v")).collect()}
    assert got == {1: ["a", "b"], 2: ["b"]}


def test_transform_records_runs_setup_and_teardown(spark):
    import pandas as pd

    from recordflow.operators.records import transform_records

    # made-up people; a Person becomes a Friend keyed by first name
    df = spark.createDataFrame([("Ana", "Lind", 56), ("Bo", "Ek", 7)], "firstName string, lastName string, age int")

    def fn(res, b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": b.firstName, "value": b.firstName + res + b.lastName})

    out = transform_records(df.coalesce(1), "key string, value string", fn, setup=lambda: " ", teardown=lambda r: None)
    assert sorted(map(tuple, out.collect())) == [("Ana", "Ana Lind"), ("Bo", "Bo Ek")]


def test_framed_export_checks_supplied_schema(spark):
    from recordflow.operators.payloads import framed_json_export

    # made-up draft-07 schema and rows; the second row lacks the required field
    schema = {"$schema": "http://json-schema.org/draft-07/schema#", "type": "object", "additionalProperties": False,
              "properties": {"myField1": {"type": "integer"}, "myField2": {"type": "string"}}, "required": ["myField1"]}
    df = spark.createDataFrame([(13, "some text here"), (None, "x")], "a int, b string")
    out = framed_json_export(df, [("a", "myField1"), ("b", "myField2")], 5, schema).orderBy(F.col("a").desc_nulls_last()).collect()
    assert bytes(out[0].value) == b"\x00\x00\x00\x00\x05" + b'{"myField1":13,"myField2":"some text here"}'
    assert (out[0].valid, list(out[0].reasons)) == (True, [])
    assert (out[1].valid, list(out[1].reasons)) == (False, ["type:myField1"])
