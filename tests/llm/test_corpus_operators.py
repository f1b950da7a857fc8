"""Corpus operators against brute force, the tokenizers' own libraries and round trips, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.llm import (
    chat_format,
    decontaminate,
    exact_dedup,
    jaccard_join,
    pieces,
    quality_cnn,
    shard_balance,
    substring_dedup,
    suffix_tree_lm,
    token_codes,
)
from recordflow.llm.texts import words

SCHEMA = "doc_id long, text string, row string, found int"  # with column names that the operators use themselves


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    near = base.split()
    near[60] = "changed"
    rows = [base, base, " ".join(near), None, "", " ", "one", "one", "é à　ü 漢字 😀", "word " * 3000]
    return rows + [f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}" for _ in range(3)] + [sentence(rng, 50) for _ in range(5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_rows_link_no_unlike_documents(spark):
    """Two documents that share two thirds of their words, each stored twice."""
    rng = random.Random(8)
    both = sentence(rng, 200)
    rows = [(k, f"{both} {sentence(rng, 100)}") for k in (1, 2)] * 2
    got = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (1, 1), (2, 2), (2, 2)]


def test_exact_copies(docs, empty, texts):
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    for k, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) == (max(same), len(same), k == max(same))
        assert got[k]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in texts})
    assert exact_dedup.drop_copies(empty).count() == exact_dedup.mark_copies(empty).count() == 0


def test_near_copies(docs, empty, texts):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and 100 * len(one & two) >= 80 * len(one | two):
                    component[a] = min(component[a], component[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_copies(docs).collect()}
    assert got == {k: (len(sets[k]), component[k]) for k in range(len(texts))}
    assert jaccard_join.near_copies(empty).count() == 0


def test_frequent_shingles_are_indexed_in_pairs():
    rng = np.random.default_rng(3)
    for size in (2, 7, 40, 300):
        shared = rng.integers(1, 2**62, size).astype(np.uint64)
        lost = size // 10
        other = np.concatenate([shared[lost:], rng.integers(1, 2**62, lost).astype(np.uint64)])
        often = np.full(size, jaccard_join.FREQUENT + 1, np.uint32)
        one, two = (set(jaccard_join.signatures(size, x, often)[0].tolist()) for x in (shared, other))
        assert one & two


def test_passages(docs, empty):
    found = {r["doc_id"]: r for r in substring_dedup.repeated_passages(docs).collect()}
    assert {10, 11, 12} <= set(found) and not set(found) & set(range(13, 18))
    assert 56 <= found[11]["n_words"] <= 60 and found[10]["original"] and not found[11]["original"]
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_passages_begin_with_common_phrases(spark):
    rng = random.Random(6)
    phrases = [sentence(rng, 20) for _ in range(3)]
    early = [f"{sentence(rng, 30)} {a} {b[:60]} {sentence(rng, 30)}" for a, b in zip(phrases, phrases[1:] + [""])]
    early += [f"{sentence(rng, 30)} {phrases[1][40:]} {phrases[2]} {sentence(rng, 30)}", f"{sentence(rng, 30)} {phrases[0][40:]} {phrases[1]} {sentence(rng, 30)}"]
    late = [f"{sentence(rng, 30)} {' '.join(phrases)} {sentence(rng, 30)}" for _ in range(2)]
    rows = spark.createDataFrame([*enumerate(early), *enumerate(late, 900)], "doc_id long, text string")
    found = {r["doc_id"]: (r["first_word"], r["n_words"], r["partners"], r["original"]) for r in substring_dedup.repeated_passages(rows).collect()}
    assert found == {900: (30, 60, [901], True), 901: (30, 60, [900], False)}


def test_unrelated_words_part_passages(spark):
    rng = random.Random(7)
    one, two, long = sentence(rng, 20), sentence(rng, 20), sentence(rng, 35)
    texts = [f"{one} {sentence(rng, 25)} {two}", f"{one} {sentence(rng, 25)} {two}", f"{sentence(rng, 9)} {long}", f"{one} {long}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert substring_dedup.repeated_passages(rows).count() == 0


def test_benchmark_matches(spark, docs, empty, texts):
    items = spark.createDataFrame([(7, " ".join(texts[13].split()[5:25])), (8, "one"), (9, None)], "item_id int, text string")
    found = decontaminate.match_benchmark(docs, items).withColumn("hit", decontaminate.words_hit(F.col("matches")))
    hits = {r["row"]["doc_id"]: (r["hit"], {m["item"] for m in r["matches"]}) for r in found.collect() if r["hit"]}
    assert hits == {6: (1, {"8"}), 7: (1, {"8"}), 13: (20, {"7"})}
    assert decontaminate.match_benchmark(docs, items.limit(0)).count() == len(texts)
    assert decontaminate.match_benchmark(empty, items).count() == 0


def test_pieces_equal_the_library(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reader = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    odd = ["  a   b ", "x\n\n  y", *("".join(rng.choice("aehnst  .,\n\té中😀'0") for _ in range(40)) for _ in range(500))]
    with open(path, "rb") as file:
        model = file.read()
    got = pieces.encode(pa.array(texts + odd), model)
    assert got.to_pylist() == reader.encode([t or "" for t in texts + odd])
    assert pieces.decode(got, model).to_pylist() == [t or "" for t in texts + odd]
    assert pieces.encode_documents(docs, model).where("found.restored").count() == len(texts)


def test_token_codes(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        token_codes.write_tokens(docs, file.read(), f"{tmp_path}/tokens")
    before = 0
    for row in token_codes.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect():
        want = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert row["start"] == before and token_codes.decode_levels(row["levels"]).tolist() == want
        assert [token_codes.token_at(row["levels"], k) for k in range(0, len(want), 97)] == want[::97]
        before += len(want)


def test_added_tokens_have_one_id():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, mark = Tokenizer.from_file(path), "<|endoftext|>"
    texts = [f"a {mark} b", f"{mark}{mark}\n\nx", f"x\n{mark}\ny{mark}", "a <|endof", "text|> b", f"one,{mark}two  {mark} ", mark]
    with open(path, encoding="utf-8") as file:
        levels = token_codes._code(pa.array(texts), file.read())[1].to_pylist()
    got = [token_codes.decode_levels([tuple(level.values()) for level in one]).tolist()[:-1] for one in levels]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_chats_are_read_back(spark):
    said = "</s>[] <user> &lt; \\ [x] &"  # made up to hold the template's own marks
    rows = [(1, 2, "assistant", said), (1, 0, "user", said), (1, 1, "user", None), (2, None, None, ""), (None, 0, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = chat_format.format_chats(turns).withColumn("read", chat_format.read_turns(F.col("formatted")))
    got = {r["conv_id"]: [tuple(t) for t in r["read"]] for r in chats.collect()}
    assert got == {1: [("user", said), ("user", ""), ("assistant", said)], 2: [("", "")], None: [("assistant", "a")]}


def test_loss_mask_covers_what_the_assistant_said(spark):
    """Made-up turns; the mask's ranges and the digests against plain Python."""
    said = "<b> [x] & é漢😀"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "assistant", "two"), (1, 3, "user", ""), (1, 4, "assistant", None), (2, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = {r["conv_id"]: r for r in chat_format.format_chats(turns).collect()}
    covered = [chats[1]["formatted"][r["start"] : r["end"]] for r in chats[1]["loss_mask"]]
    assert covered == ["&lt;b&gt; &lsqb;x&rsqb; &amp; é漢😀", "two", ""] and chats[2]["loss_mask"] == []
    got = {r["conv_id"]: r for r in chat_format.chat_digests(turns).collect()}
    for k in (1, 2):
        own = [(role, text or "") for conv, _, role, text in rows if conv == k]
        learned = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (got[k]["n_turns"], got[k]["loss_chars"], got[k]["formatted_chars"]) == (len(own), len(learned), len(chats[k]["formatted"]))
        assert got[k]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert got[k]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_a_large_group_leaves_shards_even(spark):
    """One text in many copies has 4% of all bytes; 32 tasks share the rest."""
    wanted = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        own = spark.range(12_000).select(F.col("id").alias("doc_id"), F.expr("repeat(cast(id as string), cast(1 + id % 40 as int))").alias("text"))
        total = own.agg(F.sum(F.length("text") + 1)).first()[0]
        copies = spark.range(total // 24 // 1001).select((F.col("id") + 20_000).alias("doc_id"), F.expr("repeat('x', 1000)").alias("text"))
        sizes = [r["n"] for r in shard_balance.balance(own.union(copies)).groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    mean = sum(sizes) / shard_balance.SHARDS
    assert len(sizes) == shard_balance.SHARDS and max(abs(n - mean) for n in sizes) <= 0.01 * mean


def test_shards_are_even(docs, empty, texts):
    rows = shard_balance.number_slots(shard_balance.balance(docs)).collect()
    assert len(rows) == len(texts)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    parts = np.zeros((500, 16), np.int64)
    parts[:, 0] = np.random.default_rng(2).integers(1, 10_000, 500)
    sizes, where = shard_balance.difference(parts)
    assert sizes.max() - sizes.min() <= 10
    assert sorted(np.bincount(where[:, 0], weights=parts[:, 0], minlength=16)) == sorted(sizes)
    assert shard_balance.balance(empty).count() == 0


def test_quality_on_held_out_texts():
    rng = random.Random(4)
    good, bad = ([sentence(rng, 60) for _ in range(80)] for _ in range(2))
    bad = [t.replace(" ", "*** ") for t in bad]
    model = quality_cnn.train(good[:60] + bad[:60], [1] * 60 + [0] * 60)
    scores = quality_cnn.score(pa.array([*good[60:], *bad[60:], None, ""]), model)
    assert scores[:20].min() > scores[20:40].max() and scores[40] == scores[41]
    assert quality_cnn.score(pa.array([], pa.string()), model).tolist() == []


def test_language_model(docs, empty, texts):
    rows = {r["doc_id"]: r for r in suffix_tree_lm.score_documents(docs).collect()}
    assert len(rows) == len(texts) and all(r["n_tokens"] == len((texts[k] or "").split()) + 1 or k == 8 for k, r in rows.items())
    assert rows[3]["score"] == rows[4]["score"] == rows[5]["score"]
    assert suffix_tree_lm.score_documents(empty).count() == 0


def test_rare_sequences_keep_their_contexts(spark, texts):
    """Scores are those of one tree of all training text, however few sequences are broadcast."""
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, "word twice"), (3, "word twice"), (None, "word without a key")]
    learned = [t for k, t in rows if k is not None and suffix_tree_lm.fold(k) != suffix_tree_lm.HELD_OUT]
    grams, count = np.unique(suffix_tree_lm.sequences(pa.array(learned))[0], return_counts=True)
    tree = suffix_tree_lm.grow(grams, np.full(len(grams), suffix_tree_lm.DEPTH), count)
    sequences, of = suffix_tree_lm.sequences(pa.array([t for _, t in rows]))
    expected = sorted(np.bincount(of, weights=suffix_tree_lm.log_chances(sequences, tree)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for most in (0, 64, suffix_tree_lm.MOST_SEQUENCES):
        got = suffix_tree_lm.score_documents(table, most_sequences=most).collect()
        assert sorted(r["score"] for r in got) == pytest.approx(expected, rel=1e-9)


def test_next_byte_chances_sum_to_one(texts):
    grams, count = np.unique(suffix_tree_lm.sequences(pa.array(texts))[0], return_counts=True)
    tree = suffix_tree_lm.grow(grams, np.full(len(grams), suffix_tree_lm.DEPTH), count)
    for context in (b"word ", b" word", b"zzzzz", b"abcde"):
        after = np.array([int.from_bytes(context + bytes([k]), "big") for k in range(256)], np.uint64)
        assert abs((10 ** suffix_tree_lm.log_chances(after, tree)).sum() - 1) < 1e-6


def test_equal_words_have_one_hash_anywhere_in_a_long_text():
    data = np.frombuffer(b"some few words " * 20_000, np.uint8)
    found = words(data, np.array([0, len(data)]))
    assert len(found.hash) == 60_000 and len(np.unique(found.hash)) == 3


def test_passages_around_a_line_that_many_documents_have(spark):
    """Every copied passage is found, though all documents share a line that is just too short to be one."""
    rng = random.Random(5)
    line, longer = sentence(rng, 49).split(), sentence(rng, 70).split()
    rows, copied = [], set()
    for k in range(120):
        before, after = sentence(rng, rng.randrange(30)).split(), sentence(rng, rng.randrange(30)).split()
        if k % 10 == 3:
            after[:0] = ["two", f"ends{k // 20}"]  # pairs of documents go on alike for two words
            copied.add(k)
        if k % 40 == 7:
            after += longer
            copied.add(k)
        rows.append((k, " ".join(before + line + after)))
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    texts = [text.split() for _, text in rows]
    assert {r["doc_id"] for r in found} == copied
    for r in found:
        if r["doc_id"] % 10 != 3:
            continue  # the long passage may reach back to the line, over a few words that differ
        own = texts[r["doc_id"]][r["first_word"] : r["first_word"] + r["n_words"]]
        assert any(" ".join(own) in " ".join(texts[p]) for p in r["partners"])


def test_passages_with_changed_words(spark):
    """Of copies of 80 words with every tenth word changed, at least nine in ten are found."""
    rng = random.Random(6)
    rows = []
    for k in range(100):
        passage = sentence(rng, 80).split()
        changed = [f"new{rng.random()}" if rng.random() < 0.1 else word for word in passage]
        rows += [(2 * k + n, " ".join([sentence(rng, 40), *part, sentence(rng, 40)])) for n, part in enumerate((passage, changed))]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("doc_id").distinct().count() >= 180
    assert all(r["partners"] == [r["doc_id"] ^ 1] for r in found.collect())
