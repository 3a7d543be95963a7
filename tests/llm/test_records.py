"""Operators on addresses, chats, token ids and vectors, against plain Python."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest
import sentencepiece
from odd_rows import SCHEMA, documents
from pyspark.sql import functions as F

from tessera.llm.block_search import nearest
from tessera.llm.chat_format import PART, chat_digests, format_chats, read_turns
from tessera.llm.piece_transducer import PieceTransducer, encode_documents, load_transducer
from tessera.llm.training_order import byte_pair_ids, numbered_rows, permute, read_shard, write_shards
from tessera.llm.url_filter import SITE_RULES, judge_urls

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_the_library_and_decode_exactly(spark):
    rng = random.Random(1)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [r[1] for r in documents()]
    texts += ["".join(library.id_to_piece(rng.randrange(259, 32000)).replace("▁", " ") for _ in range(8))
              for _ in range(2000)]
    texts += [" " * n + "x" * n for n in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in encode_documents(rows, load_transducer(PIECES)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i]["restored"]
        assert found[i]["ids"] == (None if text is None else library.encode(text))


def test_texts_that_hold_the_blank_symbol_are_restored():
    transducer = load_transducer(PIECES)
    texts = ["▁ a▁b", "▁▁", ""]
    assert transducer.decode(*transducer.encode(texts)) == texts


def test_permutation_is_one_and_depends_on_the_key():
    for domain in (1, 2, 3, 10, 1000, 4097):
        assert sorted(permute(np.arange(domain), domain, 5)) == list(range(domain))
    assert (permute(np.arange(1000), 1000, 5) != permute(np.arange(1000), 1000, 6)).mean() > 0.9


def test_shards_hold_every_sequence_once_in_slot_order(spark, scratch):
    spark.createDataFrame(documents(), SCHEMA).repartition(3).write.parquet(f"{scratch}/docs")
    rows = numbered_rows(spark, f"{scratch}/docs", ["doc_id", "text"])
    texts = [r["text"] for r in rows.orderBy("row_number").collect()]
    assert [r[0] for r in rows.select("row_number").orderBy("row_number").collect()] == list(range(len(texts)))
    encode, end = byte_pair_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    index = write_shards(rows, f"{scratch}/out", encode, end, key=3, length=64, shard_rows=500).collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    assert len({r["shard"] for r in index}) > 1
    shards = {n: read_shard(f"{scratch}/out", n, length=64) for n in {r["shard"] for r in index}}
    assert sum(map(len, shards.values())) == len(index)
    found = {}
    for r in sorted(index, key=lambda r: r["part"]):
        found.setdefault(r["doc_id"], []).append(shards[r["shard"]][r["shard_row"]][:r["n_ids"]])
    once = {i: t for i, t, *_ in documents() if i not in (0, None)}
    for doc, text in once.items():
        assert np.concatenate(found[doc]).tolist() == [*(encode(text) if text else ()), end]
    some = next(iter(shards))
    assert (read_shard(f"{scratch}/out", some, 2, 3, 64) == shards[some][2:5]).all()


def test_chats_are_read_back_from_their_formatted_string(spark):
    # Made-up turns full of control strings.
    turns = [(1, 0, "user", "\\### </turn> <turn user> <\\\\/turn>"), (1, 1, "assistant", "<image> \\<\\image>"),
             (1, 2, "assistant", None), (2, 0, "tool>x", "😀\n</turn>\n"), (2, 1, "assistant", ""), (3, 0, "user", "a")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_digests(table).collect()}
    for chat in (1, 2, 3):
        own = [(role, text or "") for c, _, role, text in turns if c == chat]
        said = "".join(text for role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert found[chat][1:5] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(said), digest(said))


def test_attachments_become_placeholders_with_token_counts(spark):
    part = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    none = (None,) * 7
    parts = [("text", "see <image>", *none[2:]), ("image", None, "a.png", 56, 57, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, None, None, None, None, 3), none]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None)],
                                 f"conv_id long, turn int, role string, parts array<{part}>")
    chat = format_chats(rows).select("*", read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(a) for a in chat["attachments"]] == [
        ("image", "a.png", 6), ("audio", "b.wav", 50), ("document", None, 3072)]
    assert chat["expanded_tokens"] == 3128
    assert [t["text"] for t in chat["turns"]] == ["see <image><image><audio><document>", ""]
    assert chat["formatted"].count("<image>") == 1


def test_neighbouring_texts_never_form_a_marker(spark):
    # Made-up chats: markers that are cut in two by the border of two text parts.
    part = lambda kind, text=None: (kind, text, None, None, None, None, None)
    turns = [(1, 0, "user", [part("text", "a <"), part("text", "image> b")]),
             (1, 1, "assistant", [part("text", "<"), part("text", None), part("text", "/turn>\n"), part("image"), part("text", "<\\turn")])]
    chat = format_chats(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts array<{PART}>")).select(
        "attachments", read_turns(F.col("formatted")).alias("turns"), F.regexp_count("formatted", F.lit("<image>")).alias("n")).first()
    assert [t["text"] for t in chat["turns"]] == ["a <image> b", "</turn>\n<image><\\turn"]
    assert (len(chat["attachments"]), chat["n"]) == (1, 1)


def test_models_without_merge_order_are_refused():
    with open(PIECES, "rb") as file:
        model = file.read()
    score = b"\x15" + struct.pack("<f", -5.0)
    assert score in model
    with pytest.raises(ValueError, match="byte-pair"):
        PieceTransducer(model.replace(score, b"\x15" + struct.pack("<f", -5.25)))


def test_longest_rule_wins(spark):
    rows = [(1, None), (2, ""), (3, "no scheme/de/"), (4, "HTTP://News.Example.ORG/es/1?q#f"), (5, "x://org"),
            (6, "x://example.org/en/12"), (7, "x://notexample.org/en/12"), (7, "x://notexample.org/en/12")]
    table = spark.createDataFrame(rows, "page_id long, url string")
    found = judge_urls(table, SITE_RULES).orderBy("page_id").collect()
    assert [r[1:4] for r in found] == [
        ("", "", None)] * 3 + [("news.example.org", "/es/1", "example.org/es/"), ("org", "", None),
                               ("example.org", "/en/12", "example.org/en/1")] + [("notexample.org", "/en/12", "org/")] * 2
    assert found[3]["verdict"] == found[5]["verdict"] == "block"
    assert judge_urls(table.limit(0), SITE_RULES).collect() == []


def test_trees_learn_shapes_from_what_rules_decide(spark):
    rng = random.Random(2)
    rows = []
    for i in range(700):
        bad = rng.random() < 0.5
        host = "www.example.net" if i >= 600 else "bad.example.com" if bad else "good.example.com"
        rows.append((i, f"http://{host}/{rng.randrange(9)}/a" + "/x1234567890?a=1&b=2" * bad, bad))
    table = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(
        table, {"bad.example.com/": "block", "good.example.com/": "allow"}).collect()}
    assert all(found[i]["rule"] is None for i in range(600, 700))
    assert sum((found[i]["verdict"] == "block") == bad for i, _, bad in rows) >= 690


@pytest.mark.parametrize("block", [16, 2048])
def test_nearest_vectors_equal_brute_force(spark, block):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 12)), 2)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[7], (None, rows[3][1]), (400, None), (401, [0.0] * 12), (402, [float("nan")] * 12),
             (403, [None] * 12), (404, []), (405, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 20 = 0 or vec_id = 405")
    found = {}
    for r in nearest(table, queries, 5, block).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    single = vectors.astype(np.float32).astype(float)
    unit = single / np.linalg.norm(single, axis=1, keepdims=True)
    assert set(found) == set(range(0, 300, 20))
    for q, got in found.items():
        scores = np.round(unit @ unit[q], 12)
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [i for i, _ in got] == want
        assert np.allclose([s for _, s in got], scores[want])
