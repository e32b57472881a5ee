"""Encoding, archives, neighbours, tool calls and the quality classifier: round trips, brute force and held-out rows."""

import io
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fieldledger.llm import archives, byte_pairs
from fieldledger.llm.components import components
from fieldledger.llm.neighbours import nearest_neighbours
from fieldledger.llm.quality import fit, rejections
from fieldledger.llm.tool_calls import canonical, linked_tool_calls, problems


@pytest.mark.parametrize("chunk, overlap", [(50_000, 1_000), (40, 15)])
def test_encoding_equals_the_library_and_decodes_back(spark, chunk, overlap):
    texts = ["", None, "a", "  two  spaces\n\n\tand 'quotes' they're 12345 ", "x" * 300, " " * 90 + "end", "é中文 🙂" * 40, "word " * 100, "word " * 100]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_pairs._ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(min(i, 7), t, 0) for i, t in enumerate(texts)], "doc_id long, text string, no int")
    sent = byte_pairs.vocabulary(spark)
    got = byte_pairs.decode(byte_pairs.encode(docs, sent, chunk, overlap), sent).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "") and bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_archives_hold_equal_pages_once(spark, scratch):
    pages = [(1, "http://a/\n", "same"), (2, None, "same"), (3, "http://c/", None), (4, "u", ""), (5, "http://é/", "é\r\n\r\n" * 70_000), (9, "x", "same")]
    archives.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/warc")
    got = {r.page_id: r for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes, r.error) for k, r in got.items()} == {
        1: ("revisit", 9, 4, None), 2: ("revisit", 9, 4, None), 3: ("revisit", 4, 0, None), 4: ("response", None, 0, None),
        5: ("response", None, 420_000, None), 9: ("response", None, 4, None)}
    assert bytes(got[5].payload).decode() == pages[4][2] and got[1].payload_digest == got[9].payload_digest


def test_damaged_archives_say_so():
    good = archives._member(archives.record(1, "u", b"text", None, "2020-01-01T00:00:00Z"), 6)
    # Made-up damage: a payload that no longer fits its digest, and an archive that ends too early.
    changed = archives._member(archives.record(2, "u", b"text", None, "2020-01-01T00:00:00Z").replace(b"\r\n\r\ntext", b"\r\n\r\ntexx"), 6)
    read = lambda data: [(r["page_id"], r["error"]) for r in archives.read_records(io.BytesIO(data))]
    assert read(good + changed + good) == [(1, None), (2, "block digest"), (1, None)]
    assert read(good + good[:-30])[1][1] == "damaged gzip member"


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 99), (100, 98), (7, 7)]
    got = {r.id: r.component_id for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {98: 98, 99: 98, 100: 98}


def test_neighbours_reach_the_recall_and_exact_distances(spark):
    x = np.random.default_rng(3).normal(size=(1500, 12))
    x[700:900] = x[5]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5100, [0.0] * 12), (5200, [float("nan")] * 12), (5300, [1.0])]
    got = nearest_neighbours(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert set(found) == set(range(0, 1500, 100))
    hits = 0
    for q, near in found.items():
        d = np.sqrt(((x - x[q])**2).sum(axis=1))
        d[q] = np.inf
        hits += len(set(np.lexsort((np.arange(len(x)), d))[:10].tolist()) & set(near))
        assert len(near) == 10 and all(near[k] == pytest.approx(d[k]) for k in near)
    assert hits >= 0.9 * 10 * len(found)
    assert set(found[700]) == {5, *range(701, 710)}


def test_few_vectors_are_all_neighbours(spark):
    rows = spark.createDataFrame([(100, [1.0, 0.0]), (1, [-50.0, 3.0]), (2, [900.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in nearest_neighbours(spark, rows, F.col("vec_id") == 100).orderBy("rank").collect()] == [(1, 1), (2, 2)]


def test_tool_calls_come_after_those_they_need(spark):
    # Made-up chat: b needs a, c needs b and an unknown call, d and e need each other.
    calls = [(1, "a", 5, "add", '{"y": 1, "x": 2}', []), (1, "b", 1, "add", '{"x": "2"}', ["a"]), (1, "c", 2, "other", "{", ["b", "z"]),
             (1, "d", 3, "add", None, ["e"]), (1, "e", 4, "add", "{}", ["d"]), (2, "a", 0, "add", '{"x":1,"y":1}', None), (None, "a", 0, "add", "{}", [])]
    results = [(1, "a", "3"), (1, "a", "3"), (1, "lost", "?"), (2, "a", None)]
    number = {"type": "integer"}
    got = {(r.conv_id, r.call_id): r for r in linked_tool_calls(
        spark, spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        {"add": {"type": "object", "required": ["x", "y"], "properties": {"x": number, "y": number}}}).collect()}
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (2, "a"): 0}
    assert got[1, "a"].messages == ('[{"role":"assistant","tool_calls":[{"arguments":{"x":2,"y":1},"id":"a","name":"add"}]},'
                                    '{"content":"3","role":"tool","tool_call_id":"a"}]')
    assert got[1, "b"].problems == ["arguments.y: missing", "arguments.x: not of type integer"] and got[1, "c"].problems == ["arguments: not JSON"]
    assert got[2, "a"].has_result and not got[1, "b"].has_result
    assert problems(True, number) and not problems([1], {"type": "array", "items": number}) and canonical({"é": 1}) == '{"é":1}'


def test_classifier_rejects_held_out_junk_and_insults(spark):
    pick = random.Random(5)
    plain = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "me") for b in ("lan", "sor", "vit", "den", "pal", "gim")]
    rows, labels = [], []
    for i in range(1200):
        text = [pick.choice(plain) for _ in range(60)]
        junk, toxic = i % 10 == 0, i % 10 == 1
        if toxic:  # made-up insults
            text[pick.randrange(60)] = text[pick.randrange(60)] = pick.choice(["grobnik", "zurfel"])
        rows.append((i, " ".join(text).upper().replace(" ", "!! ") if junk else " ".join(text), f"s{i % 7}" if i % 50 else None, "en"))
        if i < 900:
            labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None, "s1", None), (5001, "", None, "en")], "doc_id long, text string, source string, lang string")
    model = fit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id: r.kept for r in rejections(spark, docs, model).collect()}
    assert len(kept) == 1202
    assert [i for i in range(900, 1200) if kept[i] != (i % 10 > 1)] == [], (len(model.telling), model.weights)
    none = fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert rejections(spark, docs, none).where("not kept").count() == 0


def test_classifier_knows_insults_by_their_beginnings(spark):
    pick = random.Random(6)
    plain = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "me") for b in ("lan", "sor", "vit", "den", "pal", "gim")]
    rows = []
    for i in range(600):
        text = [pick.choice(plain) for _ in range(60)]
        if i % 10 == 1:  # made-up insults, each with an ending of its own
            text[:40:10] = [f"grobnik{''.join(pick.choices('aeioulmnrst', k=6))}" for _ in range(4)]
        rows.append((i, " ".join(text), f"s{i % 7}", "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 1)) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in rejections(spark, docs, fit(docs, labels)).collect()}
    assert [i for i in range(400, 600) if kept[i] == (i % 10 == 1)] == []
