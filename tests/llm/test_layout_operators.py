"""Sharding, clustering and the prefix trie against plain Python, on small rows made up for these tests."""

import glob
import hashlib
import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldledger.llm import queries
from fieldledger.llm.radix_tree import Node, insert
from fieldledger.llm.sharding import curve_shards, hilbert_index, write_shards


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 2), (4, 2)])
def test_the_curve_visits_every_point_by_single_steps(dimensions, bits):
    points = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    places = hilbert_index(points, bits)
    assert sorted(places) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_files_can_be_skipped(spark, scratch):
    rows = [(i, f"text {i % 50}" if i % 7 else None, ["de", "en", "fr", None][i % 4], f"host{i % 9:03}", i * 37 % 1000, "x", -1) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, curve string, shard int")
    placed = curve_shards(spark, docs, ["lang", "source", "n_chars"], 16)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
        text = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(125)) for s in slots.values())
    write_shards(docs.drop("curve", "shard"), placed, f"{scratch}/shards")
    files = [pq.read_table(f, columns=["lang", "source", "n_chars", "slot"]).to_pydict() for f in glob.glob(f"{scratch}/shards/*/*.parquet")]
    assert sum(len(f["slot"]) for f in files) == 2000 and all(f["slot"] == sorted(f["slot"]) for f in files)
    # A filter on any column may skip files by their least and greatest values.
    for column, value in (("lang", "fr"), ("source", "host004"), ("n_chars", 500)):
        held = [[v for v in f[column] if v is not None] for f in files]
        assert sum(bool(v) and min(v) <= value <= max(v) for v in held) <= 0.7 * len(files)


def test_few_or_no_documents_are_sharded_too(spark):
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None)], "doc_id long, text string, n_chars long")
    assert sorted((r.shard, r.slot) for r in curve_shards(spark, docs, ["n_chars"], 4).collect()) == [(0, 0), (2, 0)]
    assert curve_shards(spark, docs.limit(0), ["n_chars"], 4).isEmpty()


def test_clusters_equal_plain_k_means(spark, scratch):
    random = np.random.default_rng(5)
    x = random.normal(size=(400, 64)) * random.choice([0.1, 3.0], size=(400, 1))
    x[50:90] = x[3]
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(x)]
    bad = [None, [], [1.0] * 63, [1.0] * 63 + [None], [float("nan")] + [0.0] * 63, [float("inf")] + [0.0] * 63]
    rows += [(1000 + i, v, "b", 2) for i, v in enumerate(bad)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, distance int").write.parquet(f"{scratch}/embeddings.parquet")
    got = {r.vec_id: r for r in queries.clustered_embeddings(spark, scratch).collect()}

    points = np.floor(256 * x).astype(int)
    first = sorted(range(400), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    centroids = points[first]
    for _ in range(6):
        distances = ((points[:, None] - centroids)**2).sum(axis=2)
        cluster, last = distances.argmin(axis=1), centroids.copy()
        for c in set(cluster):
            centroids[c] = [sum(column) // len(column) for column in points[cluster == c].T.tolist()]
    assert set(got) == set(range(400))
    for i, r in got.items():
        own = distances[i, cluster[i]]
        assert (r.cluster, r.distance, r.inertia) == (cluster[i], own, distances.min(axis=1).sum())
        assert r.cluster_inertia == distances.min(axis=1)[cluster == cluster[i]].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, last[cluster[i]])).encode()).hexdigest()
    spark.createDataFrame(rows[-6:], "vec_id long, embedding array<double>, x string, y int").write.parquet(f"{scratch}/none/embeddings.parquet")
    assert queries.clustered_embeddings(spark, f"{scratch}/none").isEmpty()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=4), max_size=400), st.booleans())
def test_the_radix_tree_holds_every_key_in_order(keys, many):
    # Many branches at once, so that every layout is met.
    keys += [bytes([i, j]) for i in (1, 7) for j in range(0, 256, 2 + i)] if many else []
    root = Node(b"", 0, 0)
    for i, key in enumerate(keys):
        insert(root, key, i)
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        assert node.values or len(list(node.branches)) != 1 or node is root
        found += [(node.key[:node.end], v) for v in node.values]
        stack += reversed(list(node.branches))
    assert found == sorted((key, i) for i, key in enumerate(keys))


def expected_nodes(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, whole = defaultdict(list), {}
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        whole[c] = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        for d in range(len(whole[c]) + 1):
            members[whole[c][:d]].append(c)
    below, out = defaultdict(list), set()
    for path in sorted(members, key=len, reverse=True):
        leaves = sum(n for n, _ in below[path]) or 1
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(s for _, s in below[path])
        if path:
            below[path[:-1]].append((leaves, saved))
        ends = ",".join(str(c) for c in members[path] if whole[c] == path)
        out.add((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(below[path]), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("rows_a_run", ["2", "7", "10000"])
def test_the_trie_equals_plain_prefixes(spark, scratch, rows_a_run):
    # Made-up chats: a long one, copies of one another, single turns, missing numbers, roles and texts.
    rows = [(c, t, ["user", "assistant", None][t % 3], ["hi", "", None, "é🙂"][(c // 40 + t * (c % 3)) % 4]) for c in range(0, 260) for t in range(c % 7)]
    rows += [(300, t, "user", "again") for t in range(90)] + [(c, t, "user", "again") for c in range(301, 330) for t in range(40 + c % 2)]
    rows += [(400, None, "user", "no number"), (400, 3, "user", "x"), (777, None, None, None)]
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x")).write.parquet(f"{scratch}/conversations.parquet")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    spark.conf.set(key, rows_a_run)
    try:
        got = [tuple(r) for r in queries.conversation_prefixes(spark, scratch).collect()]
    finally:
        spark.conf.set(key, usual)
    assert len(got) == len(set(got)) and set(got) == expected_nodes(rows)


def test_no_conversations_have_no_trie(spark, scratch):
    spark.createDataFrame([], "conv_id long, turn long, role string, text string").write.parquet(f"{scratch}/conversations.parquet")
    assert queries.conversation_prefixes(spark, scratch).isEmpty()
