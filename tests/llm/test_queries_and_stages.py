"""What the queries return, compared with plain Python, and the stages from documents to token ids on planted copies."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
import tiktoken
from fieldledger.llm import byte_pairs, queries

LOWER = {i: i + 32 for i in range(65, 91)}
SPACE = " \t\n\x0b\x0c\r"


def prose(seed, n):
    return [f"line {seed} {i} " + " ".join(f"w{seed * 7 + i * j % 89}" for j in range(12)) for i in range(n)]


# Made-up documents: copies, near copies, a shared line, a benchmark passage, and texts without words.
LONG = prose(1, 40)
DOCUMENTS = {
    10: "\n".join(LONG), 11: "\n".join(LONG), 12: "\n".join([*LONG[:20], "one changed line", *LONG[21:]]), 13: "\n".join(prose(2, 30)),
    14: "\n".join([*prose(3, 20), "read our terms before you go on"]), 15: "\n".join([*prose(4, 20), "  READ our terms before you go on "]),
    16: "\n".join([*prose(5, 9), "What is the tallest of the seven hills in this old town?", *prose(6, 9)]), 17: None, 18: "", 19: " \n", 20: "Été à l'école 🙂",
}
BENCHMARK = {"q1": "what is the tallest of the seven hills in this old town", "q2": "école", "q3": None, "q4": "never asked anywhere else"}


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, v, "en", f"host{k % 3}", len(v or "")) for k, v in DOCUMENTS.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(BENCHMARK.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_encoding_digests(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs._ranks(file.read()), special_tokens={})
    ids = {k: library.encode_ordinary(v or "") for k, v in DOCUMENTS.items()}
    assert {tuple(r) for r in queries.byte_pair_round_trip(spark, folder).collect()} == {
        (k, len(ids[k]), sha256(" ".join(map(str, ids[k]))), sha256(v or "")) for k, v in DOCUMENTS.items()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_shared_line_digests(spark, folder, ansi):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for k, v in DOCUMENTS.items():
        for line in (v or "").split("\n"):
            holders[key(line)].add(k)
    usual = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {tuple(r) for r in queries.shared_line_removal(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", usual)
    expected = set()
    for k, v in DOCUMENTS.items():
        lines = (v or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == k]
        expected.add((k, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert got == expected


def test_contamination_digests(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    expected = set()
    for k, v in DOCUMENTS.items():
        w, hit, items = words(v), set(), set()
        for item, text in BENCHMARK.items():
            q = words(text)
            n = min(10, len(q))
            for i in range(len(w) - n + 1 if n else 0):
                if any(w[i:i + n] == q[j:j + n] for j in range(len(q) - n + 1)):
                    hit.update(range(i, i + n))
                    items.add(item)
        expected.add((k, len(w), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    assert {tuple(r) for r in queries.benchmark_contamination(spark, folder).collect()} == expected


def test_near_copies_keep_the_first(spark, folder):
    sets = {}
    for k, v in DOCUMENTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (v or "").translate(LOWER))
        sets[k] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert got == {k: (len(s), 10 if k in (11, 12) else k, k not in (11, 12)) for k, s in sets.items()}
