"""Operators on document texts against plain Python versions, on small rows with odd cases among them."""

import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldledger.llm.decontamination import benchmark_hits
from fieldledger.llm.licenses import LEAST_COVERAGE, NOTICES, TELLING, _scanned, _terms, align, license_notices
from fieldledger.llm.line_dedup import drop_shared_lines
from fieldledger.llm.near_duplicates import least_depth, near_duplicate_groups, regions
from fieldledger.llm.scoring import PRIORS, language_model_scores

LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, dropped string, block long"


def some_words(start, n):
    return " ".join(f"w{i * i % 97}x{i}" for i in range(start, start + n))


# Made-up texts: null, empty, white space only, short, long, copies that differ in case, and one changed word.
TEXTS = {
    1: some_words(0, 60), 2: some_words(0, 60).upper(), 3: some_words(0, 59) + " other", 4: None, 5: "", 6: " \n\t ",
    7: "one two", 8: "One  two", 9: some_words(500, 20_000), 10: some_words(500, 19_990) + " É é",
    11: "a shared menu line\nown text\n  A Shared Menu Line \nshort", 12: "a shared menu line\nshort\n", 13: "\n\nÉcole partagée\n",
    14: "école partagée\nÉcole partagée", 15: some_words(30, 12) + " tail of it", 16: "lone",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, v, "x", 1) for k, v in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    sets = {k: ({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := words(t)) else set()) for k, t in TEXTS.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark, docs, 3, 85).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_duplicate_groups(spark, no_docs).count() == 0


def test_regions_grow_deeper_with_the_table_and_in_crowded_places():
    assert [least_depth(n) for n in (0, 10**8, 10**9, 10**11, 10**14)] == [3, 3, 4, 5, 5]
    # 100 rows share 3 bytes; the first 50 of them share 4, and so do the others.
    shared = np.r_[np.full(49, 4), 3, np.full(49, 4), 0, 3]
    assert [len(set(regions(shared, 3)[part])) for part in (slice(0, 50), slice(50, 100), slice(0, 102))] == [1, 1, 3]
    assert len(set(regions(shared, 4))) == 4


@pytest.mark.parametrize("depth", [None, 5])
def test_large_group_of_near_copies_is_one_group(spark, depth):
    base = some_words(0, 120).split()
    rows = [(i, " ".join(base[:i % 100] + [f"new{i}"] + base[i % 100 + 1:])) for i in range(400)]
    got = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"), 3, 85, depth=depth)
    assert {r.component_id for r in got.collect()} == {0}


def test_an_original_joins_thousands_of_copies_unlike_each_other(spark):
    # Made-up copies: each changes seven words of its own choice, so it is near the original but not near other copies.
    base, pick = some_words(0, 300).split(), random.Random(4)
    rows = [(9_999, " ".join(base))]
    for i in range(3000):
        copy = list(base)
        for place in pick.sample(range(1, 99), 7):
            copy[3 * place] = f"new{i}x{place}"
        rows.append((i, " ".join(copy)))
    got = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(8), 3, 85)
    assert {r.component_id for r in got.collect()} == {0}


def test_scores_match_a_plain_model(docs, no_docs):
    tokens = {k: words(t) + [None] for k, t in TEXTS.items()}
    training = [t for k, t in tokens.items() if k % 5]
    single, double, triple = (Counter(tuple(t[i:i + k]) for t in training for i in range(len(t) - k + 1)) for k in (1, 2, 3))
    n, v = sum(single.values()), len(single)
    root = lambda w: (single[w,] + 0.1) / (n + 0.1 * (v + 1))
    after_one = lambda h, w: (double[h, w] + PRIORS[0] * root(w)) / (single[h,] + PRIORS[0])
    after_two = lambda g, h, w: (triple[g, h, w] + PRIORS[1] * after_one(h, w)) / (double[g, h] + PRIORS[1])
    got = {r.doc_id: r for r in language_model_scores(docs, F.col("doc_id") % 5 == 0, blocks=4, shares=3).collect()}
    assert set(got) == set(tokens)
    for k, t in tokens.items():
        weights = [root(t[0]), *map(after_one, t[:1], t[1:]), *map(after_two, t, t[1:], t[2:])]
        assert got[k].score == pytest.approx(sum(map(log10, weights)))
        assert got[k].base_score == pytest.approx(sum(log10(root(w)) for w in t))
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(t), sum(single[w,] > 0 for w in t), n)
    assert language_model_scores(no_docs, F.lit(False)).count() == 0


def test_shared_lines_stay_in_the_first_document(docs, no_docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for k, t in TEXTS.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(k)
    got = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    for k, t in TEXTS.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == k]
        assert (got[k].text, got[k].n_lines, got[k].n_dropped, got[k].dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept), "x")
    assert drop_shared_lines(no_docs).count() == 0


@pytest.mark.parametrize("items", [
    {"a": some_words(28, 12), "b": "ONE, two!", "c": "lone", "d": None, "e": "...", "f": some_words(700, 40), "g": some_words(700, 40)},
    {"a": some_words(30, 7), "b": some_words(31, 9)}, {}])
def test_benchmark_hits_match_a_full_search(spark, docs, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items.items():
        if w := words(text, pattern):
            for i in range(max(1, len(w) - 9)):
                windows[tuple(w[i:i + 10])].add(item)
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r.doc_id: r for r in benchmark_hits(docs, benchmark).collect()}
    for k, t in TEXTS.items():
        w, hit, found = words(t, pattern), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if of := windows.get(tuple(w[i:i + size])):
                    found |= of
                    hit |= set(range(i, i + size))
        assert (got[k].n_words, got[k].n_hit, {h.item_id for h in got[k].hits}) == (len(w), len(hit), found)


def test_patience_alignment_passes_over_changes():
    notice = "this work is licensed under the public license version 3".split()
    assert len(align("so this fine work is licensed under a public license version 3".split(), notice)) == 9
    assert align([], notice) == [] == align(["x"], notice)


def test_license_notices_are_found_whole_and_changed(spark):
    rows = [(1, "word " * 5000 + "Licensed under the Apache License, Version 2.0. " + "word " * 40 + "released under the MIT license"),
            (2, None), (3, ""), (4, "the license of the version"), (5, "This work is licensed under the GNU General Public Licence, version 3.")]
    got = {r.doc_id: [(n.license, n.first_word) for n in r.notices]
           for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("Apache-2.0", 5000), ("MIT", 5048)], 2: [], 3: [], 4: [], 5: [("GPL-3.0", 0)]}


@pytest.mark.parametrize("text, license", [
    ("Released under the BSD License", None), ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under the Apache License 2.0", "Apache-2.0"), ("This project is MIT licensed.", "MIT"), ("License: MIT", "MIT"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"), ("Photo: CC BY-SA 3.0", "CC-BY-SA-3.0"), ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("a license from MIT", None),
    ("SPDX-License-Identifier: GPL-1.0", None), ("Licensed under the Apache License, Version 1.1.", None), ("It is licensed under the GNU General Public License, version 2.", "GPL-2.0")])
def test_license_names_variants_and_versions_must_match(text, license):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    found = next(_scanned(NOTICES, LEAST_COVERAGE)(iter([batch])))["notices"][0].as_py()
    assert [n["license"] for n in found] == ([license] if license else [])


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""


@pytest.mark.parametrize("text, license", [
    (BSD, "BSD-2-Clause"),
    (BSD + " * Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived "
     "from this software without specific prior written permission.", "BSD-3-Clause"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
     "that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "GPL-3.0"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
     "as published by the Free Software Foundation, either version 3 of the License, or any later version.", "AGPL-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
    *((re.sub(r"[\[\]]", "", _terms(name)), name) for name in TELLING)])
def test_headers_and_whole_terms_are_known(text, license):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["Some words before. " + text + " And some after."]})
    found = next(_scanned(NOTICES, LEAST_COVERAGE)(iter([batch])))["notices"][0].as_py()
    assert max(found, key=lambda n: n["n_words"])["license"] == license and {n["license"] for n in found} == {license}
