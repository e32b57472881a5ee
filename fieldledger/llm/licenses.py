"""License notices in documents, found by patience alignment with known texts.

A notice is looked for wherever enough of its words stand close together. There, words that occur once in the passage and
once in the notice are anchors; the longest run of anchors in the same order splits both into gaps, which are aligned in
the same way. The share of the notice's words that are matched is its coverage, so changed or missing words are no bar.

Words in [brackets] tell a license from others: its name, variant and version. They must stand in the text as they are, with
no other word between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldledger.llm.words import distinct, text_bytes, text_runs, word_hashes

LEAST_COVERAGE = 0.8
NOT_WORDS = bytes(i for i in range(128) if not chr(i).isalnum())

#: Words of the terms of each stored license text that other licenses lack.
TELLING = {
    "Apache-2.0": "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "CC0-1.0": "associating CC0 with a Work",
    "GPL-2.0": "under the terms of this General Public License",
    "GPL-3.0": "Use with the GNU Affero General Public License",
    "LGPL-2.1": "this Lesser General Public License",
    "LGPL-3.0": "This version of the GNU Lesser General Public License incorporates",
    "MPL-2.0": "means any form of the work other than Source Code Form",
}


def _terms(name: str) -> str:
    """The terms of a stored license text without preamble and advice on use, with its telling words in brackets."""
    text = re.sub(r"[\[\]]", " ", (files(__package__) / "license_texts" / f"{name}.txt").read_text("utf-8"))
    terms = re.search(r"TERMS AND CONDITIONS.*END OF TERMS AND CONDITIONS", text, re.DOTALL)
    telling = r"\s+".join(map(re.escape, TELLING[name].split()))
    marked, n = re.subn(telling, lambda m: f"[{m[0]}]", terms[0] if terms else text, count=1)
    if not n:
        raise ValueError(f"{name}: telling words not found")
    return marked


def _free_program(name: str, version: str, work: str = "program") -> str:
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the [{name}] License as "
            f"published by the Free Software Foundation, either [version {version}] of the License, or (at your option) any later version.")


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("[Neither the name] of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_ISC = "Permission to use, copy, modify, and/or distribute this software [for any purpose with or without fee is hereby granted]"

#: Usual notices by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [_free_program("GNU Affero General Public", "3"), "Licensed under the [GNU Affero General Public] License, [version 3].",
                 "The [GNU Affero General Public License is a free, copyleft license] for software and other kinds of works, specifically "
                 "designed to ensure cooperation with the community in the case of network server software."],
    "BSD-2-Clause": [_BSD, "Released under the [BSD 2-Clause] License."],
    "BSD-3-Clause": [_BSD + "3. " + _BSD_NAMES, "Released under the [BSD 3-Clause] License."],
    "BSD-4-Clause": [_BSD + "3. [All advertising materials] mentioning features or use of this software must display the following "
                     "acknowledgement: This product includes software developed by the organization. 4. " + _BSD_NAMES],
    "0BSD": [_ISC + "."],
    "ISC": [_ISC + ", [provided that the above copyright notice] and this permission notice appear in all copies.",
            "Released under the [ISC] License."],
    "CC0-1.0": [_terms("CC0-1.0")],
    "LGPL-2.1": [_terms("LGPL-2.1"), _free_program("GNU Lesser General Public", "2.1", "library"),
                 "Licensed under the [GNU Lesser General Public] License, [version 2.1]."],
    "LGPL-3.0": [_terms("LGPL-3.0"), _free_program("GNU Lesser General Public", "3"),
                 "Licensed under the [GNU Lesser General Public] License, [version 3]."],
    "MPL-2.0": [_terms("MPL-2.0"), "This Source Code Form is subject to the terms of the [Mozilla Public] License, [v. 2.0]."],
    "Apache-2.0": ["Licensed under the [Apache] License, [Version 2.0].", _terms("Apache-2.0")],
    "CC-BY-4.0": ["Licensed under [CC BY 4.0].", "This work is licensed under a [Creative Commons Attribution 4.0] International License."],
    "CC-BY-NC-4.0": ["Licensed under [CC BY-NC 4.0]."],
    "CC-BY-SA-4.0": ["Licensed under [CC BY-SA 4.0]."],
    "GPL-2.0": ["This work is licensed under the [GNU General Public] License, [version 2].", _terms("GPL-2.0"),
                _free_program("GNU General Public", "2")],
    "GPL-3.0": ["This work is licensed under the [GNU General Public] License, [version 3].", _terms("GPL-3.0"),
                _free_program("GNU General Public", "3")],
    "MIT": [
        "Released under the [MIT] License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so",
    ],
    "Unlicense": ["This is [free and unencumbered software] released into the public domain."],
}

#: Names by which short notices call a license.
SHORT_NAMES = {
    "MIT": ["MIT"], "ISC": ["ISC"], "0BSD": ["0BSD"], "Unlicense": ["Unlicense"], "CC0-1.0": ["CC0 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause"], "BSD-3-Clause": ["BSD 3-Clause"], "BSD-4-Clause": ["BSD 4-Clause"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"], "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GPL 2.0", "GPLv2"], "GPL-3.0": ["GPL 3.0", "GPLv3"], "AGPL-3.0": ["AGPL 3.0", "AGPLv3"],
    "LGPL-2.1": ["LGPL 2.1", "LGPLv2.1"], "LGPL-3.0": ["LGPL 3.0", "LGPLv3"],
}
#: Short notices; every word must match.
SHORT_NOTICES = ("SPDX-License-Identifier: {}", "License: {}", "{} licensed", "licensed under {}", "licensed under the {}", "under the {} license")
CREATIVE_COMMONS = [(kind, version) for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")]
for _license, _names in SHORT_NAMES.items():
    NOTICES[_license] += [f"[{notice.format(name)}]" for name in _names for notice in SHORT_NOTICES]
for _kind, _version in CREATIVE_COMMONS:
    NOTICES.setdefault(f"CC-{_kind}-{_version}", []).append(f"[CC {_kind} {_version}]")


def _in_order(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for i, place in enumerate(places):
        k = bisect_left(tops, place)
        before.append(ends[k - 1] if k else -1)
        tops[k:k + 1], ends[k:k + 1] = [place], [i]
    i, found = ends[-1] if ends else -1, []
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def align(text: list, notice: list) -> list[tuple[int, int]]:
    """Matching places (in text, in notice), in order."""
    found, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        in_text, in_notice = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if in_text[w] == 1}
        anchors = [(place[w], j) for j, w in enumerate(notice[c:d], c) if in_notice[w] == 1 and w in place]
        anchors = [anchors[i] for i in _in_order([i for i, _ in anchors])]
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def _passages(known: np.ndarray, size: int, least: int) -> Iterator[int]:
    """Starts of overlapping passages, twice as long as the notice, that hold at least ``least`` of its words."""
    total = np.r_[0, np.cumsum(known)]
    starts = np.arange(0, max(len(known) - size, 1), size)
    yield from starts[total[np.minimum(starts + 2 * size, len(known))] - total[starts] >= least].tolist()


def _keys(notice: str) -> list[tuple[int, int]]:
    """Where the bracketed words of a notice begin and end, counted in words."""
    parts = re.split(r"(\[[^\]]*\])", notice)
    _, at = word_hashes(*text_bytes(pa.array(parts)), NOT_WORDS)
    return [(int(a), int(b)) for part, a, b in zip(parts, at, at[1:]) if part.startswith("[")]


def _around_key(words: np.ndarray, notice: list, keys: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Alignments of the notice with the text around each place that holds its first key, if they hold the other keys too."""
    a, b = keys[0]
    for at in np.flatnonzero(words == notice[a]).tolist():
        end = at + b - a
        if words[at:end].tolist() != notice[a:b]:
            continue
        # Both sides are aligned from the key outwards, so that nearer words are taken first.
        before = align(words[max(at - 2 * a, 0):at][::-1].tolist(), notice[:a][::-1])
        after = align(words[end:end + 2 * (len(notice) - b)].tolist(), notice[b:])
        places = ([(at - 1 - i, a - 1 - j) for i, j in reversed(before)] + [(at + k, a + k) for k in range(b - a)]
                  + [(end + i, b + j) for i, j in after])
        of = {j: i for i, j in places}
        if all(of.get(j) == of.get(c, -len(notice)) + j - c for c, d in keys[1:] for j in range(c, d)):
            yield places


def _scanned(notices: dict[str, list[str]], least_coverage: float):
    names, texts = zip(*[(name, text) for name, all_texts in notices.items() for text in all_texts])
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, at = word_hashes(*text_bytes(pa.array(texts)), NOT_WORDS)
        patterns = [(name, hashes[a:b].tolist(), distinct(hashes[a:b]), _keys(text)) for name, text, a, b in zip(names, texts, at, at[1:])]

        def scan(words: np.ndarray, known: np.ndarray) -> list[dict]:
            found: dict = {}
            present = set(words[known].tolist())
            for name, notice, vocabulary, keys in patterns:
                if not all(notice[j] in present for a, b in keys for j in range(a, b)):
                    continue
                least = max(1, int(np.ceil(least_coverage * len(notice))))
                if len(words) < least:
                    continue
                aligned = _around_key(words, notice, keys) if keys else (
                    [(start + i, j) for i, j in align(words[start:start + 2 * len(notice)].tolist(), notice)]
                    for start in _passages(np.isin(words, vocabulary), len(notice), least))
                for places in aligned:
                    if len(places) >= least:
                        first, last = places[0][0], places[-1][0]
                        found.setdefault((first, last), []).append((len(places), len(places) / len(notice), name))
            # Notices that claim the same words: the one that accounts for most words counts, then the best covered one.
            best = sorted(((*max(claims), span) for span, claims in found.items()), reverse=True, key=lambda x: (x[0], x[1]))
            kept: list = []
            for _, coverage, name, (first, last) in best:
                if all(last < a or first > b for _, _, (a, b) in kept):
                    kept.append((name, coverage, (first, last)))
            return [{"license": n, "coverage": c, "first_word": a, "n_words": b - a + 1} for n, c, (a, b) in sorted(kept, key=lambda x: x[2])]

        every = distinct(hashes)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for first, last in text_runs(offsets):
                cut = offsets[first:last + 1]
                words, at_word = word_hashes(data[cut[0]:cut[-1]], cut - cut[0], NOT_WORDS)
                known = np.isin(words, every)
                rows += [scan(words[a:b], known[a:b]) if known[a:b].any() else [] for a, b in zip(at_word, at_word[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "notices"])
    return run


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Notices in whole texts: docs (doc_id, text) -> (doc_id, notices array<(license, coverage, first_word, n_words)>).

    ``first_word`` counts the text's words from 0. Matching ignores case A-Z and punctuation. A null or empty text has no
    notices; repeated rows each keep their row; an empty table gives an empty result. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned(notices, least_coverage),
        f"doc_id {id_type}, notices array<struct<license string, coverage double, first_word long, n_words long>>")
