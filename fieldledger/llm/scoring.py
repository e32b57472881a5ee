"""Language-model scores of whole texts by a weighted backoff automaton over n-grams of up to ORDER words.

States are the word sequences of up to ORDER - 1 words seen in training, the empty one being the root. The arc from state h
over word w has the smoothed weight (c(hw) + m P(w | h')) / (c(h) + m), where c counts training text, m is the prior of that
length and h' is h without its first word. A word that never followed h has no arc: the failure arc, of weight m / (c(h) + m),
leads to h', and so on word by word down to the root, which has a smoothed arc for any word. Each text is read once from left
to right, the state being the longest known sequence before the word.

The automaton grows with the corpus, so no task holds all of it. Texts are dealt into blocks by doc_id. A block asks for
the counts of its own distinct n-grams, and each share of the hash space adds up the training counts of all
blocks and answers each block, so frequent words cost one number per block. A block then holds the part of the automaton
that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.words import distinct, mix, text_bytes, text_runs, word_hashes

END = np.uint64(0x5851F42D4C957F2D)
ORDER = 3
#: Weight of the next shorter history in states of one word, two words and so on, in words of training text.
PRIORS = (1000.0, 10.0)
#: Longer n-grams have hashes of 48 bits, which halves what blocks exchange: of a trillion distinct ones, one in 300 shares its
#: count with another.
GRAM_SHIFT = np.uint64(16)

_COUNTS = "share long, block long, sizes array<long>, keys binary, counts binary"
_TOTALS = "block long, share long, sizes array<long>, tokens long, vocabulary long, totals binary"


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by END, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(texts)
    parts, lengths = [], []
    for first, last in text_runs(offsets):
        at = offsets[first:last + 1]
        hashes, words = word_hashes(data[at[0]:at[-1]], at - at[0])
        parts.append(np.insert(hashes, words[1:], END))
        lengths.append(np.diff(words) + 1)
    return np.concatenate(parts), np.r_[0, np.cumsum(np.concatenate(lengths))]


def _grams(tokens: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each length up to ORDER, the hash of the token with those before it, 0 where its text has too few before it."""
    found, gram = [tokens], tokens
    for n in range(2, ORDER + 1):
        longer = np.zeros(len(tokens), np.uint64)
        longer[1:] = mix(gram[:-1] * np.uint64(2 * n - 1) + tokens[1:])
        for k in range(n - 1):
            early = offsets[:-1] + k
            longer[early[early < offsets[1:]]] = 0
        gram = longer
        found.append(gram >> GRAM_SHIFT)
    return found


def _share_ends(keys: np.ndarray, shares: int, bits: int) -> np.ndarray:
    """Where each of the equal shares of the hash space ends among sorted keys."""
    return np.r_[0, np.searchsorted(keys, [np.uint64(2**bits * k // shares) for k in range(1, shares)]), len(keys)]


def _packed(numbers: np.ndarray) -> bytes:
    """The byte planes of 64-bit numbers, of which the upper ones are mostly 0 and compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _parts(column: pa.ChunkedArray, sizes: list[list[int]], width: int) -> list[list[bytes]]:
    """The bytes of each order in each row, ``width`` for every gram."""
    return [[data[width * a:width * b] for a, b in zip(ends, ends[1:])]
            for data, ends in zip((v.as_py() for v in column), (np.r_[0, np.cumsum(n)].tolist() for n in sizes))]


def _asked(shares: int):
    def run(table: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(table["text"])
        training = np.repeat(~table["held_out"].to_numpy(), np.diff(offsets))
        sizes, all_keys, all_counts = [], [[] for _ in range(shares)], [[] for _ in range(shares)]
        for n, of in enumerate(_grams(tokens, offsets)):
            keys = distinct(of)
            counts = np.zeros(len(keys), np.uint32)
            seen = np.sort(of[training])
            edges = np.flatnonzero(np.r_[True, seen[1:] != seen[:-1]][:len(seen)])
            counts[np.searchsorted(keys, seen[edges])] = np.diff(np.r_[edges, len(seen)])
            ends = _share_ends(keys, shares, 64 - int(GRAM_SHIFT) if n else 64)
            sizes.append(np.diff(ends))
            for k, (i, j) in enumerate(zip(ends, ends[1:])):
                all_keys[k].append(_packed(np.diff(keys[i:j], prepend=np.uint64(0))))
                all_counts[k].append(counts[i:j].tobytes())
        return pa.table({
            "share": np.arange(shares), "block": np.full(shares, table["block"][0].as_py()), "sizes": pa.array(np.stack(sizes, axis=1).tolist(), pa.list_(pa.int64())),
            "keys": pa.array(map(b"".join, all_keys), pa.binary()), "counts": pa.array(map(b"".join, all_counts), pa.binary())})
    return run


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each block's keys with the counts of all blocks, and the distinct keys' totals."""
    every = np.concatenate(keys)
    known = distinct(every)
    at = np.searchsorted(known, every)
    totals = np.bincount(at, np.concatenate(counts), len(known)).astype(np.int64)
    return np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1]), totals


def _answered(table: pa.Table) -> pa.Table:
    sizes = table["sizes"].to_pylist()
    keys, counts = _parts(table["keys"], sizes, 8), _parts(table["counts"], sizes, 4)
    answers = [b""] * table.num_rows
    for n in range(ORDER):
        of_blocks, totals = _added([np.cumsum(_unpacked(k[n]), dtype=np.uint64) for k in keys], [np.frombuffer(c[n], np.uint32) for c in counts])
        answers = [a + _packed(t) for a, t in zip(answers, of_blocks)]
        if n == 0:
            tokens, vocabulary = totals.sum(), (totals > 0).sum()
    return pa.table({
        "block": table["block"], "share": table["share"], "sizes": table["sizes"], "tokens": np.full(len(sizes), tokens),
        "vocabulary": np.full(len(sizes), vocabulary), "totals": pa.array(answers, pa.binary())})


def _scored(priors: tuple[float, ...]):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("share")
        totals = _parts(answers["totals"], answers["sizes"].to_pylist(), 8)
        tokens, offsets = _tokens(table["text"])
        n, v = answers["tokens"].to_numpy().sum(), answers["vocabulary"].to_numpy().sum()
        add = lambda x: np.add.reduceat(x, offsets[:-1])
        for order, of in enumerate(_grams(tokens, offsets)):
            count = np.concatenate([_unpacked(t[order]) for t in totals])[np.searchsorted(distinct(of), of)].astype(float)
            if order == 0:
                known, root = add((count > 0).astype(np.int64)), (count + 0.1) / (n + 0.1 * (v + 1))
                weight = root
            else:
                count[of == 0] = 0
                # The state is the history before the token; without one, or if it was never met, the shorter one decides.
                state = np.r_[0, history[:-1]]
                state[offsets[:-1]] = 0
                weight = (count + priors[order - 1] * weight) / (state + priors[order - 1])
            history = count
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(offsets), "n_known": known,
            "train_tokens": np.full(table.num_rows, n), "base_score": add(np.log10(root)), "score": add(np.log10(weight))})
    return run


def language_model_scores(docs: DataFrame, held_out, blocks: int | None = None, shares: int | None = None,
                          priors: tuple[float, ...] = PRIORS) -> DataFrame:
    """Log10 probabilities of all texts under a model of those not held out.

    docs (doc_id, text) -> (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per input row.
    Words are separated by white space, A-Z lower-cased; one end token closes each text. ``base_score`` uses the root
    alone. A null or empty text is its end token; a null ``held_out`` counts as held out; repeated rows count as often as
    they occur; an empty table gives an empty result. Other columns are ignored. ``blocks`` sets how many parts the
    corpus is read in, by default the session's number of shuffle partitions; a task holds the texts of one block.
    ``shares`` sets how many tasks add up counts, by default as many; fewer mean fewer and larger messages.
    """
    n = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text",
                        F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block"))
    counts = texts.groupBy("block").applyInArrow(_asked(shares or n), _COUNTS)
    totals = counts.groupBy("share").applyInArrow(_answered, _TOTALS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _scored(priors), f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                        "base_score double, score double")
