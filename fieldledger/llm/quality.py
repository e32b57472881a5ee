"""Rejects junk and toxic documents by what they say and where they come from.

A small logistic model turns each text into the log-odds that a reviewer would reject it, from its style (capitals,
symbols, repeated words), from words that occur in rejected texts in many contexts and hardly elsewhere, and from how dense
words with such a beginning are, since insults are also inflected and compounded. The expected
share of rejected documents is then summed up per host and per section of a host. Each host's share is shrunk towards that
of the whole corpus, each section's towards its host's, so that sites with few documents follow the prior. The prior
log-odds of a document's section correct its own evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.components import stored
from fieldledger.llm.words import distinct, mix, text_bytes, text_runs, word_hashes

#: Labelled documents that the model is fitted on, at most; three quarters find the telling words, the rest weigh the features.
SAMPLE = 20_000
#: Documents' worth of trust in the level above when a site's own share is estimated.
PRIOR_DOCUMENTS = 100.0
#: A telling word has been seen in this many different contexts in rejected texts, this many times as often as elsewhere.
LEAST_CONTEXTS = 6
LEAST_RATIO = 20.0
#: Telling beginnings have this many bytes; other words share them by chance, so less is asked of their ratio.
BEGINNING_BYTES = 6
LEAST_BEGINNING_RATIO = 8.0

NOT_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())
_SYMBOLS = np.array([i < 128 and chr(i).isprintable() and not chr(i).isalnum() and chr(i) not in " .," for i in range(256)])
_CAPITALS = np.array([ord("A") <= i <= ord("Z") for i in range(256)])
_FEATURES = 6


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(marks)]
    return total[offsets[1:]] - total[offsets[:-1]]


def features(texts: pa.Array, telling: np.ndarray, beginnings: np.ndarray) -> np.ndarray:
    """A row for each text: 1, shares of capitals, symbols and repeated words, the number of telling words, up to three, and
    how dense words with telling beginnings are, of which one may be chance."""
    data, offsets = text_bytes(texts)
    rows = []
    for first, last in text_runs(offsets):
        at = offsets[first:last + 1]
        run, at = data[at[0]:at[-1]], at - at[0]
        hashes, words = word_hashes(run, at, NOT_LETTERS)
        begun = _per_text(np.isin(word_hashes(run, at, NOT_LETTERS, BEGINNING_BYTES)[0], beginnings), words)
        again = np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)]
        again[words[:-1][words[:-1] < len(hashes)]] = False
        size, n = np.maximum(np.diff(at), 1), np.maximum(np.diff(words), 1)
        rows.append(np.stack([np.ones(len(n)), np.sqrt(_per_text(_CAPITALS[run], at) / size),
                              np.sqrt(_per_text(_SYMBOLS[run], at) / size), np.sqrt(_per_text(again, words) / n),
                              np.sqrt(np.minimum(_per_text(np.isin(hashes, telling), words), 3) / 3),
                              np.minimum(20 * np.maximum(begun - 1, 0) / (n + 20), 1)], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, _FEATURES))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct (word, word before it) of each text, with the word's beginning and the text's label."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = text_bytes(batch.column("text").slice(i, 1))
            hashes, _ = word_hashes(*text, NOT_LETTERS)
            beginnings, _ = word_hashes(*text, NOT_LETTERS, BEGINNING_BYTES)
            pairs = mix(np.r_[np.uint64(0), hashes[:-1]][:len(hashes)] * np.uint64(3) + hashes)
            _, one = np.unique(pairs, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[one].view(np.int64)) for x in (hashes, beginnings, pairs)),
                 pa.array(np.full(len(one), int(batch.column("rejected")[i].as_py())), pa.int32())],
                ["word", "begins", "context", "rejected"])


@dataclass
class QualityModel:
    """What is sent to every task: the hashes of telling words and beginnings and a weight for each feature."""

    telling: np.ndarray
    beginnings: np.ndarray
    weights: np.ndarray

    def evidence(self, text: Column) -> Column:
        """Log-odds that the text is to be rejected; a null text is an empty one."""
        return F.arrow_udf(lambda texts: pa.array(features(texts, self.telling, self.beginnings) @ self.weights), "double")(text)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.02) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, with a small pull towards 0 for separable classes."""
    w = np.zeros(x.shape[1])
    pull = np.diag(np.r_[1e-6, np.full(x.shape[1] - 1, ridge)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (p - y) + pull @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit the model on up to ``sample`` labelled documents, chosen by a hash of doc_id.

    labels (doc_id, quality, toxic): quality 0 or toxic 1 means rejected; rows with a null label are left out. Without
    labelled documents, or with labels of one kind only, the model keeps everything.
    """
    rejected = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    chosen = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .select("doc_id", rejected.alias("rejected"), F.xxhash64("doc_id").alias("order")).orderBy("order").limit(sample))
    texts = stored(docs.sparkSession, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    counted = F.pmod("order", F.lit(4)) > 0
    counts = (texts.where(counted).select("text", "rejected").mapInArrow(_contexts, "word long, begins long, context long, rejected int").distinct()
              .select("rejected", F.explode(F.create_map(F.lit(False), "word", F.lit(True), "begins")).alias("beginning", "word"))
              .groupBy("beginning", "word").agg(F.sum("rejected").alias("bad"), F.sum(1 - F.col("rejected")).alias("good")))
    counts = stored(docs.sparkSession, counts, "words")
    bad, good = (x or 0 for x in counts.where("not beginning").agg(F.sum("bad"), F.sum("good")).first())
    least = F.when(F.col("beginning"), LEAST_BEGINNING_RATIO).otherwise(LEAST_RATIO)
    telling = counts.where((F.col("bad") >= LEAST_CONTEXTS)
                           & ((F.col("bad") + 0.5) * (good + 1.0) >= least * (F.col("good") + 0.5) * (bad + 1.0)))
    found = telling.select("beginning", "word").collect()
    words, beginnings = (distinct(np.array([r.word for r in found if r.beginning == kind], np.int64).view(np.uint64)) for kind in (False, True))
    row = F.arrow_udf(lambda t: pa.array(list(features(t, words, beginnings)), pa.list_(pa.float64())), "array<double>")
    rows = texts.where(~counted).select(row("text"), "rejected").collect()
    y = np.array([r[1] for r in rows], float)
    if not 0 < y.sum() < len(y):
        return QualityModel(words, beginnings, np.r_[-5.0, np.zeros(_FEATURES - 1)])
    return QualityModel(words, beginnings, _logistic(np.array([r[0] for r in rows]), y))


def rejections(spark: SparkSession, docs: DataFrame, model: QualityModel, host: str = "source", section: str = "lang",
               prior_documents: float = PRIOR_DOCUMENTS) -> DataFrame:
    """docs (doc_id, text, host, section) -> (doc_id, evidence, site_share, rejection, kept), one row per input row.

    ``site_share`` is the expected share of rejected documents in the row's section, ``rejection`` the document's own
    probability, ``kept`` whether that is below one half. Null hosts and sections form sites of their own; a null or empty
    text has only the model's base rate as evidence; an empty table gives an empty result. Other columns are ignored.
    """
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    seen = stored(spark, docs.select("doc_id", F.col(host).alias("host"), F.col(section).alias("section"),
                                     model.evidence(F.col("text")).alias("evidence")), "evidence")
    sections = stored(spark, seen.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(chance(F.col("evidence"))).alias("bad")), "sites")
    n, bad = sections.agg(F.sum("n"), F.sum("bad")).first()
    share = (bad + 1) / (n + 2) if n else 0.5
    shrunk = lambda above: (F.col("bad") + prior_documents * above) / (F.col("n") + prior_documents)
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).select(
        F.col("host").alias("of_host"), shrunk(F.lit(share)).alias("host_share"))
    sites = sections.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).select(
        F.col("host").alias("of_host"), F.col("section").alias("of_section"), shrunk(F.col("host_share")).alias("site_share"))
    odds = F.col("evidence") + F.ln(F.col("site_share") / (1 - F.col("site_share"))) - float(np.log(share / (1 - share)))
    joined = seen.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("section").eqNullSafe(F.col("of_section")))
    return joined.select("doc_id", "evidence", "site_share", chance(odds).alias("rejection"), (odds < 0).alias("kept"))
