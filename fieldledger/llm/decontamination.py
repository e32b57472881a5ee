"""Benchmark passages in training documents, found word window by word window.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole of a shorter item. Any place where a window
occurs in a document also holds one of the document's anchors: short word groups at fixed steps, chosen so that no
window fits between them. Only anchors are looked up in the broadcast set; those found are verified word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Benchmarks of up to this many characters are broadcast: each word occurs in under 20 anchors, so 16 M characters make
#: a table of under 320 MB. Larger ones are joined by a shuffle.
BROADCAST_CHARS = 16_000_000

_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def words(text: Column) -> Column:
    """Runs of digits, a-z (from either case) and characters outside ASCII."""
    spaced = F.trim(F.translate(text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(_SEPARATORS)))
    return F.when(F.length(spaced) > 0, F.split(spaced, " +")).otherwise(F.array().cast("array<string>"))


def _anchor(window: int) -> tuple[int, int]:
    """Words in an anchor and the step between a document's anchors: every window holds a whole anchor."""
    size = (window + 1) // 2
    return size, window - size + 1


def _benchmark_anchors(items: DataFrame) -> DataFrame:
    """(window, anchor, places): where each anchor occurs in the items, with the words that its windows may cover."""
    size = F.expr("(window + 1) div 2")
    before = F.greatest(F.col("at") - F.col("window") + size, F.lit(0))
    return (items.select("item_id", "words", "window", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
            .select("window", F.xxhash64(F.slice("words", F.col("at") + 1, size)).alias("anchor"),
                    F.struct("item_id", (F.col("at") - before).alias("at"),
                             F.slice("words", before + 1, F.col("at") - before + F.col("window")).alias("words")).alias("place"))
            .groupBy("window", "anchor").agg(F.collect_set("place").alias("places")))


def _document_anchors(window: int) -> Column:
    size, step = _anchor(window)
    return F.when(F.size("words") >= window, F.transform(
        F.sequence(F.lit(0), F.floor((F.size("words") - size) / step).cast("int")),
        lambda k: F.struct(F.lit(window).alias("window"), (k * step).alias("at"),
                           F.xxhash64(F.slice("words", k * step + 1, F.lit(size))).alias("anchor"))))


def _verified() -> Column:
    """All windows around an anchor that the document and an item share, as (start, window, item_id)."""
    def windows(place: Column) -> Column:
        back = F.sequence(F.lit(0), F.col("window") - F.expr("(window + 1) div 2"))
        same = lambda k: ((F.col("at") >= k) & (place["at"] >= k)
                          & (F.col("at") - k + F.col("window") <= F.col("n_words"))
                          & (place["at"] - k + F.col("window") <= F.size(place["words"]))
                          & (F.slice("around", F.col("at") - F.col("from") - F.least(k, "at") + 1, F.col("window"))
                             == F.slice(place["words"], place["at"] - F.least(k, place["at"]) + 1, F.col("window"))))
        return F.transform(F.filter(back, same), lambda k: F.struct(
            (F.col("at") - k).alias("start"), F.col("window").alias("length"), place["item_id"].alias("item_id")))
    return F.flatten(F.transform("places", windows))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark windows in each document: -> (doc_id, n_words, n_hit, hits array<(start, length, item_id)>).

    docs (doc_id, text), benchmark (item_id, text). ``n_hit`` counts the words inside any hit; ``start`` counts words from
    0. A null or empty text has no words; an item without words has no windows; repeated items count once; an empty
    benchmark hits nothing and an empty table gives an empty result. Rows that share a doc_id give one row. Other columns
    are ignored.
    """
    items = (benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
             .withColumn("window", F.least(F.size("words"), F.lit(window))))
    lengths = sorted(r[0] for r in items.select("window").distinct().collect())  # at most `window` numbers
    known = _benchmark_anchors(items)
    small = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) <= BROADCAST_CHARS

    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    closing = F.array(F.struct(F.lit(0).alias("window"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("anchor")))
    anchors = F.concat(closing, *[F.coalesce(_document_anchors(n), F.filter(closing, lambda _: F.lit(False))) for n in lengths])
    probes = texts.select("doc_id", "words", F.size("words").alias("n_words"), F.explode(anchors).alias("a")).select(
        "doc_id", "words", "n_words", "a.*")

    start = F.greatest(F.col("at") - F.col("window"), F.lit(0))
    around = lambda df: df.select(*[c for c in df.columns if c != "words"], start.alias("from"),
                                  F.slice("words", start + 1, 2 * F.col("window") + F.col("at") - start).alias("around"))
    # With a broadcast set the document's words stay where they are until an anchor is found.
    found = around(probes.join(F.broadcast(known), ["window", "anchor"], "left").where("places is not null or window = 0")
                   ) if small else around(probes).join(known, ["window", "anchor"], "left").where("places is not null or window = 0")
    hits = (found.select("doc_id", "n_words", F.when(F.col("places").isNotNull(), _verified()).alias("hits"))
            .groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"),
                                   F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits")))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    return hits.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), "hits")
