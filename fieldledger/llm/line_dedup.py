"""Removal of lines that many documents share, such as menus, notices and signatures."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.components import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; letters outside ASCII stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _keyed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row (doc_id, position, key) for each line whose stripped, lower-cased text is long enough.

    The key is 128 bits of hash: even among 10^12 different lines, two with one key are not to be expected.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(lower_ascii(F.col("text")), "\n", -1)).alias("position", "line"))
    line = F.trim(F.col("line"), F.lit(WHITE_SPACE))
    return lines.where(F.length(line) >= least_chars).select(
        "doc_id", "position", F.xxhash64(line).alias("key_a"), F.xxhash64(F.lit(1), line).alias("key_b"))


def drop_shared_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """Keep a shared line only in the document with the smallest doc_id that holds it.

    docs (doc_id, text, ...) -> the same columns, with ``text`` rebuilt from the lines that stay, and n_lines and
    n_dropped, which replace input columns of those names. Lines are compared without white space at their ends and
    with A-Z in lower case; shared ones have at least ``least_chars`` characters and occur in at least
    ``least_documents`` documents. The first document keeps all its copies of the line. A null or empty text is one empty
    line and gives an empty text. doc_id is expected to be unique; rows that repeat as a whole are treated alike, rows
    with a null doc_id keep all lines, and an empty table gives an empty result.
    """
    lines = _keyed_lines(docs.where("doc_id is not null"), least_chars)
    shared = (F.min("doc_id") != F.max("doc_id")) if least_documents == 2 else F.count_distinct("doc_id") >= least_documents
    first = (lines.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first"), shared.alias("shared"))
             .where("shared").drop("shared"))
    # Joined from storage, not straight from the aggregate, so that Spark can split the rows of a very common line.
    first = stored(docs.sparkSession, first, "shared-lines")
    drops = (lines.join(first, ["key_a", "key_b"]).where("doc_id != first")
             .groupBy("doc_id").agg(F.collect_set("position").alias("dropped")))

    other = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    whole = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in other]).alias("row")).join(drops, "doc_id", "left")
    split = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.array_join(F.transform(places, lambda i: F.element_at("lines", i + 1)), "\n")
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(kept)
    return whole.withColumn("lines", split).select(
        *[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in other],
        F.size("lines").cast("long").alias("n_lines"), F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))
