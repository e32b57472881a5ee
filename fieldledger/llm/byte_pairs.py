"""Byte-level BPE encoding of whole texts and decoding back to their bytes.

Ids are those of the tiktoken library without special tokens. Long texts are cut into overlapping chunks that are
pre-tokenised in parallel. A chunk may start inside a pre-token, but once two neighbours agree on a boundary in their
overlap they agree from there on, so the text is cut at the first common boundary and the pieces are encoded on their own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How text is split before byte pairs are merged, as the vocabulary's authors publish it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
#: Rows that are Python objects at a time, so that a large batch of long texts fits a small worker.
SLICE = 256
OVERLAP_CHARS = 1_000


@lru_cache(maxsize=2)
def _ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=2)
def _encoding(file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(file), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(file: bytes) -> list[bytes]:
    ranks = _ranks(file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def vocabulary(spark: SparkSession, path: str | None = None):
    """A rank file, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR, read once here and sent to every executor."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoder(ranks, text_column: str = "text"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                ids = pa.array([encoding.encode_ordinary(text or "") for text in part.column(at).to_pylist()], pa.list_(pa.int32()))
                yield part.set_column(at, "ids", ids)
    return run


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Pre-token boundaries in text[start:end] at which a cut changes no pre-token on either side.

    A run of white space is split by what follows it, so only boundaries after another character will do. The last
    pre-tokens of a chunk may be cut short, so its very end is none.
    """
    found = []
    for token in regex.finditer(SPLIT_PATTERN, text):
        at = token.end()
        if at >= min(end, len(text)):
            break
        if at >= start and not text[at - 1].isspace():
            found.append(at)
    return found


def _chunked(size: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py()
                starts = range(0, len(text), size)
                for k in range(0, len(starts), 64):
                    chunks = [text[s:s + size + overlap] for s in starts[k:k + 64]]
                    keys = batch.slice(i, 1).select(["doc_id", "text_key", "copies"]).to_pylist() * len(chunks)
                    yield pa.RecordBatch.from_pylist(
                        [key | {"no": k + j, "text": chunk} for j, (key, chunk) in enumerate(zip(keys, chunks))],
                        pa.schema([batch.schema.field("doc_id"), ("text_key", pa.int64()), ("copies", pa.int64()), ("no", pa.int64()), ("text", pa.string())]))
    return run


def _bounded(size: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for text, no in zip(batch.column("text").to_pylist(), batch.column("no").to_pylist()):
                found = boundaries(text, 0, size + overlap)
                heads.append([b for b in found if b < overlap])
                tails.append([b - size for b in found if b >= size])
            for name, values in (("heads", heads), ("tails", tails)):
                batch = batch.append_column(name, pa.array(values, pa.list_(pa.int32())))
            yield batch
    return run


def encode(docs: DataFrame, ranks, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of whole texts: docs (doc_id, text) -> (doc_id, ids array<int>), one row per input row.

    ``ranks`` comes from ``vocabulary``. A null or empty text has no ids. Repeated rows each keep their row, and an empty
    table gives an empty result. Other columns are ignored. A text whose neighbouring chunks share no boundary, such as
    one endless word, is encoded in one piece.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).mapInArrow(_encoder(ranks), f"doc_id {id_type}, ids array<int>")

    key = ["doc_id", "text_key", "copies"]
    keys = f"doc_id {id_type}, text_key long, copies long, no long"
    chunks = (docs.where(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
              .withColumn("text_key", F.xxhash64("text"))
              .mapInArrow(_chunked(chunk_chars, overlap_chars), f"{keys}, text string").repartition("doc_id", "no")
              .mapInArrow(_bounded(chunk_chars, overlap_chars), f"{keys}, text string, heads array<int>, tails array<int>"))
    of_text = Window.partitionBy(*key)
    in_order = of_text.orderBy("no")
    cut = F.when(F.col("no") == 0, 0).otherwise(F.array_min(F.array_intersect("heads", F.lag("tails").over(in_order))))
    cuts = chunks.withColumn("cut", cut).withColumn("next", F.lead("cut").over(in_order)).withColumn(
        "whole", F.max(F.col("cut").isNull()).over(of_text))
    last = F.lead("no").over(in_order).isNull()
    end = F.when(last, F.length("text")).otherwise(F.col("next") + chunk_chars)
    pieces = cuts.withColumn("end", end).where("not whole").select(*key, "no", F.expr("substring(text, cut + 1, end - cut)").alias("text"))
    whole = (cuts.where("whole").groupBy(*key)
             .agg(F.array_sort(F.collect_list(F.struct("no", F.substring("text", 1, chunk_chars).alias("text")))).alias("parts"))
             .select(*key, F.lit(0).cast("long").alias("no"), F.array_join("parts.text", "").alias("text")))
    long = (pieces.union(whole).repartition("doc_id", "no").mapInArrow(_encoder(ranks), f"{keys}, ids array<int>")
            .groupBy(*key).agg(F.flatten(F.array_sort(F.collect_list(F.struct("no", "ids")))["ids"]).alias("ids"))
            .select("doc_id", "ids", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id", "ids"))
    return short.union(long)


def decode(encoded: DataFrame, ranks) -> DataFrame:
    """Add ``decoded``, the bytes of the row's ``ids``: null for null ids, empty for none.

    An id outside the vocabulary raises IndexError. All other columns are kept.
    """
    def joined(ids: pa.Array) -> pa.Array:
        tokens = _token_bytes(ranks.value)
        rows = (row for first in range(0, len(ids), SLICE) for row in ids.slice(first, SLICE).to_pylist())
        return pa.array([None if row is None else b"".join([tokens[i] for i in row]) for row in rows], pa.binary())
    return encoded.withColumn("decoded", F.arrow_udf(joined, "binary")("ids"))
