"""Sharding documents along a Hilbert curve over their metadata, so that a filter on any of it skips most files.

Each metadata column is cut into steps of about equal numbers of rows. The steps of a document are a point on a grid, and
the Hilbert curve through that grid orders documents so that neighbours are alike in every column. The order is cut into
runs of equal length. Only metadata is sorted; texts move once, when files are written.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fieldledger.llm.components import stored

#: Each column is cut into 2**BITS steps.
BITS = 6
#: Bytes of a text, after what all values share, that decide its step: as many as a double holds exactly.
TEXT_BYTES = 6


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid points (rows, dimensions), each coordinate below 2**bits, along the Hilbert curve.

    Every two places in a row are neighbours on the grid. From the coarsest bit down, the quadrant just entered decides
    how the finer coordinates are mirrored and swapped; the bits are then read across dimensions as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & finer)
            x[0] ^= np.where(upper, finer, swap)
            axis ^= swap
    place = np.zeros(x.shape[1], np.int64)
    parity = np.zeros_like(place)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= (axis >> bit) & 1
            place = place << 1 | parity
    return place


def _measures(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number that keeps its order: a text by its first bytes after those that all values share."""
    texts = [c for c in columns if not isinstance(docs.schema[c].dataType, NumericType)]
    ends = docs.select([F.col(c).cast("string").alias(c) for c in texts]).agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max)]).first() if texts else None

    def measure(c: str) -> Column:
        if c not in texts:
            return F.col(c).cast("double")
        shared = len(os.path.commonprefix([(ends[f"{end}_{c}"] or "").encode() for end in ("min", "max")]))
        part = F.substring(F.col(c).cast("string").cast("binary"), shared + 1, TEXT_BYTES)
        return F.conv(F.rpad(F.hex(part), 2 * TEXT_BYTES, "0"), 16, 10).cast("double")
    return [measure(c) for c in columns]


def curve_shards(spark: SparkSession, docs: DataFrame, columns: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Deal documents to ``shards`` runs of the curve over ``columns``: docs (doc_id, text, columns) ->
    (doc_id, size, text_crc32, curve, shard, slot).

    Shards hold numbers of rows at most one apart, and ``slot`` counts a shard's rows from 0. ``size`` is the text's bytes
    and 8 more. Rows at one point of the grid are ordered by text, so equal texts with equal metadata stay together. A null
    text counts as an empty one, and a null metadata value as the smallest. Repeated rows each get a slot. Fewer documents than
    shards leave some shards empty; an empty table gives an empty result. Other columns are ignored.
    """
    measures = [m.alias(f"m{i}") for i, m in enumerate(_measures(docs, columns))]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *measures)
    steps = [i / 2**bits for i in range(1, 2**bits)]
    names = [f"m{i}" for i in range(len(columns))]
    found = docs.select(*measures).agg(*[F.percentile_approx(m, steps, 10_000).alias(m) for m in names]).first()
    cuts = [np.array(found[m] or [], float) for m in names]

    def place(*values: pa.Array) -> pa.Array:
        points = [np.searchsorted(c, v.fill_null(-np.inf).to_numpy(zero_copy_only=False)) for c, v in zip(cuts, values)]
        return pa.array(hilbert_index(np.stack(points, axis=1), bits))

    order = ["curve", "text_crc32", "size", "doc_id"]
    in_order = (rows.withColumn("curve", F.arrow_udf(place, "long")(*names)).drop(*names)
                .repartitionByRange(*order).sortWithinPartitions(*order)
                # The number of the range in the upper bits, and of the row within it in the lower 33.
                .withColumn("at", F.monotonically_increasing_id()))
    in_order = stored(spark, in_order, "curve-order").withColumn("range", F.shiftright("at", 33))
    # One row per range.
    ranges = in_order.groupBy("range").count().select(
        "range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"), F.sum("count").over(Window.partitionBy()).alias("n"))
    ranked = in_order.join(F.broadcast(ranges), "range").withColumn("rank", F.col("before") + F.col("at").bitwiseAND(2**33 - 1))
    shard = F.expr(f"rank * {shards} div n")
    first = F.expr(f"(shard * n + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "curve", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents as Parquet, a folder per shard and its rows by slot; doc_id must be unique.

    A large shard becomes several files of consecutive slots. Their statistics let readers skip files by any of the
    columns that the curve runs over.
    """
    rows = docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
