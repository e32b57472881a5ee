"""Approximate nearest neighbours by p-stable hashing with several probes per table.

Each table projects a vector on a few random directions and cuts them into steps; the step numbers name its bucket. A
query visits its own bucket and those that differ by one step in some directions, in the order of the squared distances to
the borders it has to cross, which is the order of estimated success. Buckets are split over several tasks, and only the
nearest rows of each task go on to the merge, so neither a full bucket nor a popular query makes a long task. All
distances are exact. Queries that find too few rows that way are compared with every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.components import stored
from fieldledger.llm.words import mix

TABLES = 6
DIRECTIONS = 6
PROBES = 90
#: Step width, in standard distances of a vector from the mean; the mean is taken from a sample of SAMPLE rows.
WIDTH = 2.0
SAMPLE = 1_000
SPLITS = 4


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


@dataclass
class Hashes:
    """Random directions of all tables, with the probes' steps."""

    dimensions: int
    width: float
    tables: int = TABLES
    directions: int = DIRECTIONS
    probes: int = PROBES

    def places(self, x: np.ndarray) -> np.ndarray:
        """Projections in steps: (rows, tables, directions)."""
        random = np.random.default_rng(11)
        lines = random.normal(size=(self.dimensions, self.tables * self.directions)) / self.width
        return (x @ lines + random.uniform(size=lines.shape[1])).reshape(len(x), self.tables, self.directions)

    def names(self, steps: np.ndarray) -> np.ndarray:
        """One number per bucket, from its step numbers in the last axis and its table in the axis ``1``."""
        name = np.broadcast_to(np.arange(self.tables, dtype=np.uint64).reshape(1, -1, *[1] * (steps.ndim - 3)), steps.shape[:-1])
        for k in range(self.directions):
            name = mix(name * np.uint64(3) + steps[..., k].astype(np.int64).view(np.uint64))
        return name.view(np.int64)

    def buckets(self, x: np.ndarray) -> np.ndarray:
        return self.names(np.floor(self.places(x)))

    def visited(self, x: np.ndarray) -> np.ndarray:
        """The buckets each query visits: (rows, tables, probes), likeliest first."""
        places = self.places(x)
        own = np.floor(places)
        part = places - own
        moves = np.array(list(product((-1, 0, 1), repeat=self.directions)))
        cost = np.stack([part**2, np.zeros_like(part), (1 - part)**2], axis=-1)
        total = sum(cost[:, :, k, moves[:, k] + 1] for k in range(self.directions))
        first = np.argsort(total, axis=-1, kind="stable")[..., :self.probes]
        return self.names(own[:, :, None, :] + moves[first])


def _bins(buckets: np.ndarray, split: np.ndarray | int, bins: int) -> np.ndarray:
    return (mix(buckets.view(np.uint64) + np.asarray(split).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)


def _indexed(hashes: Hashes, bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                buckets = hashes.buckets(_matrix(part.column("vector")))
                split = np.arange(part.num_rows) % SPLITS
                for t in range(hashes.tables):
                    b = np.ascontiguousarray(buckets[:, t])
                    yield pa.RecordBatch.from_arrays([pa.array(_bins(b, split, bins)), pa.array(np.full(len(b), t)), pa.array(b), part.column("ids"),
                                                      part.column("vector")], ["bin", "turn", "bucket", "ids", "vector"])
    return run


def _asked(hashes: Hashes, bins: int, everywhere: bool):
    """A row for each query and bin that it visits; with ``everywhere`` all bins, and no buckets to choose rows by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                if everywhere:
                    found = {b: None for b in range(bins)}
                else:
                    visited = np.unique(hashes.visited(_matrix(row.column("vector"))))
                    at = [_bins(visited, s, bins) for s in range(SPLITS)]
                    found = {b: np.unique(np.concatenate([visited[a == b] for a in at])) for b in np.unique(np.concatenate(at)).tolist()}
                n = len(found)
                same = pa.array(np.zeros(n, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), row.column("query_id").take(same), row.column("vector").take(same),
                     pa.array(list(found.values()), pa.list_(pa.int64()))], ["bin", "query_id", "vector", "buckets"])
    return run


def _compared(k: int):
    def nearest(query: np.ndarray, rows: np.ndarray, low: np.ndarray, x: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rough = squares[rows] - 2 * (x[rows] @ query)
        keep = 2 * k + 2
        if len(rows) > keep:
            # Rows as near as the last one kept stay too, so that ties are settled below.
            rows = rows[rough <= np.partition(rough, keep)[keep] + 1e-9 * (1 + abs(rough).max())]
        exact = np.sqrt(((x[rows] - query)**2).sum(axis=1))
        order = np.lexsort((low[rows], exact))[:k + 1]
        return rows[order], exact[order]

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if index.num_rows and queries.num_rows:
            index = index.combine_chunks().sort_by("bucket")
            x, bucket = _matrix(index["vector"]), index["bucket"].to_numpy()
            squares, ids = (x**2).sum(axis=1), index["ids"].to_pylist()
            low = np.array([min(i) for i in ids])
            for query_id, query, buckets in zip(queries["query_id"].to_pylist(), _matrix(queries["vector"]), queries["buckets"].to_pylist()):
                if buckets is None:
                    rows = np.arange(len(x))
                else:
                    a, b = np.searchsorted(bucket, buckets), np.searchsorted(bucket, buckets, side="right")
                    rows = np.concatenate([np.arange(i, j) for i, j in zip(a, b)])
                if len(rows):
                    # A row that several tables found counts once.
                    rows = rows[np.unique(low[rows], return_index=True)[1]]
                    out += [(query_id, ids[r], d) for r, d in zip(*nearest(query, rows, low, x, squares))]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "ids": pa.array(columns[1], pa.list_(pa.int64())),
                         "score": pa.array(columns[2], pa.float64())})
    return run


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query: vectors (vec_id, embedding) -> (query_id, rank, vec_id, score).

    ``is_query`` is a condition on vec_id. ``score`` is the Euclidean distance in double precision; ties go to the smaller
    vec_id. A query is never its own neighbour, but an equal vector of another id is one. Vectors that are null, zero, hold
    null or non-finite components, or have another length than most take no part, nor do rows without a vec_id. vec_id
    must be unique. An empty table gives an empty result; other columns are ignored.
    """
    vector = F.col("embedding")
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) | ~F.exists(vector, lambda v: v != 0)
    valid = vectors.where("vec_id is not null and embedding is not null").where(~bad).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    valid = valid.where(F.size("vector") == (sizes["size"] if sizes else 0))
    sample = np.array([r[0] for r in valid.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE).collect()], float)
    spread = float(np.sqrt(((sample - sample.mean(axis=0))**2).sum(axis=1).mean())) if len(sample) else 1.0
    hashes = Hashes(sizes["size"] if sizes else 1, WIDTH * (spread or 1.0))
    bins = int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Of equal vectors only the k + 1 smallest ids can be among anyone's neighbours.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = (valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    kind = valid.schema["vector"].dataType.simpleString()
    index = stored(spark, rows.mapInArrow(_indexed(hashes, bins), f"bin long, turn long, bucket long, ids array<long>, vector {kind}"), "index")
    queries = valid.where(is_query).withColumnRenamed("vec_id", "query_id")

    def search(queries: DataFrame, index: DataFrame, everywhere: bool) -> DataFrame:
        asked = queries.mapInArrow(_asked(hashes, bins, everywhere), f"bin long, query_id long, vector {kind}, buckets array<long>")
        found = index.groupBy("bin").cogroup(asked.groupBy("bin")).applyInArrow(_compared(k), "query_id long, ids array<long>, score double")
        found = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("query_id != vec_id").distinct()
        best = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return stored(spark, found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                      .select("query_id", "rank", "vec_id", "score"), "neighbours")

    found = search(queries, index, everywhere=False)
    enough = found.where(F.col("rank") == k).select("query_id")
    few = stored(spark, queries.join(enough, "query_id", "left_anti"), "few")
    if few.isEmpty():
        return found
    return found.join(enough, "query_id", "left_semi").union(search(few, index.where("turn = 0"), everywhere=True))
