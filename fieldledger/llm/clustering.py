"""K-means of vectors with small integer components, by lookup tables in place of arithmetic on every vector.

A round tabulates, for each dimension, the squared difference between every integer that occurs and every centroid; the
distances of a vector are then gathers from these tables and sums. Integers keep all of it exact, so the result does not
depend on how the rows are spread over tasks. Centroids (clusters x dimensions numbers) are all that the driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.components import stored

#: Beyond this size of a component, squared distances over 64 dimensions no longer fit 64 bits.
LARGEST = 2**27
#: Rows whose tables are built at a time.
SLICE = 4096


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, x): floor(scale * component) of the vectors that have exactly so many finite components."""
    x = F.col("embedding")
    whole = vectors.where("vec_id is not null").where(F.size(x) == dimensions).where(
        ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) >= LARGEST / scale)))
    return whole.select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first among equally near ones, and its squared distance."""
    total = np.zeros((len(x), len(centroids)), np.int64)
    for values, places in zip(x.T, centroids.T):
        occurring, row = np.unique(values, return_inverse=True)
        total += ((occurring[:, None] - places)**2)[row]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(x)), cluster]


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                cluster, distance = nearest(_matrix(part.column("x")), centroids)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
    return run


def _summed(centroids: np.ndarray):
    """One row per cluster and task: how many vectors it got there, and their componentwise sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                x = _matrix(batch.slice(first, SLICE).column("x"))
                cluster, _ = nearest(x, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, x)
        met = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(count[met]), pa.array(total[met].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "count", "total"])
    return run


def clustered(spark: SparkSession, vectors: DataFrame, start_order: Column, clusters: int = 40, rounds: int = 5,
              dimensions: int = 64, scale: int = 256) -> DataFrame:
    """The cluster of each vector: vectors (vec_id, embedding) -> (vec_id, cluster, distance, cluster_inertia, inertia, centroid).

    Components x become floor(scale * x). Centroids start as the first ``clusters`` vectors by ``start_order`` (fewer if
    there are fewer, ties by vec_id and vector) and move ``rounds`` times to floor(mean) of their vectors; those without
    any stay. ``distance`` is squared; the inertias are its sums over the cluster and over all.

    Null vectors, those of another length, and those with null or non-finite components take no part, nor do components so
    large (half a million at these settings) that no 64-bit distance exists. Repeated rows each count. No vectors give an
    empty result; other columns are ignored.
    """
    x = stored(spark, integer_vectors(vectors, dimensions, scale), "integer-vectors")
    first = x.orderBy(start_order, "vec_id", "x").limit(clusters).select("x").collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if first else 0):
        parts = x.mapInArrow(_summed(centroids), "cluster int, count long, total array<long>")
        sums = (parts.select("cluster", "count", F.posexplode("total").alias("dimension", "part")).groupBy("cluster", "dimension")
                .agg(F.sum("count").alias("count"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
        for r in sums.collect():
            centroids[r.cluster, r.dimension] = int(r.total) // r["count"]
    if not first:
        centroids = np.zeros((1, dimensions), np.int64)
    found = stored(spark, x.mapInArrow(_assigned(centroids), f"vec_id {x.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("part"))
    totals = {r.cluster: int(r.part) for r in inertia.collect()}
    about = spark.createDataFrame([(c, part, sum(totals.values()), centroids[c].tolist()) for c, part in totals.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster, so small at any number of vectors.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
