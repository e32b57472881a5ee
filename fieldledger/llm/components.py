"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import run_folder


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so that a lost executor loses no finished step."""
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: links (a, b) -> (id, component_id), one row per id in a link.

    Each round points every id to the smallest id among itself and its neighbours and replaces links by links between
    those, so stars vanish in one round and long chains shrink by a constant factor. Only the number of links left
    comes to the driver. No links give an empty result.
    """
    links = stored(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        label = stored(spark, both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                       .select("id", F.least("id", "low").alias("label")), "labels")
        found = label.select("id", F.col("label").alias("component_id")) if found is None else (
            found.join(label.select(F.col("id").alias("component_id"), "label"), "component_id", "left")
            .select("id", F.coalesce("label", "component_id").alias("component_id")))
        found = stored(spark, found, "components")
        links = (links.join(label.select(F.col("id").alias("a"), F.col("label").alias("la")), "a")
                 .join(label.select(F.col("id").alias("b"), F.col("label").alias("lb")), "b")
                 .where("la != lb").select(F.greatest("la", "lb").alias("a"), F.least("la", "lb").alias("b")).distinct())
        links = stored(spark, links, "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")) if found is None else found
