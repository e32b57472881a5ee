"""Queries auditing the roster, end-date and number-change spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import prepare_session, shared_root
from fieldledger.operators import dimensions, enrichment
from fieldledger.sources import snapshots
from fieldledger.sources.tables import read_table


def _with_checkpoints(spark: SparkSession) -> None:
    prepare_session(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def number_change_chains(spark: SparkSession, root: str) -> DataFrame:
    _with_checkpoints(spark)
    crosswalk = enrichment.reduce_crosswalk(snapshots.load_crosswalk(spark, root))
    return dimensions.follow_chains(crosswalk)


def worker_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Numbers linked by number changes, grouped under their smallest number."""
    _with_checkpoints(spark)
    snaps = snapshots.newest_snapshots(spark, root, ("chw_roster", "number_changes"))
    roster = snaps["chw_roster"].rows.where(F.col("z08_2").isNotNull()).select(F.col("z08_2").alias("node"))
    changes = snaps["number_changes"].rows
    edges = changes.where(F.col("old_number").isNotNull() & F.col("last_number").isNotNull()).select(
        F.col("old_number").alias("src"), F.col("last_number").alias("dst"))
    ends = changes.select(F.col("old_number").alias("node")).unionByName(
        changes.select(F.col("last_number").alias("node"))).where(F.col("node").isNotNull())
    nodes = roster.unionByName(ends).distinct()
    labels = dimensions.connected_groups(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    rostered = roster.distinct().withColumn("rostered", F.lit(True))
    out = labels.join(sizes, "label").join(rostered, "node", "left")
    return out.select(F.col("node").cast("string").alias("number"), F.col("label").cast("string").alias("group_id"),
                      "group_size", F.coalesce("rostered", F.lit(False)).alias("rostered"))


def roster_history(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return dimensions.roster_history(read_table(spark, root, "chw_roster"))


def roster_file_changes(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return dimensions.roster_file_changes(read_table(spark, root, "chw_roster"))


def end_date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return dimensions.end_date_conflicts(snapshots.newest_snapshot(spark, root, "end_dates").rows)


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return dimensions.crosswalk_conflicts(snapshots.newest_snapshot(spark, root, "number_changes").rows)
