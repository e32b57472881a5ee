"""The call-queue table: one folder per district."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

QUEUE_COLUMNS = ("position", "_id", "payload", "queued_at", "chw_district")
QUEUE_LAYOUT = "position long, _id string, payload string, queued_at timestamp_ntz, chw_district string"


def write_district_queues(batch: DataFrame, table: str, replaced: DataFrame | None = None) -> None:
    """Replace, as a whole, the queue of every district present in ``batch``
    and of every ``chw_district`` of ``replaced``, which end up empty if the batch has nothing for them.

    The table is partitioned by district and written with dynamic partition
    overwrite, so other districts keep their folders and entries. That mode
    leaves a folder alone for which no rows come, so a queue of ``replaced`` gets
    one row without a position, which readers skip. Folders are named after
    the district behind a fixed letter: an empty name stays a name.

    Rows are range-partitioned by (district, position), so a large district is
    written by several tasks as files of consecutive positions rather than by
    one task.
    """
    rows = batch.select(*QUEUE_COLUMNS)
    if replaced is not None:
        named = replaced.select("chw_district").distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    (rows.withColumn("queue", F.concat(F.lit("q"), "chw_district"))
     .repartitionByRange("queue", "position").sortWithinPartitions("queue", "position")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("queue").parquet(table))


def read_district_queues(spark: SparkSession, table: str) -> DataFrame:
    """All queued entries of the table."""
    return spark.read.schema(QUEUE_LAYOUT).parquet(table).where(F.col("position").isNotNull()).select(*QUEUE_COLUMNS)


def log_queue_sizes(batch: DataFrame) -> None:
    for row in batch.groupBy("chw_district").agg(F.count(F.lit(1)).alias("n")).collect():
        log.info("loaded %s entries into queue %s", row["n"], row["chw_district"])
