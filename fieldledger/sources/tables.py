"""Scans of the stored tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of files).
Reading with the declared schema keeps types stable and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Columns that are folders of a partitioned table come last when read.
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name)).select(*TABLES[name].names)


def scan_raw_reports(spark: SparkSession, root: str) -> DataFrame:
    """Raw text-message reports, one row per message received."""
    return read_table(spark, root, "rawmessages")


def scan_call_events(spark: SparkSession, root: str) -> DataFrame:
    """The call-center event log, nested record included."""
    return read_table(spark, root, "call_events")


def scan_legacy_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_messages")


def scan_survey_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_pages")


def scan_call_queues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_queues")
