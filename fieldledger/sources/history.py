"""The report history kept by content id, for jobs that run again and again over all of it.

Two tables, split into buckets by ``_id``: the unique reports of every batch added, with the typed date already parsed,
and the call flags of every batch of events. Removing repeated reports and attaching flags then work bucket by bucket,
without moving the history over the network; only new rows are ever shuffled, once, when they are added.

Adding rows twice changes nothing, since readers keep the first copy of a report and any flag that was ever set. So a
batch may be added again after a stop, and a new message may repeat an old one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import EVENT_NAMES, history_buckets
from fieldledger.functions.dates import with_day_first_date
from fieldledger.operators import cleaning, enrichment
from fieldledger.schemas import REPORT_RECORD

LAYOUTS = {
    "reports": ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in REPORT_RECORD], f"{enrichment.TYPED_DATE} date"]),
    "call_flags": ", ".join(["_id string", *[f"{name} boolean" for name in EVENT_NAMES]]),
}


def _table(spark: SparkSession, folder: str, name: str) -> str:
    """Declare one of the tables over its files and return its name. The number of buckets is part of the path,
    since files written for one number cannot be read for another."""
    buckets = history_buckets(spark)
    path = f"{folder.rstrip('/')}/{name}-{buckets}"
    table = f"fieldledger_{name}_{hashlib.md5(path.encode()).hexdigest()}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LAYOUTS[name]}) USING parquet CLUSTERED BY (_id) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    return table


def _add(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> None:
    table = _table(spark, folder, name)
    # Dealt like the buckets, so that each gets one more file.
    rows.select(*spark.table(table).columns).repartition(history_buckets(spark), "_id").write.insertInto(table)


def add_messages(spark: SparkSession, folder: str, raw: DataFrame) -> None:
    """Add raw messages as reports, one for each content id among them."""
    parsed = with_day_first_date(cleaning.normalize_reports(raw), "ogServiceDate", enrichment.TYPED_DATE)
    _add(spark, folder, "reports", cleaning.dedupe_reports(parsed))


def add_events(spark: SparkSession, folder: str, events: DataFrame) -> None:
    """Add the call flags that events set."""
    _add(spark, folder, "call_flags", enrichment.event_flags(events))


def unique_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report once, as its first copy, with the typed date parsed."""
    return cleaning.dedupe_reports(spark.table(_table(spark, folder, "reports")))


def call_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per report id with a call event, whether each kind of event happened."""
    flags = spark.table(_table(spark, folder, "call_flags"))
    return flags.groupBy("_id").agg(*[F.bool_or(n).alias(n) for n in EVENT_NAMES])
