"""Streaming jobs that keep derived tables current as rows arrive.

Sources are file streams over the stored tables, read with their declared
schemas. Each micro-batch reduces its own rows and overwrites one folder named
by its id, so a batch that is replayed after a failure leaves the same files.
The table is the reduction of all folders, by the same aggregation as the batch
query, and so equals the batch result whatever the order of arrival. With
``once`` a job processes what is available and stops; otherwise it keeps running.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import EVENT_NAMES, SURVEY_FORM, UNKNOWN_EVENT_TIME, ntz
from fieldledger.functions.dates import month_start, with_day_first_date
from fieldledger.operators import cleaning, enrichment, surveys, volume
from fieldledger.schemas import CALL_EVENT, RAW_REPORT, TABLES
from fieldledger.sources import snapshots

FAR_FUTURE = dt.datetime(9999, 12, 31)


@dataclass(frozen=True)
class KeptTable:
    """``reduce`` turns a batch of ``source`` into rows of the table, ``merge`` the rows of all batches into the table."""

    source: str
    reduce: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def stream_source(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``<root>/<name>.parquet``, a file or a folder of files."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def _run(stream: DataFrame, fn: Callable[[DataFrame, int], None], state: str, once: bool) -> None:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", f"{state}/_checkpoint")
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()


def _write(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def keep_current(spark: SparkSession, root: str, kept: KeptTable, state: str, once: bool = True,
                 files_per_batch: int | None = None) -> None:
    """Run the stream that adds to ``<state>/table``."""
    _run(stream_source(spark, root, kept.source, files_per_batch),
         lambda batch, i: _write(kept.reduce(batch), f"{state}/table", i), state, once)


def current(spark: SparkSession, kept: KeptTable, state: str) -> DataFrame:
    """The table as of the batches written so far."""
    return kept.merge(spark.read.parquet(f"{state}/table").drop("batch"))


def _summed(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def event_flag_rows(events: DataFrame) -> DataFrame:
    names = list(EVENT_NAMES)
    last = F.max(F.when(F.col("event").isin(names), F.col("event_time")))
    return events.groupBy(F.col("record._id").alias("_id")).agg(
        *[F.bool_or(F.col("event") == F.lit(n)).alias(n) for n in names], last.alias("last_event_time"))


def merge_event_flags(flags: DataFrame) -> DataFrame:
    return flags.groupBy("_id").agg(*[F.bool_or(n).alias(n) for n in EVENT_NAMES],
                                    F.max("last_event_time").alias("last_event_time"))


def sender_month_ids(raw: DataFrame) -> DataFrame:
    return cleaning.normalize_reports(raw).groupBy(
        "senderPhone", month_start(F.to_date("timestamp")).alias("month"), "_id").agg(
        F.count(F.lit(1)).alias("messages"))


def worker_month_board(ids: DataFrame) -> DataFrame:
    return ids.groupBy("senderPhone", "month").agg(F.sum("messages").cast("long").alias("messages"),
                                                   F.count(F.lit(1)).alias("reports"))


def hourly_event_ids(events: DataFrame) -> DataFrame:
    known = events.where(F.col("event_time") != ntz(UNKNOWN_EVENT_TIME))
    return known.groupBy(F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz").alias("hour"), "event",
                         F.col("record._id").alias("_id")).agg(F.count(F.lit(1)).alias("events"))


def hourly_event_board(ids: DataFrame) -> DataFrame:
    return ids.groupBy("hour", "event").agg(F.sum("events").cast("long").alias("events"),
                                            F.count("_id").alias("reports"))


# The earliest copy of each report wins, also when it arrives after a later copy.
UNIQUE_REPORTS = KeptTable("rawmessages", lambda raw: cleaning.dedupe_reports(cleaning.normalize_reports(raw)),
                           cleaning.dedupe_reports)
DAILY_VOLUME = KeptTable("rawmessages", volume.daily_counts, _summed(["day"], "messages"))
EVENT_FLAGS = KeptTable("call_events", event_flag_rows, merge_event_flags)
# One row per (sender, month, id) with its messages; ``worker_month_board`` reads exact distinct counts from it.
SENDER_MONTHS = KeptTable("rawmessages", sender_month_ids, _summed(["senderPhone", "month", "_id"], "messages"))
# One row per (hour, event, report id) with its events, read through ``hourly_event_board``.
HOURLY_EVENTS = KeptTable("call_events", hourly_event_ids, _summed(["hour", "event", "_id"], "events"))
SURVEY_RESPONSES = KeptTable("survey_pages", lambda pages: surveys.ingest_pages(pages, SURVEY_FORM, FAR_FUTURE),
                             lambda rows: surveys.distinct_responses(rows).select(*surveys.RESPONSE_COLUMNS))


def keep_survey_responses(spark: SparkSession, root: str, state: str, once: bool = True,
                          files_per_batch: int | None = None) -> None:
    """Keep ``SURVEY_RESPONSES`` current; pages that cannot be used go to
    ``<state>/quarantine``, with their reason."""
    def run(batch: DataFrame, batch_id: int) -> None:
        _write(surveys.failed_pages(batch, SURVEY_FORM, FAR_FUTURE), f"{state}/quarantine", batch_id)
        _write(SURVEY_RESPONSES.reduce(batch), f"{state}/table", batch_id)

    _run(stream_source(spark, root, "survey_pages", files_per_batch), run, state, once)


def _tagged(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Raw messages and call events as one stream of tagged rows."""
    raw_side = raw.select(F.lit("raw").alias("kind"), F.struct(*raw.columns).alias("raw"),
                          F.lit(None).cast(CALL_EVENT).alias("ev"))
    ev_side = events.select(F.lit("event").alias("kind"), F.lit(None).cast(RAW_REPORT).alias("raw"),
                            F.struct(*events.columns).alias("ev"))
    return raw_side.unionByName(ev_side)


def enriched_now(spark: SparkSession, state: str) -> DataFrame:
    """The enriched table: per report, the row of the newest batch that enriched it."""
    newest = F.max_by(F.struct(*enrichment.ENRICHED_COLUMNS), "batch").alias("r")
    return spark.read.parquet(f"{state}/table").groupBy("_id").agg(newest).select("r.*")


def keep_enriched_reports(spark: SparkSession, root: str, state: str, once: bool = True,
                          files_per_batch: int | None = None) -> None:
    """Keep the enriched report table current as reports and events arrive.

    Each batch adds its messages to the unique reports and its events to the
    flags (also of reports not seen yet), then merges and enriches only the
    reports it touched. When a newer snapshot file has been uploaded, also
    under an old name, every report is enriched again.
    """
    reports, flags, files_used = f"{state}/unique_reports", f"{state}/event_flags", f"{state}/files_used"

    def run(batch: DataFrame, batch_id: int) -> None:
        raw = batch.where(F.col("kind") == "raw").select("raw.*")
        events = batch.where(F.col("kind") == "event").select("ev.*")
        _write(cleaning.dedupe_reports(with_day_first_date(
            cleaning.normalize_reports(raw), "ogServiceDate", enrichment.TYPED_DATE)), reports, batch_id)
        _write(event_flag_rows(events), flags, batch_id)
        snaps = snapshots.newest_snapshots(spark, root)
        files = "|".join(f"{name}={s.file_name}@{s.uploaded_at}" for name, s in sorted(snaps.items()))
        touched = spark.read.parquet(f"{reports}/batch={batch_id}").select("_id").unionByName(
            spark.read.parquet(f"{flags}/batch={batch_id}").select("_id"))

        def so_far(table: str) -> DataFrame:
            rows = spark.read.parquet(table).where(F.col("batch") <= batch_id).drop("batch")
            return rows.join(touched, "_id", "left_semi") if same_files else rows

        before = spark.read.text(files_used).where(F.col("batch") < batch_id) if batch_id else None
        same_files = before is not None and before.orderBy(F.desc("batch")).first()[0] == files
        roster, ends, changes = snaps["chw_roster"], snaps["end_dates"], snaps["number_changes"]
        rows = enrichment.enrich_reports(
            cleaning.dedupe_reports(so_far(reports)), snapshots.roster_columns(roster.rows),
            snapshots.end_date_columns(ends.rows), snapshots.crosswalk_columns(changes.rows), None,
            flags=merge_event_flags(so_far(flags)), roster_bytes=roster.size, end_bytes=ends.size, crosswalk_bytes=changes.size)
        spark.range(1).select(F.lit(files)).write.mode("overwrite").text(f"{files_used}/batch={batch_id}")
        _write(rows, f"{state}/table", batch_id)

    _run(_tagged(stream_source(spark, root, "rawmessages", files_per_batch),
                 stream_source(spark, root, "call_events", files_per_batch)), run, state, once)
