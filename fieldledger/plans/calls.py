"""Call-center queries and the scheduled call-queue run."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import (AS_OF, CALL_LOOKBACK_DAYS, CALL_TARGET, PRACTICE_DISTRICT, as_datetime, measured_bytes,
                                prepare_session, run_folder)
from fieldledger.functions.payload import to_queue_payload
from fieldledger.operators import calls
from fieldledger.plans.reports import current_reports, recent_reports
from fieldledger.sinks.files import materialize
from fieldledger.sinks.queues import log_queue_sizes, read_district_queues, write_district_queues
from fieldledger.sources.tables import read_table, scan_call_events, scan_call_queues

log = logging.getLogger(__name__)

PICK_COLUMNS = ("_id", "paymentPhone", "chw_district", "serviceDate", "position")
PRACTICE_COLUMNS = ("_id", "paymentPhone", "workerName", "training_date", "chw_district", "position")


def call_counts(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                lookback_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    when = as_datetime(as_of, AS_OF)
    return calls.call_counts(calls.filter_callable(callable_since(spark, root, when, lookback_days), when, lookback_days))


def callable_since(spark: SparkSession, root: str, as_of: dt.datetime, lookback_days: int) -> DataFrame:
    """The enriched reports that may still be callable. No visit is dated after its report arrived, so a report
    that was first received before the lookback is too old to call."""
    return recent_reports(spark, root, as_of - dt.timedelta(days=lookback_days))


def call_quotas(spark: SparkSession, root: str, as_of: dt.datetime | None = None, target: float = CALL_TARGET,
                lookback_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    return calls.call_quotas(call_counts(spark, root, as_of, lookback_days), target)


def queue_batch(enriched: DataFrame, as_of: dt.datetime, target: float, lookback_days: int) -> DataFrame:
    """Picked reports with district, position and queue payload."""
    recent = calls.filter_callable(enriched, as_of, lookback_days)
    quotas = calls.call_quotas(calls.call_counts(recent), target)
    picks = calls.shuffle_into_queues(calls.sample_to_quota(recent, quotas))
    return picks.withColumn("payload", to_queue_payload(enriched)).withColumn("queued_at", F.localtimestamp().cast(
        "timestamp_ntz"))


def call_queue_batch(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                     target: float = CALL_TARGET, lookback_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    when = as_of_value(as_of)
    return queue_batch(callable_since(spark, root, when, lookback_days), when, target, lookback_days)


def as_of_value(as_of) -> dt.datetime:
    return as_datetime(as_of, AS_OF)


def practice_batch(enriched: DataFrame) -> DataFrame:
    rows = calls.sample_n(calls.prepare_practice_rows(enriched))
    return rows.withColumn("payload", to_queue_payload(rows.drop("position"))).withColumn(
        "queued_at", F.localtimestamp().cast("timestamp_ntz"))


def practice_call_queue(spark: SparkSession, root: str, queue_table: str | None = None) -> DataFrame:
    """Replace the practice queue with a seeded random sample of training
    reports; the other queues of ``queue_table`` keep their entries."""
    prepare_session(spark)
    work = run_folder(spark, "practice_queue")
    return load_practice_queue(current_reports(spark, root), queue_table or queue_table_from(spark, root, work), work)


def load_practice_queue(enriched: DataFrame, table: str, work: str) -> DataFrame:
    practice = materialize(practice_batch(enriched), f"{work}/practice")
    named = practice.sparkSession.range(1).select(F.lit(PRACTICE_DISTRICT).alias("chw_district"))
    write_district_queues(practice, table, replaced=named)
    log_queue_sizes(practice)
    return practice.select(*PRACTICE_COLUMNS)


def queue_table_from(spark: SparkSession, root: str, work: str) -> str:
    """A queue table for this run, holding the stored queues as they are."""
    table = f"{work}/call_queues"
    current = scan_call_queues(spark, root).withColumn("_id", F.lit(None).cast("string"))
    write_district_queues(current, table)
    return table


def call_queue_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                   target: float = CALL_TARGET, lookback_days: int = CALL_LOOKBACK_DAYS,
                   queue_table: str | None = None) -> DataFrame:
    """The scheduled call-queue run.

    Picks recent uncalled reports per worker up to the quota, replaces the
    queue of each district among the picks, then replaces the practice queue
    with a fresh sample of training reports. Other queues keep their
    entries. Returns the picked reports with their queue positions.
    """
    prepare_session(spark)
    work = run_folder(spark, "call_queues")
    table = queue_table or queue_table_from(spark, root, work)
    batch = materialize(call_queue_batch(spark, root, as_of, target, lookback_days), f"{work}/batch")
    write_district_queues(batch, table)
    log_queue_sizes(batch)
    load_practice_queue(current_reports(spark, root), table, work)
    return batch.select(*PICK_COLUMNS)


def replace_district_queues(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                            target: float = CALL_TARGET, lookback_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    """Queue state after a run's batch is loaded into a copy of the stored queues."""
    prepare_session(spark)
    work = run_folder(spark, "queue_state")
    table = queue_table_from(spark, root, work)
    batch = materialize(call_queue_batch(spark, root, as_of, target, lookback_days), f"{work}/batch")
    write_district_queues(batch, table)
    state = read_district_queues(spark, table)
    new_districts = batch.select("chw_district").distinct()
    marked = state.join(new_districts.withColumn("__new", F.lit(True)), "chw_district", "left")
    return marked.select("chw_district", "position", "_id", "payload",
                         F.when(F.col("__new"), F.lit("new")).otherwise(F.lit("kept")).alias("source"))


def queue_cleanup_job(spark: SparkSession, root: str, queue_table: str | None = None) -> DataFrame:
    """Take reports that were called or refused since out of the waiting queues.

    Only queues with such entries are written again, without them; one that
    loses all its entries ends up empty. Without ``queue_table`` this happens
    in a copy of the stored queues. Returns the removed entries.
    """
    work = run_folder(prepare_session(spark), "queue_cleanup")
    table = queue_table or queue_table_from(spark, root, work)
    entries = materialize(calls.with_report_id(read_district_queues(spark, table)), f"{work}/entries")
    place = ["chw_district", "position", "queued_at"]
    settled = materialize(calls.settled_entries(entries, scan_call_events(spark, root), measured_bytes(entries.select("_id")))
                          .select(*place, "_id", "refused"), f"{work}/settled")
    touched = settled.select("chw_district").distinct()
    left = entries.join(touched, "chw_district", "left_semi").join(settled, place, "left_anti")
    write_district_queues(left, table, replaced=touched)
    for row in settled.groupBy("chw_district").count().collect():
        log.info("removed %s entries from queue %s", row["count"], row["chw_district"])
    return settled


def queue_sizes(spark: SparkSession, root: str, as_of: dt.datetime | None = None, target: float = CALL_TARGET,
                lookback_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    return calls.queue_sizes(call_queue_batch(spark, root, as_of, target, lookback_days))


def call_queue_picks(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                     target: float = CALL_TARGET, lookback_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    return call_queue_batch(spark, root, as_of, target, lookback_days).select(*PICK_COLUMNS)


def queue_consumption_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, how many entries staff consumed and how many a later run replaced first."""
    prepare_session(spark)
    return calls.queue_outcomes(read_table(spark, root, "queue_snapshots"))
