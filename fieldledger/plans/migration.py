"""Legacy-collection migrations: event backfill and service-date repair."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import measured_bytes, prepare_session, run_folder
from fieldledger.operators import cleaning, migration
from fieldledger.schemas import CALL_EVENT, RAW_REPORT
from fieldledger.sinks.files import materialize
from fieldledger.sources.tables import scan_call_events, scan_legacy_messages, scan_raw_reports

log = logging.getLogger(__name__)


def absent(candidates: DataFrame, keys: Sequence[str], keep: Sequence[str], existing: DataFrame,
           existing_keys: Sequence[str], folder: str) -> DataFrame:
    """One candidate per key that ``existing`` lacks, written to ``folder``: what an insert adds."""
    unique = materialize(migration.one_per_key(candidates, keys, keep), f"{folder}/candidates")
    size = measured_bytes(unique.drop("row"))
    return materialize(migration.absent_rows(unique, existing, existing_keys, size), f"{folder}/staged")


NEW_EVENT_COLUMNS = ("event", "event_time", "record_id", "senderPhone", "timestamp", "ogServiceDate",
                     "patientName", "patientPhone", "code", "updates_code")
ENTRY_FIELDS = tuple(f"originalEntry.{c}" for c in RAW_REPORT.names)


def legacy_event_candidates(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return migration.legacy_event_candidates(scan_legacy_messages(spark, root))


def migrate_events_job(spark: SparkSession, root: str, log_table: str | None = None) -> DataFrame:
    """Insert legacy call outcomes into the event log, skipping known keys.

    ``log_table`` is the event-log folder to append to; without one the
    stored log stays as it is and the new rows go to a folder of this run.
    They are first staged and then appended, so existing log rows never
    change and a rerun finds their keys and inserts nothing. Returns the
    inserted rows.
    """
    prepare_session(spark)
    work = run_folder(spark, "migrate_events")
    event_log = scan_call_events(spark, root) if log_table is None else spark.read.schema(CALL_EVENT).parquet(log_table)
    candidates = migration.legacy_event_candidates(scan_legacy_messages(spark, root))
    submitted = candidates.count()
    staged = absent(candidates, migration.CANDIDATE_KEY, NEW_EVENT_COLUMNS, event_log, migration.EVENT_KEY, work)
    migration.as_log_rows(staged).write.mode("append").parquet(log_table or f"{work}/call_events")
    log.info("event migration: %s candidates submitted", submitted)
    return staged.select(*NEW_EVENT_COLUMNS)


def import_legacy_reports_job(spark: SparkSession, root: str, history_table: str | None = None,
                              key: Sequence[str] = ENTRY_FIELDS) -> DataFrame:
    """Add the reports of the old message collection to the raw message history.

    ``key`` names the fields of a legacy message, dotted for nested ones, that
    tell whether the history has it. New rows are appended to the folder
    ``history_table`` in its own layout; without one they go to a folder of
    this run. A rerun inserts nothing again. Returns the inserted rows.
    """
    prepare_session(spark)
    work = run_folder(spark, "import_reports")
    history = scan_raw_reports(spark, root) if history_table is None else \
        spark.read.schema(RAW_REPORT).parquet(history_table)
    legacy = scan_legacy_messages(spark, root)
    # A key field's last name is its column in the history.
    staged = absent(legacy, key, ENTRY_FIELDS, history, [path.split(".")[-1] for path in key], work)
    staged.write.mode("append").parquet(history_table or f"{work}/rawmessages")
    log.info("report import: %s messages submitted", legacy.count())
    return staged


def code_corrections_job(spark: SparkSession, root: str, out_table: str | None = None) -> DataFrame:
    """Write a new version of the unique-report table in which the codes that
    call staff corrected replace the reported ones; every other column and
    row stays. Returns each report's old and new code."""
    prepare_session(spark)
    work = run_folder(spark, "code_corrections")
    unique = cleaning.dedupe_reports(cleaning.normalize_reports(scan_raw_reports(spark, root)))
    updated = migration.update_by_key(unique.withColumn("old_code", F.col("code")),
                                      migration.code_corrections(scan_call_events(spark, root)), "_id", "code")
    staged = materialize(updated, f"{work}/staged")
    staged.drop("old_code").write.mode("overwrite").parquet(out_table or f"{work}/reports")
    return staged.select("_id", "old_code", "code", (~F.col("code").eqNullSafe(F.col("old_code"))).alias("corrected"))


def backfill_dates_job(spark: SparkSession, root: str, out_table: str | None = None) -> DataFrame:
    """Re-derive every legacy message's service date and write a new version
    of the collection with only that column replaced; the input is never
    overwritten. Returns the per-message old and new values."""
    prepare_session(spark)
    legacy = scan_legacy_messages(spark, root)
    staged = migration.with_backfilled_date(legacy, "__new")
    version = staged.select(*[F.col("__new").alias(c) if c == "serviceDate" else F.col(c) for c in legacy.columns])
    version.write.mode("overwrite").parquet(out_table or f"{run_folder(spark, 'legacy_messages')}/legacy_messages")
    return migration.backfill_service_dates(legacy)


def parse_date_or_keep(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return migration.parse_date_or_keep(scan_legacy_messages(spark, root))
