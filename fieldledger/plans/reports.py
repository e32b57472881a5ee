"""Queries over the reports: normalization, snapshots, enrichment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import (EVENT_NAMES, bounded_broadcast, enriched_table, export_folder, history_folder, measured_bytes, ntz,
                                prepare_session, run_folder, spread)
from fieldledger.functions.dates import with_day_first_date
from fieldledger.functions.pseudonyms import keyed_stand_in
from fieldledger.operators import cleaning, enrichment
from fieldledger.sinks.files import export_csv, materialize
from fieldledger.sources import history, snapshots
from fieldledger.sources.tables import scan_call_events, scan_raw_reports


@dataclass(frozen=True)
class EnrichmentInputs:
    raw: DataFrame
    events: DataFrame
    roster: DataFrame
    end_dates: DataFrame
    crosswalk: DataFrame
    roster_bytes: int
    end_bytes: int
    crosswalk_bytes: int


def enrichment_inputs(spark: SparkSession, root: str, known_before: dt.datetime | None = None) -> EnrichmentInputs:
    """The tables enrichment reads, optionally only what had arrived before a time."""
    prepare_session(spark)
    snaps = snapshots.newest_snapshots(spark, root, before=known_before)
    raw = scan_raw_reports(spark, root)
    if known_before is not None:
        raw = raw.where(F.col("Report_Date") < ntz(known_before))
    roster, ends, cw = snaps["chw_roster"], snaps["end_dates"], snaps["number_changes"]
    return EnrichmentInputs(
        raw=raw, events=scan_call_events(spark, root),
        roster=snapshots.roster_columns(roster.rows), end_dates=snapshots.end_date_columns(ends.rows),
        crosswalk=snapshots.crosswalk_columns(cw.rows),
        roster_bytes=roster.size, end_bytes=ends.size, crosswalk_bytes=cw.size)


def normalize_reports(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return cleaning.normalize_reports(scan_raw_reports(spark, root))


def dedupe_reports(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_reports(normalize_reports(spark, root))


def latest_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return snapshots.latest_snapshot_files(spark, root)


def load_roster(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return snapshots.load_roster(spark, root)


def roster_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Newest-file roster rows whose training date is present but unreadable."""
    prepare_session(spark)
    return snapshots.roster_quarantine(spark, root)


def load_end_dates(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return snapshots.load_end_dates(spark, root)


def load_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return snapshots.load_crosswalk(spark, root)


def translate_sender_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each unique report's sender mapped one hop to its payment number."""
    inp = enrichment_inputs(spark, root)
    unique = cleaning.dedupe_reports(cleaning.normalize_reports(inp.raw)).select("_id", "senderPhone")
    cw = enrichment.reduce_crosswalk(inp.crosswalk)
    return enrichment.translate_keys(unique, cw, "senderPhone", "paymentPhone", inp.crosswalk_bytes,
                                     flag="translated")


def translated_roster(spark: SparkSession, root: str) -> DataFrame:
    inp = enrichment_inputs(spark, root)
    return enrichment.translated_roster(inp.roster, enrichment.reduce_crosswalk(inp.crosswalk), inp.crosswalk_bytes)


def latest_end_dates(spark: SparkSession, root: str) -> DataFrame:
    inp = enrichment_inputs(spark, root)
    return enrichment.latest_end_dates(inp.end_dates, enrichment.reduce_crosswalk(inp.crosswalk),
                                       inp.crosswalk_bytes)


def enriched_reports(spark: SparkSession, root: str, keep_status: bool = False,
                     known_before: dt.datetime | None = None) -> DataFrame:
    """The enriched report table; ``keep_status`` adds the date-repair status,
    ``known_before`` leaves out messages and files that arrived later."""
    inp = enrichment_inputs(spark, root, known_before)
    kept = history_folder(spark)
    flags = None if kept is None else history.call_flags(spark, kept)
    return enriched_from(inp, unique_reports(spark, inp, known_before), flags=flags, keep_status=keep_status)


def unique_reports(spark: SparkSession, inp: EnrichmentInputs, known_before: dt.datetime | None = None) -> DataFrame:
    """Every report once with its typed date parsed, from the history by content id if the session names one."""
    kept = history_folder(spark)
    if kept is None:
        return cleaning.dedupe_reports(_with_typed_date(inp.raw))
    unique = history.unique_reports(spark, kept)
    return unique if known_before is None else unique.where(F.col("timestamp") < ntz(known_before))


def _with_typed_date(raw: DataFrame) -> DataFrame:
    # Parsing hand-typed dates is most of the work, so all cores take part in it.
    dealt = spread(raw, "Report_Date", "Patient_Phone_Number")
    return with_day_first_date(cleaning.normalize_reports(dealt), "ogServiceDate", enrichment.TYPED_DATE)


def enriched_from(inp: EnrichmentInputs, unique: DataFrame, flags: DataFrame | None = None, keep_status: bool = False) -> DataFrame:
    """Unique reports enriched with the given inputs, with call flags from ``flags`` or else from the inputs' events."""
    return enrichment.enrich_reports(unique, inp.roster, inp.end_dates, inp.crosswalk, inp.events, flags=flags,
                                     roster_bytes=inp.roster_bytes, end_bytes=inp.end_bytes,
                                     crosswalk_bytes=inp.crosswalk_bytes, keep_status=keep_status)


def enrich_reports(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the enriched report table and return it as stored.

    With ``spark.fieldledger.enriched`` set to the folder ``table``, the
    payment, call-queue and survey jobs start from it, so one scheduled run
    enriches once for all three.
    """
    prepare_session(spark)
    return materialize(enriched_reports(spark, root), table or f"{run_folder(spark, 'enriched')}/reports")


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The enriched reports a job starts from: the stored table if the session names one."""
    table = enriched_table(prepare_session(spark))
    return enriched_reports(spark, root) if table is None else spark.read.parquet(table)


def recent_reports(spark: SparkSession, root: str, since: dt.datetime) -> DataFrame:
    """The enriched reports first received after ``since``, without enriching the others.

    Of older messages only the content ids are computed, and only those seen
    again since are kept, to tell re-sends from new reports. Of the event log
    only events of the recent reports are aggregated. The result is written,
    since counting, ranking and picking each read it.
    """
    work = run_folder(spark, "recent")
    if enriched_table(spark):
        return current_reports(spark, root).where(F.col("timestamp") > ntz(since))
    if history_folder(spark):
        return materialize(enriched_reports(spark, root).where(F.col("timestamp") > ntz(since)), f"{work}/enriched")
    inp = enrichment_inputs(spark, root)
    recent = materialize(cleaning.dedupe_reports(_with_typed_date(inp.raw.where(F.col("Report_Date") > ntz(since)))),
                         f"{work}/reports")
    size = measured_bytes(recent.select("_id"))
    earlier = cleaning.normalize_reports(inp.raw.where(F.col("Report_Date") <= ntz(since)))
    ids = bounded_broadcast(recent.select("_id"), size)
    events = inp.events.join(ids, inp.events["record._id"] == ids["_id"], "left_semi")
    enriched = enriched_from(inp, cleaning.first_received(recent, earlier, size), flags=enrichment.event_flags(events))
    return materialize(enriched, f"{work}/enriched")


def store_history(spark: SparkSession, root: str, folder: str) -> None:
    """Add all stored messages and events to the history by content id at ``folder``."""
    prepare_session(spark)
    history.add_messages(spark, folder, scan_raw_reports(spark, root))
    history.add_events(spark, folder, scan_call_events(spark, root))


def research_export_job(spark: SparkSession, root: str, secret: str = "change-me") -> DataFrame:
    """The reports for researchers, without names and phone numbers, exported as ``research``.

    Equal numbers get equal stand-ins, which depend on ``secret``, so visits of
    one patient or worker can be linked but not traced back. A code that is
    not a single letter may be typed text that names someone, and is left out.
    """
    reports = current_reports(spark, root)
    stand_in = lambda column: keyed_stand_in(column, secret)
    phone = F.when(F.col("patientPhone") != "", F.col("patientPhone"))
    rows = reports.select(
        stand_in(F.col("_id")).alias("report_id"), stand_in(F.col("paymentPhone")).alias("worker_id"),
        stand_in(F.col("phone_ps").cast("string")).alias("supervisor_id"), stand_in(phone).alias("patient_id"),
        F.when(F.col("code").rlike(r"^[A-Z]\z"), F.col("code")).alias("code"), "treat", "chw_district", "training_date", "serviceDate",
        F.to_date("timestamp").alias("reported_on"), "training", "invalid", *EVENT_NAMES)
    stored = materialize(rows, f"{run_folder(spark, 'research')}/reports")
    export_csv(stored, export_folder(spark), "research", compression="gzip")
    return stored


def enrich_stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The enriched reports from a history kept by content id, which is joined without a shuffle."""
    folder = f"{run_folder(spark, 'history')}"
    store_history(spark, root, folder)
    return enriched_from(enrichment_inputs(spark, root), history.unique_reports(spark, folder), flags=history.call_flags(spark, folder))


def repair_service_date(spark: SparkSession, root: str) -> DataFrame:
    """Per unique report: typed date, report time, training day, repaired date and status."""
    return enriched_reports(spark, root, keep_status=True).select(
        "_id", "ogServiceDate", "timestamp", "training_date", "serviceDate", F.col("date_status").alias("status"))


def apply_event_flags(spark: SparkSession, root: str, names: Sequence[str] = EVENT_NAMES) -> DataFrame:
    """Per unique report, whether the event log has each of the named events."""
    prepare_session(spark)
    unique = dedupe_reports(spark, root).select("_id")
    return enrichment.apply_event_flags(unique, scan_call_events(spark, root), names)


def unknown_sender_reports(spark: SparkSession, root: str) -> DataFrame:
    """Payment numbers that send reports but are not on the roster."""
    enriched = enriched_reports(spark, root)
    roster = translated_roster(spark, root).select(F.col("reporting_number").alias("paymentPhone"))
    unknown = enriched.join(roster, "paymentPhone", "left_anti")
    return unknown.groupBy("paymentPhone").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("senderPhone").alias("senders"),
        F.min("timestamp").alias("first_report"), F.max("timestamp").alias("last_report"))
