"""Survey queries and the daily survey report export."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import AS_OF, SURVEY_FORM, SURVEY_REPORT_WEEKS, SURVEY_START, as_datetime, \
    export_folder, prepare_session, run_folder, survey_folder
from fieldledger.operators import payments, surveys
from fieldledger.operators.enrichment import ENRICHED_COLUMNS
from fieldledger.operators.migration import as_log_rows
from fieldledger.plans.migration import absent
from fieldledger.plans.reports import current_reports, enrich_reports, enriched_reports
from fieldledger.schemas import CALL_EVENT
from fieldledger.sinks.files import export_csv, materialize
from fieldledger.sources.survey_fetch import Fetch, fetch_since, numbered_pages
from fieldledger.sources.survey_landing import current_pages, land_pages, newest_pages
from fieldledger.sources.tables import scan_call_events, scan_survey_pages

log = logging.getLogger(__name__)

RECONCILE_COLUMNS = ("_id", "senderPhone", "paymentPhone", "patientName", "patientPhone", "code", "serviceDate",
                     "called_app", "called_typeform", "provided_care", "visitdate", "match_pass")


def ingest_survey_pages(spark: SparkSession, root: str, form: str = SURVEY_FORM,
                        as_of: dt.datetime | None = None) -> DataFrame:
    prepare_session(spark)
    return surveys.ingest_pages(current_pages(spark, root), form, as_datetime(as_of, AS_OF))


def failed_survey_pages(spark: SparkSession, root: str, form: str = SURVEY_FORM,
                        as_of: dt.datetime | None = None) -> DataFrame:
    prepare_session(spark)
    return surveys.failed_pages(current_pages(spark, root), form, as_datetime(as_of, AS_OF))


def clean_survey(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return surveys.clean_survey(ingest_survey_pages(spark, root, as_of=as_of))


def _inputs(spark, root, as_of, weeks):
    when = as_datetime(as_of, AS_OF)
    reports = surveys.filter_recent(enriched_reports(spark, root), when, weeks)
    clean = surveys.clean_survey(ingest_survey_pages(spark, root, as_of=when))
    return reports, clean


def reconciled(reports: DataFrame, clean: DataFrame) -> DataFrame:
    return surveys.reconcile(reports.withColumnRenamed("called", "called_app"), clean)


def reconcile_survey(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                     weeks: int = SURVEY_REPORT_WEEKS) -> DataFrame:
    reports, clean = _inputs(spark, root, as_of, weeks)
    return reconciled(reports, clean).select(*RECONCILE_COLUMNS)


def survey_orphans(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                   weeks: int = SURVEY_REPORT_WEEKS) -> DataFrame:
    reports, clean = _inputs(spark, root, as_of, weeks)
    return surveys.orphans(reports, clean).select(*surveys.CLEAN_COLUMNS)


EXPORT_COLUMNS = tuple(c if c != "called" else "called_app" for c in ENRICHED_COLUMNS if c != "_id") + (
    "called_typeform", "provided_care", "visitdate", "match_pass")


def survey_report_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                      weeks: int = SURVEY_REPORT_WEEKS, fetch: Fetch | None = None) -> DataFrame:
    """The daily survey report: reports lined up with survey answers in two
    passes, written as a CSV export stamped with ``as_of``; failed pages are
    kept aside. With ``fetch`` the survey is fetched first, else the pages
    that landed before are read."""
    prepare_session(spark)
    work = run_folder(spark, "survey_report")
    when = as_datetime(as_of, AS_OF)
    if fetch is None:
        pages = current_pages(spark, root)
    else:
        landing = survey_folder(spark) or f"{work}/survey_pages"
        land_pages(fetch_since(spark, fetch, SURVEY_START, when), landing)
        pages = newest_pages(spark, landing)
    surveys.failed_pages(pages, SURVEY_FORM, when).write.mode("overwrite").parquet(f"{work}/failed_pages")
    clean = materialize(surveys.clean_survey(surveys.ingest_pages(pages, SURVEY_FORM, when)), f"{work}/surveys")
    reports = surveys.filter_recent(current_reports(spark, root), when, weeks)
    rows = materialize(reconciled(reports, clean).select(*EXPORT_COLUMNS), f"{work}/matched")
    export_csv(rows, export_folder(spark), "report", when, compression="gzip")
    return rows


def conflicting_survey_answers(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return surveys.conflicting_answers(ingest_survey_pages(spark, root, as_of=as_of))


def survey_match_rates(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       weeks: int = SURVEY_REPORT_WEEKS) -> DataFrame:
    """Per payment number: reports, matches per pass and care denials."""
    m = reconcile_survey(spark, root, as_of, weeks)
    per_report = m.groupBy("paymentPhone", "_id").agg(
        F.bool_or(F.col("match_pass") == 1).alias("p1"), F.bool_or(F.col("match_pass") == 2).alias("p2"),
        F.bool_or(F.col("provided_care") == F.lit(False)).alias("denied"))
    agg = per_report.groupBy("paymentPhone").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("p1").alias("pass1"),
        F.count_if(F.col("p2") & ~F.col("p1")).alias("pass2_only"),
        F.count_if(F.coalesce(F.col("denied"), F.lit(False))).alias("care_denied"))
    matched = F.col("pass1") + F.col("pass2_only")
    return agg.withColumn("denial_share", F.when(matched > 0, F.col("care_denied").cast("double") / matched))


def survey_window_coverage(spark: SparkSession, root: str, start: dt.datetime = SURVEY_START,
                           form: str = SURVEY_FORM, as_of: dt.datetime | None = None) -> DataFrame:
    """Every weekly window since ``start``: pages fetched, failed, responses."""
    prepare_session(spark)
    when = as_datetime(as_of, AS_OF)
    pages = surveys.parse_pages(current_pages(spark, root).where(F.col("form_id") == form))
    windows = surveys.weekly_windows(spark, start, when)
    per_window = pages.groupBy(F.col("window_since").alias("since")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("reason").isNotNull()).alias("failed"))
    items = surveys.page_items(pages).select(F.col("window_since").alias("since"),
                                             F.col("item.token").alias("token"))
    responses = items.groupBy("since").agg(F.count_distinct("token").alias("responses"))
    out = windows.join(per_window, "since", "left").join(responses, "since", "left")
    return out.select("since", "until", F.coalesce("pages", F.lit(0)).alias("pages"),
                      F.coalesce("failed", F.lit(0)).alias("failed"),
                      F.coalesce("responses", F.lit(0)).alias("responses"),
                      (F.coalesce("pages", F.lit(0)) > F.coalesce("failed", F.lit(0))).alias("covered"))


def survey_fetch_job(spark: SparkSession, root: str, form: str = SURVEY_FORM, start: dt.datetime = SURVEY_START,
                     as_of: dt.datetime | None = None, fetch: Fetch | None = None,
                     landing: str | None = None) -> DataFrame:
    """Request every weekly window since ``start`` and land the pages received.

    ``fetch`` answers for one form and window; without it the pages stored in
    ``survey_pages`` answer again. Pages are added to the folder ``landing``,
    by default the session's, bodies included and in the layout of
    ``survey_pages``; a request that breaks off leaves one more page with the
    error as its body. Survey queries then read each window's newest whole
    fetch. Returns one row per landed page with its number within the window.
    """
    prepare_session(spark)
    windows = surveys.weekly_windows(spark, start, as_datetime(as_of, AS_OF))
    pages = surveys.replayed_pages(scan_survey_pages(spark, root), windows, form) if fetch is None \
        else numbered_pages(windows, fetch, form)
    staged = materialize(pages, f"{run_folder(spark, 'survey_fetch')}/pages")
    land_pages(staged, landing or survey_folder(spark) or f"{run_folder(spark, 'survey_landing')}/survey_pages")
    return surveys.landed_pages(staged)


def denied_paid_reports(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Reports in a completed pay period whose patient told the survey that no care was given."""
    when = as_datetime(as_of, AS_OF)
    enriched = enrich_reports(spark, root)
    clean = surveys.clean_survey(ingest_survey_pages(spark, root, as_of=when))
    matched = reconciled(surveys.filter_recent(enriched, when, SURVEY_REPORT_WEEKS), clean).where("match_pass > 0")
    denied = F.col("provided_care") == F.lit(False)
    answers = matched.groupBy("_id").agg(
        F.count_if(denied).alias("denials"), F.count_if(denied & (F.col("match_pass") == 1)).alias("dated_denials"),
        F.count_if(F.col("provided_care")).alias("confirmations")).where("denials > 0")
    return payments.paid_reports(enriched, when).select("_id", "paymentPhone", "serviceDate", "payment_due").join(
        answers, "_id")


def survey_orphan_suggestions(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                              weeks: int = SURVEY_REPORT_WEEKS) -> DataFrame:
    """For each survey answer without a report, the likeliest report and the field that differs."""
    when = as_datetime(as_of, AS_OF)
    work = run_folder(spark, "orphans")
    reports = surveys.filter_recent(enrich_reports(spark, root), when, weeks)
    clean = surveys.clean_survey(ingest_survey_pages(spark, root, as_of=when))
    return surveys.suggest_reports(materialize(surveys.orphans(reports, clean), f"{work}/orphans"), reports)


def survey_calls_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None, log_table: str | None = None) -> DataFrame:
    """Enter calls that only the survey knows of in the event log, so that those patients are not called again.

    ``log_table`` is the event-log folder to append to; without one the new
    rows go to a folder of this run. Reports that already have a called event
    there are skipped, so a rerun inserts nothing. Returns the inserted rows.
    """
    when, work = as_datetime(as_of, AS_OF), run_folder(prepare_session(spark), "survey_calls")
    responses = materialize(ingest_survey_pages(spark, root, as_of=when), f"{work}/responses")
    reports = surveys.filter_recent(current_reports(spark, root), when, SURVEY_REPORT_WEEKS)
    calls = surveys.survey_only_calls(reconciled(reports, surveys.clean_survey(responses)), responses)
    event_log = scan_call_events(spark, root) if log_table is None else spark.read.schema(CALL_EVENT).parquet(log_table)
    staged = absent(calls, ("event", "record_id"), calls.columns, event_log, ("event", "record._id"), work)
    as_log_rows(staged).write.mode("append").parquet(log_table or f"{work}/call_events")
    log.info("survey calls: %s events added", staged.count())
    return staged
