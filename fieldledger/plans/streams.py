"""Streaming queries run to the end of the stored input.

Each call consumes the table as a stream into a fresh state folder under the
shared root and returns the maintained table once everything available has
been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.config import prepare_session, run_folder
from fieldledger.streaming import jobs


def _kept(spark: SparkSession, root: str, kept: jobs.KeptTable, name: str) -> DataFrame:
    state = run_folder(prepare_session(spark), name)
    jobs.keep_current(spark, root, kept, state)
    return jobs.current(spark, kept, state)


def stream_dedupe_reports(spark: SparkSession, root: str) -> DataFrame:
    return _kept(spark, root, jobs.UNIQUE_REPORTS, "stream_dedupe")


def stream_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return _kept(spark, root, jobs.DAILY_VOLUME, "stream_volume")


def stream_event_flags(spark: SparkSession, root: str) -> DataFrame:
    return _kept(spark, root, jobs.EVENT_FLAGS, "stream_flags")


def stream_worker_month_counts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.worker_month_board(_kept(spark, root, jobs.SENDER_MONTHS, "stream_sender_month"))


def stream_call_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.hourly_event_board(_kept(spark, root, jobs.HOURLY_EVENTS, "stream_hourly_events"))


def stream_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    state = run_folder(prepare_session(spark), "stream_surveys")
    jobs.keep_survey_responses(spark, root, state)
    return jobs.current(spark, jobs.SURVEY_RESPONSES, state)


def stream_enrich_reports(spark: SparkSession, root: str) -> DataFrame:
    state = run_folder(prepare_session(spark), "stream_enrich")
    jobs.keep_enriched_reports(spark, root, state)
    return jobs.enriched_now(spark, state)
