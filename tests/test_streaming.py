"""Streams fed in several files, in scrambled order, end equal to batch results."""

import os

import pytest
from pyspark.sql import functions as F

from fieldledger.plans import reference_sql, reports, surveys
from fieldledger.schemas import CALL_EVENT, RAW_REPORT, TABLES
from fieldledger.streaming import jobs
from sql_compare import data_dir, mismatch


def _split(spark, src_root, dst_root, name, schema, parts):
    # Each part becomes its own file, so the stream sees several batches.
    df = spark.read.schema(schema).parquet(f"{src_root}/{name}.parquet")
    df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts).repartition(parts, "__part").drop(
        "__part").write.mode("overwrite").parquet(f"{dst_root}/{name}.parquet")


def _same(a, b):
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batches(state):
    return len([f for f in os.listdir(f"{state}/table") if f.startswith("batch=")])


@pytest.mark.parametrize("kept,view,batch_sql", [
    (jobs.UNIQUE_REPORTS, None, reference_sql.UNIQUE_REPORTS_SQL),
    (jobs.DAILY_VOLUME, None, reference_sql.NONZERO_DAILY_VOLUME_SQL),
    (jobs.SENDER_MONTHS, jobs.worker_month_board, reference_sql.SENDER_MONTHS_SQL),
    (jobs.EVENT_FLAGS, None, reference_sql.EVENT_FLAGS_SQL),
    (jobs.HOURLY_EVENTS, jobs.hourly_event_board, reference_sql.HOURLY_EVENTS_SQL),
], ids=["reports", "volume", "months", "flags", "hours"])
def test_one_file_per_batch_equals_the_batch_result(spark, scratch, kept, view, batch_sql):
    src, state = data_dir("sf0.001"), os.path.join(scratch, "state")
    _split(spark, src, scratch, kept.source, TABLES[kept.source], 4)
    jobs.keep_current(spark, scratch, kept, state, files_per_batch=1)
    assert _batches(state) >= 3
    rows = jobs.current(spark, kept, state)
    assert mismatch(rows if view is None else view(rows), src, batch_sql) is None


def test_survey_stream_keeps_each_response_once(spark, scratch):
    src, state = data_dir("sf0.001"), os.path.join(scratch, "state")
    _split(spark, src, scratch, "survey_pages", TABLES["survey_pages"], 4)
    jobs.keep_survey_responses(spark, scratch, state, files_per_batch=1)
    assert _batches(state) >= 3
    # The stream also takes weeks after the time that the batch queries stop at.
    assert _same(jobs.current(spark, jobs.SURVEY_RESPONSES, state), surveys.ingest_survey_pages(spark, src, as_of=jobs.FAR_FUTURE))


def test_stream_enrichment_with_events_first_and_restart(spark, scratch):
    src = data_dir("sf0.001")
    root = os.path.join(scratch, "tables")
    for name in ("chw_roster", "end_dates", "number_changes"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    _split(spark, src, root, "call_events", CALL_EVENT, 3)
    # A first run sees only events: their flags wait for reports.
    state = os.path.join(scratch, "enrich")
    jobs.keep_enriched_reports(spark, root, state)
    _split(spark, src, root + "_raw", "rawmessages", RAW_REPORT, 3)
    for f in os.listdir(f"{root}_raw/rawmessages.parquet"):
        if f.endswith(".parquet"):
            os.makedirs(f"{root}/rawmessages.parquet", exist_ok=True)
            os.link(f"{root}_raw/rawmessages.parquet/{f}", f"{root}/rawmessages.parquet/{f}")
    # The restart resumes from the checkpoint and reads only the new files.
    jobs.keep_enriched_reports(spark, root, state, files_per_batch=1)
    assert _batches(state) >= 4
    assert _same(jobs.enriched_now(spark, state), reports.enrich_reports(spark, src))
