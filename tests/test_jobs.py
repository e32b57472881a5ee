"""Job-level behaviour: reruns, exports, plans."""

import datetime as dt
import glob
import os
from collections import Counter
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import functions as F

from fieldledger.operators import cleaning, migration as migration_ops
from fieldledger.plans import calls, migration, payments, reports, surveys
from fieldledger.schemas import CALL_EVENT
from fieldledger.sinks.queues import read_district_queues, write_district_queues
from fieldledger.sources import history, snapshots, survey_landing
from fieldledger.sources.tables import scan_call_events, scan_legacy_messages, scan_raw_reports
from sql_compare import data_dir


def test_event_migration_rerun_inserts_nothing(spark, scratch):
    root = data_dir("sf0.001")
    log = os.path.join(scratch, "call_events")
    scan_call_events(spark, root).write.parquet(log)
    first = migration.migrate_events_job(spark, root, log_table=log).count()
    assert first > 0
    assert migration.migrate_events_job(spark, root, log_table=log).count() == 0
    assert spark.read.schema(CALL_EVENT).parquet(log).count() == scan_call_events(spark, root).count() + first


@contextmanager
def setting(spark, key, value):
    usual = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if usual is None else spark.conf.set(key, usual)


def test_payments_job_writes_sorted_exports(spark, scratch):
    root = data_dir("sf0.01")
    # Output of a run that was stopped, made up for this test.
    left_over = os.path.join(scratch, "workers-2026-03-01_0000")
    os.makedirs(left_over)
    with open(os.path.join(left_over, "part-0.csv"), "w") as f:
        f.write("number,payment,reports,payment_due\nx,1,1,2025-01-01\n")
    with (setting(spark, "spark.fieldledger.exports", scratch), setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "200b"),
          setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "100b")):
        out = payments.payments_job(spark, root).collect()
    for key, payee in (("workers", "worker"), ("supers", "supervisor")):
        folder, = glob.glob(os.path.join(scratch, f"{key}-*"))
        files = [pd.read_csv(f, dtype=str) for f in sorted(glob.glob(f"{folder}/*.csv"))]
        assert sum(len(f) > 0 for f in files) > 1
        exported = pd.concat(files)
        assert list(exported.columns) == ["number", "payment", "reports", "payment_due"]
        rows = list(zip(exported.payment_due, exported.number))
        assert rows == sorted(rows) and len(rows) == sum(r.payee == payee for r in out)


def test_new_entries_replace_whole_queues(spark):
    root = data_dir("sf0.001")
    state = calls.replace_district_queues(spark, root)
    mixed = state.groupBy("chw_district").agg(F.countDistinct("source").alias("n")).where("n > 1")
    assert mixed.count() == 0 and {r.source for r in state.collect()} == {"new", "kept"}


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    raw = spark.read.parquet(f"{root}/rawmessages.parquet")
    a = cleaning.dedupe_reports(cleaning.normalize_reports(raw.repartition(7)))
    b = cleaning.dedupe_reports(cleaning.normalize_reports(raw.coalesce(1)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_stay_in_the_jvm(spark):
    root = data_dir("sf0.001")
    for df in (reports.enrich_reports(spark, root), payments.worker_payouts(spark, root),
               calls.call_queue_picks(spark, root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_backfill_writes_a_new_version_only_changing_service_date(spark, scratch):
    root = data_dir("sf0.001")
    target = os.path.join(scratch, "legacy")
    migration.backfill_dates_job(spark, root, out_table=target)
    before = scan_legacy_messages(spark, root)
    after = spark.read.parquet(target)
    assert after.count() == before.count()
    assert after.drop("serviceDate").exceptAll(before.drop("serviceDate")).count() == 0
    assert dict(after.dtypes)["serviceDate"] == "timestamp_ntz"
    assert migration_ops.parse_date_or_keep(before).count() == before.count()


def test_jobs_start_from_a_stored_enriched_table(spark, scratch):
    root = data_dir("sf0.001")
    table = os.path.join(scratch, "enriched")
    reports.enrich_reports(spark, root, table=table)
    runs = lambda: [sorted(payments.payments_job(spark, root).collect()), sorted(calls.call_queue_job(spark, root).collect()),
                    surveys.survey_report_job(spark, root).count()]
    fresh = runs()
    with setting(spark, "spark.fieldledger.enriched", table):
        assert runs() == fresh


def test_practice_queue_is_replaced_and_others_stay(spark, scratch):
    root = data_dir("sf0.001")
    table = calls.queue_table_from(spark, root, scratch)
    others = lambda: sorted(read_district_queues(spark, table).where("chw_district != 'Test'").select("payload").collect())
    before = others()
    picked = calls.practice_call_queue(spark, root, queue_table=table)
    queue = lambda: read_district_queues(spark, table).where("chw_district = 'Test'")
    assert others() == before
    assert sorted(r._id for r in queue().collect()) == sorted(r._id for r in picked.collect())
    # Without training reports the practice queue ends up empty.
    calls.load_practice_queue(reports.enriched_reports(spark, root).where("not training"), table, f"{scratch}/none")
    assert queue().isEmpty() and others() == before


def test_each_worker_gets_exactly_the_needed_picks(spark):
    root = data_dir("sf0.001")
    open_reports = dict(calls.calls.filter_uncalled(calls.calls.filter_callable(reports.enriched_reports(spark, root)))
                        .groupBy("paymentPhone").count().collect())
    picks = dict(calls.call_queue_batch(spark, root).groupBy("paymentPhone").count().collect())
    rostered = {r.paymentPhone for r in reports.enriched_reports(spark, root).where("chw_district is not null").collect()}
    for q in calls.call_quotas(spark, root).collect():
        if q.paymentPhone in rostered:
            assert picks.get(q.paymentPhone, 0) == max(0, min(q.needed, open_reports.get(q.paymentPhone, 0)))


def test_settlements_add_up_over_runs(spark):
    root = data_dir("sf0.001")
    a, b, c = "2025-09-01", "2025-12-01", "2026-03-01"

    def balances(previous, as_of):
        rows = payments.payout_settlement_job(spark, root, as_of=as_of, previous=previous).collect()
        assert all(r.balance == r.owed - r.paid != 0 for r in rows)
        return Counter({(r.payee, r.number, r.payment_due): r.balance for r in rows})

    steps, whole = balances(a, b), balances(a, c)
    steps.update(balances(b, c))
    assert whole and {k: v for k, v in steps.items() if v} == dict(whole)
    assert not balances(b, b)


def test_legacy_reports_are_imported_once(spark, scratch):
    root = data_dir("sf0.001")
    history = os.path.join(scratch, "raw")
    raw = scan_raw_reports(spark, root)
    raw.write.parquet(history)
    added = migration.import_legacy_reports_job(spark, root, history_table=history).count()
    assert added > 0
    assert spark.read.parquet(history).count() == raw.count() + added
    assert migration.import_legacy_reports_job(spark, root, history_table=history).count() == 0
    by_phone = migration.import_legacy_reports_job(spark, root, key=["originalEntry.Patient_Phone_Number"])
    assert by_phone.groupBy("Patient_Phone_Number").count().where("count > 1").count() == 0


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_queue_keeps_its_name_and_can_be_emptied(spark, scratch):
    rows = lambda *names: spark.createDataFrame([(i, f"{n}{i}", "{}", dt.datetime(2026, 1, 1), n) for n in names for i in range(2)],
                                                "position long, _id string, payload string, queued_at timestamp_ntz, chw_district string")
    table = f"{scratch}/queues"
    write_district_queues(rows("", "12", "North"), table)
    write_district_queues(rows("12").where("position = 1"), table, replaced=rows("North", "South"))
    left = sorted((r.chw_district, r.position) for r in read_district_queues(spark, table).collect())
    assert left == [("", 0), ("", 1), ("12", 1)]


def test_recent_reports_are_those_of_the_whole_history(spark):
    root, since = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), dt.datetime(2025, 6, 1)
    recent = sorted(reports.recent_reports(spark, root, since).collect(), key=str)
    whole = reports.enriched_reports(spark, root).where(F.col("timestamp") > F.lit(since).cast("timestamp_ntz"))
    assert recent and recent == sorted(whole.collect(), key=str)


def test_the_kept_history_is_joined_without_a_shuffle(spark, scratch):
    root, folder = data_dir("sf0.001"), f"{scratch}/history"
    raw, events = scan_raw_reports(spark, root), scan_call_events(spark, root)
    late = F.col("Report_Date") > F.lit("2025-08-01").cast("timestamp_ntz")
    # Batches may come in any order, and twice.
    for batch in (raw.where(late), raw.where(~late), raw.where(late)):
        history.add_messages(spark, folder, batch)
    history.add_events(spark, folder, events)
    expected = sorted(reports.enriched_reports(spark, root).collect(), key=str)
    with setting(spark, "spark.fieldledger.history", folder):
        joined = history.unique_reports(spark, folder).join(history.call_flags(spark, folder), "_id", "left")
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(spark, "spark.sql.adaptive.enabled", "false"):
            assert "Exchange" not in plan_of(joined.select("*"))
        assert sorted(reports.enriched_reports(spark, root).collect(), key=str) == expected


def test_an_insert_reads_the_log_in_place(spark):
    root = data_dir("sf0.001")
    candidates = migration_ops.legacy_event_candidates(scan_legacy_messages(spark, root))
    unique = migration_ops.one_per_key(candidates, migration_ops.CANDIDATE_KEY, ["event"])
    absent = migration_ops.absent_rows(unique, scan_call_events(spark, root), migration_ops.EVENT_KEY, key_bytes=1000)
    semi = [line for line in plan_of(absent).splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


def test_only_the_newest_upload_is_opened(spark, scratch):
    stacked = spark.read.parquet(f"{data_dir('sf0.001')}/number_changes.parquet")
    snapshots.add_snapshot(stacked, f"{scratch}/number_changes.parquet")
    snapshots.add_snapshot(stacked, f"{scratch}/number_changes.parquet")
    one, other = (snapshots.newest_snapshot(spark, folder, "number_changes") for folder in (data_dir("sf0.001"), scratch))
    assert (one.file_name, one.uploaded_at, one.size) == (other.file_name, other.uploaded_at, other.size)
    assert sorted(one.rows.collect(), key=str) == sorted(other.rows.collect(), key=str)
    assert other.rows.select(F.input_file_name()).distinct().count() == 1
    assert "PartitionFilters: [isnotnull(file_name" in plan_of(other.rows)


def test_each_window_is_read_from_its_newest_whole_fetch(spark, scratch):
    # Made-up pages: the second fetch of the first window broke off, the third window never had a whole one.
    first, second, third = (dt.datetime(2025, 2, d) for d in (3, 10, 17))
    page = lambda i, since, status, body: (i, "f", since, since + dt.timedelta(7), dt.datetime(2026, 1, 1), status, body)
    runs = [[page(1, first, 200, "a"), page(2, second, 200, "b"), page(3, third, 502, "c")],
            [page(4, first, 200, "d"), page(5, first, 0, "e"), page(6, second, 200, "f"), page(7, second, 200, "g"), page(8, third, 0, "h")]]
    for rows in runs:
        survey_landing.land_pages(spark.createDataFrame(rows, survey_landing.SURVEY_PAGE), f"{scratch}/pages")
    pages = survey_landing.newest_pages(spark, f"{scratch}/pages")
    assert sorted(r.body for r in pages.collect()) == ["a", "c", "f", "g", "h"]
    assert pages.schema == survey_landing.SURVEY_PAGE


def exported_rows(spark, folder, key):
    """Rows of the one export named ``key``, whose files must be compressed."""
    files = [f for f in glob.glob(f"{folder}/{key}-*/*") if not os.path.basename(f).startswith("_")]
    assert files and all(f.endswith(".csv.gz") for f in files)
    return spark.read.option("header", True).csv(files)


def test_research_export_is_compressed_and_whole(spark, scratch):
    with setting(spark, "spark.fieldledger.exports", scratch):
        rows = reports.research_export_job(spark, data_dir("sf0.001"))
        exported = exported_rows(spark, scratch, "research")
    assert exported.columns == rows.columns
    assert sorted(r.report_id for r in exported.collect()) == sorted(r.report_id for r in rows.collect())


def test_survey_report_is_compressed_and_whole(spark, scratch):
    with setting(spark, "spark.fieldledger.exports", scratch):
        rows = surveys.survey_report_job(spark, data_dir("sf0.001"))
        exported = exported_rows(spark, scratch, "report")
    assert exported.columns == rows.columns
    passes = lambda df: Counter(str(r.match_pass) for r in df.select("match_pass").collect())
    assert passes(exported) == passes(rows)
