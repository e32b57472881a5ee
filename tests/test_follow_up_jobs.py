"""Back pay, settlement causes, queue cleanup, survey calls, research export and treatment effects."""

import datetime as dt
import hmac
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from fieldledger.functions.pseudonyms import keyed_stand_in
from fieldledger.operators import effects
from fieldledger.plans import calls, payments, reports, surveys
from fieldledger.schemas import TABLES
from fieldledger.sinks.queues import read_district_queues
from fieldledger.sources.tables import scan_call_events
from sql_compare import data_dir


def write_tables(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_back_pay_finds_months_lost_to_chained_numbers(spark, scratch):
    # Made-up worker: rostered as 1, who changed to 2 and then to 3, and kept reporting from each. One hop leads from 1 to
    # 2, so the roster knows 2, and reports sent from 2 are paid to 3, whom it does not know.
    up = dt.datetime(2025, 1, 2)
    day = lambda month, d: dt.datetime(2025, month, d, 12)
    raw = [(day(m, d), phone, f"{d}.{m}.2025", f"name {phone}{m}{d}", "0", "a") for m in (3, 4) for d in (10, 11) for phone in ("1", "2", "3")]
    tables = {"rawmessages": raw, "chw_roster": [("r", up, 1, "w", "1.2.25", None, 9, 2, "North")],
              "number_changes": [("n", up, 1, 2), ("n", up, 2, 3)]}
    rows = payments.back_pay_job(spark, write_tables(spark, scratch, **tables)).collect()
    # Today 2 is paid for the reports sent from 1; all six a month count for the group.
    assert {(r.number, r.balance, r.rostered) for r in rows} == {("1", 8000, 1)}
    assert sorted((r.payment_due.month, r.paid, r.owed) for r in rows) == [(4, 14_000, 22_000), (5, 14_000, 22_000)]
    assert payments.back_pay_job(spark, write_tables(spark, f"{scratch}/none", **{**tables, "number_changes": []})).isEmpty()


def test_causes_add_up_to_the_settlement(spark):
    root = data_dir("sf0.001")
    key = lambda r: (r.payee, r.number, r.payment_due)
    balances = {key(r): r.balance for r in payments.payout_settlement_job(spark, root).collect()}
    causes = {key(r): r for r in payments.settlement_causes(spark, root).collect()}
    assert balances and {k: r.balance for k, r in causes.items()} == balances
    shares = [f"from_{c}" for c in payments.CAUSES]
    assert all(sum(r[s] for s in shares) == r.balance for r in causes.values())
    assert payments.settlement_causes(spark, root, as_of="2025-12-01", previous="2025-12-01").isEmpty()


def test_settled_reports_leave_the_queues_once(spark, scratch):
    ids = spark.createDataFrame([("1.2.2025", "ANNA", "07", "A")], "d string, n string, p string, c string")
    known = ids.select(F.md5(F.concat("d", "n", "p", "c"))).first()[0]
    # Made-up payloads: names in any case, missing fields, numbers in place of texts, and no JSON at all.
    good = '{"ogServiceDate":"1.2.2025","patientName":"anna","patientPhone":"07","code":"a"}'
    payloads = [good, good.replace("anna", "bea"), good.replace('"07"', "7"), '{"ogServiceDate":"1.2.2025"}', "oops", good.replace('"07"', "null")]
    queue = [(name, i, p, dt.datetime(2026, 1, 1)) for name in ("North", "Test") for i, p in enumerate(payloads)]
    queue += [("South", 0, good, dt.datetime(2026, 1, 1))]
    event = lambda name, _id: (name, dt.datetime(1970, 1, 1), (_id, *[None] * 6), None)
    root = write_tables(spark, scratch, call_queues=queue, call_events=[event("called", known), event("noConsent", known), event("attempted", "x")])
    table = calls.queue_table_from(spark, root, f"{scratch}/work")
    gone = calls.queue_cleanup_job(spark, root, queue_table=table).collect()
    assert sorted((r.chw_district, r.position, r._id, r.refused) for r in gone) == [("North", 0, known, True), ("South", 0, known, True)]
    left = read_district_queues(spark, table).collect()
    assert sorted((r.chw_district, r.position) for r in left) == [("North", i) for i in range(1, 6)] + [("Test", i) for i in range(6)]
    assert calls.queue_cleanup_job(spark, root, queue_table=table).isEmpty()


def test_survey_calls_are_entered_once(spark, scratch):
    root, log = data_dir("sf0.001"), f"{scratch}/call_events"
    events = scan_call_events(spark, root)
    events.write.parquet(log)
    added = surveys.survey_calls_job(spark, root, log_table=log)
    called = {r._id for r in events.where("event = 'called'").select("record._id").collect()}
    ids = [r.record_id for r in added.collect()]
    assert ids and len(ids) == len(set(ids)) and not called & set(ids)
    logged = spark.read.schema(TABLES["call_events"]).parquet(log)
    assert logged.count() == events.count() + len(ids) and logged.join(added, logged["record._id"] == added["record_id"]).where("updates is not null").isEmpty()
    assert surveys.survey_calls_job(spark, root, log_table=log).isEmpty()


def test_research_rows_are_linked_but_not_named(spark):
    root, secret = data_dir("sf0.001"), "made-up secret"
    enriched = {hmac.digest(secret.encode(), r._id.encode(), "sha256").hex(): r for r in reports.enriched_reports(spark, root).collect()}
    rows = reports.research_export_job(spark, root, secret=secret).collect()
    assert len(rows) == len(enriched)
    for r in rows:
        own = enriched[r.report_id]
        assert r.worker_id == hmac.digest(secret.encode(), own.paymentPhone.encode(), "sha256").hex()
        assert (r.patient_id is None) == (not own.patientPhone) and (r.code is None or r.code == own.code and len(r.code) == 1)
    hidden = spark.range(1).select(keyed_stand_in(F.col("id").cast("string"), secret))
    assert secret not in hidden._jdf.queryExecution().toString() and secret.encode().hex() not in hidden._jdf.queryExecution().toString()


def expected_effects(workers):
    arms, teams = defaultdict(list), defaultdict(lambda: defaultdict(float))
    for number, treat, phone, y in workers:
        arms[treat].append(y)
    mean = {t: sum(ys) / len(ys) for t, ys in arms.items()}
    for number, treat, phone, y in workers:
        teams[phone if phone is not None else f"own {number}"][treat] += (y - mean[treat]) / len(arms[treat])
    return {t: (len(ys), mean[t], 0.0 if t == 0 else mean[t] - mean[0] if 0 in mean else None,
                0.0 if t == 0 else math.sqrt(sum((d[t] - d[0])**2 for d in teams.values())) if 0 in mean else None) for t, ys in arms.items()}


def test_effects_equal_the_plain_formula(spark):
    draw = random.Random(4)
    workers = [(str(i), draw.choice([0, 1, 2]), draw.choice([None, 5, 6, 7]), draw.random() * 30) for i in range(60)]
    for rows in (workers, [w for w in workers if w[1] != 0]):
        table = spark.createDataFrame(rows, "number string, treat int, phone_ps long, y double")
        got = {r.treat: (r.workers, r.mean_reports, r.effect, r.std_error) for r in effects.effects_by_arm(table).collect()}
        for treat, values in expected_effects(rows).items():
            assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(got[treat], values))


def test_months_without_reports_count(spark):
    day = dt.date
    calendar = spark.createDataFrame([("a", day(2025, 2, 1)), ("a", day(2025, 3, 1)), ("a", day(2025, 4, 1)), ("b", day(2025, 2, 1))],
                                     "reporting_number string, period_end date")
    ends = spark.createDataFrame([("a", dt.datetime(2025, 3, 1)), ("b", dt.datetime(2025, 1, 31))], "reporting_number string, endline timestamp_ntz")
    counts = spark.createDataFrame([("a", day(2025, 2, 1), 31), ("a", day(2025, 4, 1), 7), ("b", day(2025, 2, 1), 2)],
                                   "paymentPhone string, payment_due date, reports long")
    assert [tuple(r) for r in effects.monthly_reports(calendar, ends, counts).collect()] == [("a", 15.5)]
