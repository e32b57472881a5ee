"""Survey matching, recounted visits, code corrections and legacy events on rows worked out by hand.

All names, numbers and answers are made up for these tests.
"""

import datetime as dt

from fieldledger.operators import migration, payments, surveys
from fieldledger.schemas import TABLES

DAY = dt.date(2025, 5, 1)
REPORT = "_id string, senderPhone string, patientPhone string, patientName string, code string, serviceDate date, called_app boolean"
CLEAN = ("token string, workerphone string, patientphone string, patient string, code string, visitdate date, messageid string, "
         "worker string, called boolean, provided_care boolean")


def report(_id, name="ANNA", date=DAY, phone="07"):
    return (_id, "1", phone, name, "A", date, False)


def answer(token, name="ANNA", date=DAY, care=True, phone="07"):
    return (token, "1", phone, name, "A", date, None, None, True, care)


def test_surveys_match_by_date_first_and_without_it_after(spark):
    later = DAY + dt.timedelta(3)
    reports = spark.createDataFrame([report("a"), report("b", date=later), report("c", "BEA"), report("d", "CARA", later), report("e", None)], REPORT)
    answers = spark.createDataFrame([answer("s1"), answer("s2", care=False), answer("s3", "CARA", DAY), answer("s4", "CARA", None), answer("s5", "DORA"),
                                     answer("s6", None)], CLEAN)
    rows = {(r._id, r.token, r.match_pass) for r in surveys.reconcile(reports, answers).collect()}
    # Two answers fit report a by date. Those of Cara have another date or none, so they are tried again without it. A report
    # with a match by date is not taken up again, one without a match stays, and missing names match nothing.
    assert rows == {("a", "s1", 1), ("a", "s2", 1), ("b", None, 0), ("c", None, 0), ("d", None, 0), ("e", None, 0), ("d", "s3", 2), ("d", "s4", 2)}
    assert {r.token for r in surveys.orphans(reports, answers).collect()} == {"s5", "s6"}


def test_answers_of_one_visit_become_one(spark):
    at = lambda hour: dt.datetime(2025, 5, 2, hour)
    columns = ("token string, submitted_at timestamp_ntz, has_hidden boolean, workerphone string, patientphone string, patient string, code string, "
               "visitdate string, messageid string, worker string, care_answer boolean")
    visit = lambda token, hour, care, name="Anna", date="2025-05-01", hidden=True: (token, at(hour), hidden, "1", "07", name, "a", date, "m" + token, None, care)
    rows = spark.createDataFrame([visit("t2", 9, True), visit("t1", 8, False), visit("t3", 7, None), visit("t4", 6, False, "anna"),
                                  visit("t5", 5, False, date="5/1/2025"), visit("t6", 4, True, hidden=False), visit("t7", 3, True, None)], columns)
    got = {(r.token, r.patient, r.code, r.visitdate, r.messageid, r.provided_care) for r in surveys.clean_survey(rows).collect()}
    assert got == {("t1", "ANNA", "A", DAY, "mt1", True), ("t4", "ANNA", "A", DAY, "mt4", False), ("t5", "ANNA", "A", DAY, "mt5", False)}


def test_a_visit_typed_in_two_ways_is_recounted(spark):
    columns = ("_id string, paymentPhone string, timestamp timestamp_ntz, serviceDate date, training_date date, training boolean, invalid boolean, "
               "patientPhone string, patientName string, code string")
    row = lambda _id, phone, name, code="A", worker="1", day=DAY: (_id, worker, dt.datetime(2025, 5, 3), day, dt.date(2025, 1, 1), False, False, phone, name, code)
    rows = [row("a", "07 1", "ANNA B"), row("b", "071", "ANNAB"), row("c", "071", "ANNA B", " A "), row("d", "071", "ANNAB", worker="2"),
            row("e", "072", "ANNAB"), row("f", "071", "ANNAB", day=dt.date(2025, 5, 2)), row("g", "", "ANNAB"), row("h", "", "ANNAB")]
    got = payments.recounted_visits(spark.createDataFrame(rows, columns)).collect()
    assert [(r.paymentPhone, r.serviceDate, r.payment_due, r.reports, r.ids) for r in got] == [("1", DAY, dt.date(2025, 5, 2), 3, ["a", "b", "c"])]


def test_the_latest_correction_of_a_code_counts(spark):
    event = lambda name, day, _id, code: (name, dt.datetime(2025, 5, day), (_id, *[None] * 6), None if code is None else (code,))
    events = [event("called", 1, "x", "B"), event("called", 3, "x", "C"), event("called", 3, "x", "A"), event("called", 9, "x", None),
              event("attempted", 9, "x", "Z"), event("called", 2, "y", None)]
    corrections = migration.code_corrections(spark.createDataFrame(events, TABLES["call_events"]))
    assert [tuple(r) for r in corrections.collect()] == [("x", "C")]
    table = spark.createDataFrame([("x", "B", 1), ("y", "B", 2)], "_id string, code string, n int")
    assert sorted(map(tuple, migration.update_by_key(table, corrections, "_id", "code").collect())) == [("x", "C", 1), ("y", "B", 2)]


def test_legacy_outcomes_become_events(spark):
    entry = (dt.datetime(2024, 12, 1), "1", "1.12.2024", "anna", "07", "a")
    unknown, tries = dt.datetime(1970, 1, 1), [dt.datetime(2024, 12, 5), dt.datetime(2024, 12, 6)]
    rows = [("m1", entry, "B", None, True, None, tries), ("m2", entry, None, None, False, True, []), ("m3", entry, "B", None, None, None, None)]
    events = migration.legacy_event_candidates(spark.createDataFrame(rows, TABLES["legacy_messages"]))
    got = events.collect()
    assert {(r.message_id, r.event, r.event_time, r.updates_code) for r in got} == {
        ("m1", "called", unknown, "B"), ("m1", "attempted", tries[0], None), ("m1", "attempted", tries[1], None), ("m2", "noConsent", unknown, None)}
    assert len(got) == 4 and {(r.patientName, r.code, r.senderPhone) for r in got} == {("ANNA", "A", "1")} and len({r.record_id for r in got}) == 1
