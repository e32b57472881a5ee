import datetime as dt


from fieldledger.operators import cleaning, enrichment

# Invented phone numbers and names, made up for these tests.
A_OLD, A_NEW, B, STRANGER = "5550001", "5559001", "5550002", "5550003"
RAW = ("Report_Date timestamp_ntz, Sender_Phone_Number string, Service_Date string, Patient_Name string, "
       "Patient_Phone_Number string, Service_Code string")
ROSTER = ("reporting_number string, name string, training_date date, contact_number string, phone_ps bigint, "
          "treat int, chw_district string")


def _inputs(spark, raw_rows, events=()):
    raw = spark.createDataFrame(raw_rows, RAW)
    roster = spark.createDataFrame([(A_NEW, "Worker A", dt.date(2018, 1, 1), "1", 13, 2, "North"),
                                    (B, "Worker B", dt.date(2018, 1, 1), "2", 14, 3, "South")], ROSTER)
    ends = spark.createDataFrame([(A_OLD, dt.datetime(2019, 1, 1))], "reporting_number string, endline timestamp_ntz")
    cw = spark.createDataFrame([(A_OLD, A_NEW)], "old_number string, new_payment_number string")
    ev = spark.createDataFrame(list(events), "event string, event_time timestamp_ntz, record struct<_id:string>")
    unique = cleaning.dedupe_reports(cleaning.normalize_reports(raw))
    return enrichment.enrich_reports(unique, roster, ends, cw, ev)


def test_enrichment_example(spark):
    t1, t2 = dt.datetime(2018, 2, 27, 10), dt.datetime(2019, 1, 27, 10)
    rows = [(t1, A_OLD, "11.2.2018", "p1", "01", "a"), (t1, B, "29.2.2018", "p2", "02", "b"),
            (t1, A_OLD, "1.12.2017", "p3", "03", "c"), (t2, A_OLD, "1.26.2019", "p4", "04", "d"),
            (t1, A_OLD, "11.2.2018", "p1", "01", "a")]
    out = {r.ogServiceDate: r for r in _inputs(spark, rows).collect()}
    assert len(out) == 4
    assert out["11.2.2018"].serviceDate == dt.date(2018, 2, 11) and not out["11.2.2018"].invalid
    assert out["29.2.2018"].serviceDate == dt.date(2018, 2, 27)
    assert out["1.12.2017"].serviceDate == dt.date(2018, 2, 27) and not out["1.12.2017"].training
    assert out["1.26.2019"].serviceDate == dt.date(2019, 1, 27) and out["1.26.2019"].invalid
    assert out["11.2.2018"].paymentPhone == A_NEW and out["11.2.2018"].workerName == "Worker A"


def test_unknown_sender_and_training_day_are_training(spark):
    t = dt.datetime(2018, 2, 27, 10)
    rows = [(t, STRANGER, "10.2.2018", "p1", "01", "a"), (t, B, "1.1.2018", "p2", "02", "b"),
            (t, B, "2.1.2018", "p3", "03", "c")]
    out = {r.ogServiceDate: r for r in _inputs(spark, rows).collect()}
    assert out["10.2.2018"].training and out["10.2.2018"].workerName is None
    assert out["1.1.2018"].training
    assert not out["2.1.2018"].training


def test_event_sets_only_its_flag(spark):
    t = dt.datetime(2018, 2, 27, 10)
    rows = [(t, B, "10.2.2018", "p1", "01", "a"), (t, B, "11.2.2018", "p2", "02", "b")]
    ids = {r.ogServiceDate: r._id for r in cleaning.normalize_reports(spark.createDataFrame(rows, RAW)).collect()}
    events = [("noConsent", t, (ids["10.2.2018"],)), ("Called", t, (ids["11.2.2018"],)),
              ("called", t, ("not-a-report",)), ("noConsent", t, (ids["10.2.2018"],))]
    out = {r.ogServiceDate: r for r in _inputs(spark, rows, events).collect()}
    assert out["10.2.2018"].noConsent and not out["10.2.2018"].called and not out["10.2.2018"].attempted
    assert not out["11.2.2018"].called


def test_dedupe_keeps_earliest_then_smallest_sender(spark):
    rows = [(dt.datetime(2018, 2, 3), "9", "1.2.2018", "ann", "01", "a"),
            (dt.datetime(2018, 2, 2), "8", "1.2.2018", "ANN", "01", "A"),
            (dt.datetime(2018, 2, 2), "7", "1.2.2018", "Ann", "01", "a")]
    raw = spark.createDataFrame(rows, RAW)
    out = cleaning.dedupe_reports(cleaning.normalize_reports(raw.repartition(3))).collect()
    assert len(out) == 1 and out[0].senderPhone == "7" and out[0].patientName == "ANN"


def test_translation_is_one_hop_and_dimensions_reduce(spark):
    cw = spark.createDataFrame([("1", "2"), ("2", "3"), ("4", "5"), ("4", "6"), (None, "7"), ("8", None)],
                               "old_number string, new_payment_number string")
    reduced = enrichment.reduce_crosswalk(cw)
    df = spark.createDataFrame([("1",), ("2",), ("4",), ("8",), ("9",)], "n string")
    out = dict(enrichment.translate_keys(df, reduced, "n", "m").select("n", "m").collect())
    assert out == {"1": "2", "2": "3", "4": "6", "8": "8", "9": "9"}
    roster = spark.createDataFrame([("1", "b", None, None, None, None, None), ("9", "a", None, None, None, 1, None)],
                                   ROSTER)
    merged = enrichment.translated_roster(roster, spark.createDataFrame([("9", "1")], "old_number string, "
                                                                        "new_payment_number string"))
    rows = merged.collect()
    assert len(rows) == 1 and rows[0].reporting_number == "1" and rows[0].name == "b"
