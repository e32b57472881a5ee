import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldledger.functions.dates import (date_and_clock, short_year_date, strict_day_month_year, visit_date,
                                         with_pay_period_due)
from fieldledger.functions.ids import content_id
from fieldledger.config import ntz
from fieldledger.operators.enrichment import repair_service_date
from fieldledger.operators.payments import pay_calendar

REPORTED = dt.datetime(2018, 2, 27, 13, 8, 16)


@pytest.mark.parametrize("text,trained,expected,status", [
    ("10.02.2018", dt.date(2018, 1, 1), dt.date(2018, 2, 10), "accepted"),
    ("29.02.2018", dt.date(2018, 1, 1), dt.date(2018, 2, 27), "unparseable"),
    ("20.02.2018", dt.date(2018, 2, 22), dt.date(2018, 2, 27), "before_training"),
    ("1.1.2018", dt.date(2018, 1, 1), dt.date(2018, 1, 1), "accepted"),
    ("28.02.2018", dt.date(2018, 1, 1), dt.date(2018, 2, 27), "future"),
    ("on 10 / 2 / 2018", dt.date(2018, 1, 1), dt.date(2018, 2, 10), "accepted"),
    ("10.02.2018.", dt.date(2018, 1, 1), dt.date(2018, 2, 27), "unparseable"),
    ("10.02.18", dt.date(2018, 1, 1), dt.date(2018, 2, 27), "unparseable"),
    ("1.12.2017", None, dt.date(2017, 12, 1), "accepted"),
    ("001.1.2018", None, dt.date(2018, 2, 27), "unparseable"),
    ("1.1.0000", None, dt.date(2018, 2, 27), "unparseable"),
    (None, None, dt.date(2018, 2, 27), "unparseable"),
    ("١٠.٠٢.٢٠١٨", None, dt.date(2018, 2, 27), "unparseable"),
])
def test_service_date_repair(spark, text, trained, expected, status):
    df = spark.createDataFrame([(text, REPORTED, trained)],
                               "ogServiceDate string, timestamp timestamp_ntz, training_date date")
    row = repair_service_date(df).first()
    assert row["serviceDate"] == expected
    assert row["date_status"] == status


def test_content_id_known_value_and_laws(spark):
    # Made-up patient name and phone.
    df = spark.createDataFrame([("10.02.2018", "Ada example", "000000001", "e"),
                                ("10.02.2018", "ADA EXAMPLE", "000000001", "E"),
                                ("10.02.2018", "Ada exampla", "000000001", "e"),
                                ("10.02.2018", "Ada example", "000000002", "e"),
                                ("11.02.2018", "Ada example", "000000001", "e"),
                                ("10.02.2018", "Ada example", None, "e")], "d string, n string, p string, c string")
    ids = [r[0] for r in df.select(content_id(F.col("d"), F.upper("n"), F.col("p"), F.upper("c"))).collect()]
    assert ids[0] == "26bf20d469f4afde1912ca527584e60d"
    assert ids[1] == ids[0]
    assert len(set(ids[2:]) | {ids[0]}) == 5
    assert ids[5] is not None


def test_short_year_and_visit_dates(spark):
    df = spark.createDataFrame([("5.1.69", "2025-03-04"), ("5.1.68", "2025-03-04T10:11:12"), ("31.2.25", "3/4/2025"),
                                ("05/01/2025", "4 March"), (None, None)], "t string, v string")
    rows = df.select(short_year_date(F.col("t")).alias("t"), visit_date(F.col("v")).alias("v")).collect()
    assert [r["t"] for r in rows] == [dt.date(1969, 1, 5), dt.date(2068, 1, 5), None, None, None]
    assert [r["v"] for r in rows] == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2025, 3, 4), None, None]


@pytest.mark.parametrize("trained,periods", [
    (dt.date(2018, 3, 5), 2), (dt.date(2017, 1, 10), 15), (dt.date(2018, 1, 9), 4), (dt.date(2017, 12, 10), 4),
    (dt.date(2018, 5, 10), 0),
])
def test_pay_calendar(spark, trained, periods):
    roster = spark.createDataFrame([("w", trained)], "reporting_number string, training_date date")
    rows = pay_calendar(roster, dt.datetime(2018, 5, 10)).orderBy("period").collect()
    assert len(rows) == periods
    if trained == dt.date(2018, 3, 5):
        assert [(r.period_start, r.period_end) for r in rows] == [
            (dt.date(2018, 3, 6), dt.date(2018, 4, 6)), (dt.date(2018, 4, 6), dt.date(2018, 5, 6))]
    if trained == dt.date(2018, 1, 9):
        assert rows[-1].period_end == dt.date(2018, 5, 10)


def test_pay_period_month_ends(spark):
    # Bounds are always offset from the anchor, clamped to shorter months.
    df = spark.createDataFrame([(dt.date(2018, 1, 30), dt.date(2018, 2, 28)), (dt.date(2018, 1, 30), dt.date(2018, 3, 1)),
                                (dt.date(2018, 1, 1), dt.date(2018, 2, 1)), (None, dt.date(2018, 2, 1)),
                                (dt.date(2018, 1, 1), dt.date(2017, 12, 1))], "t date, s date")
    due = [r["payment_due"] for r in with_pay_period_due(df, "t", "s", ntz(dt.datetime(2030, 1, 1))).collect()]
    assert due == [dt.date(2018, 3, 31), dt.date(2018, 3, 31), dt.date(2018, 2, 2), None, None]


def test_text_around_a_date_makes_it_unreadable(spark):
    cases = {"2025-01-01": True, "2025-01-01T10:00:00": True, "2025-01-01T10:00:00 junk": False, "2025-01-01T99:99:99": False,
             "1/1/0000": False, "1/31/2025": True, "1/31/2025\n": False, "2025-01-01\n": False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.d is not None for r in rows.select("t", visit_date(F.col("t")).alias("d")).collect()} == cases
    ends = spark.createDataFrame([("1.1.2018\n", "2025-01-01\n", "1.1.18\n")], "a string, b string, c string").select(
        strict_day_month_year(F.col("a")), date_and_clock(F.col("b")), short_year_date(F.col("c"))).first()
    assert list(ends) == [None, None, None]
