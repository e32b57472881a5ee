import datetime as dt

from fieldledger.operators import payments

# A worked payout example; the short numbers are no real phones.
SCHEMA = ("_id string, paymentPhone string, timestamp timestamp_ntz, serviceDate date, phone_ps bigint, treat int, "
          "training_date date, training boolean, invalid boolean, chw_district string")
TRAINED = dt.date(2018, 1, 1)
AS_OF = dt.datetime(2018, 6, 1)


def _row(i, worker, sup, arm, service, reported, training=False, invalid=False):
    return (f"r{i}", worker, reported, service, sup, arm, TRAINED, training, invalid, "D")


def _base():
    d, ts = dt.date, dt.datetime
    return [
        _row(1, "01", 13, 2, d(2018, 2, 1), ts(2018, 3, 1)),
        _row(2, "01", 13, 2, d(2018, 4, 1), ts(2018, 5, 1)),
        _row(3, "02", 12, 1, d(2018, 4, 1), ts(2018, 5, 1)),
        _row(4, "03", 14, 3, d(2018, 4, 1), ts(2018, 5, 1)),
        _row(5, "01", 2, 1, d(2018, 5, 1), ts(2018, 5, 1)),
        _row(6, "04", 11, 0, d(2018, 5, 1), ts(2018, 5, 1)),
        _row(7, "04", 11, 0, d(2018, 5, 1), ts(2018, 5, 1)),
        _row(8, "05", 1, 3, d(2100, 12, 1), ts(2018, 5, 1)),
    ]


def _pay(spark, rows):
    counts = payments.capped_counts(spark.createDataFrame(rows, SCHEMA), AS_OF)
    workers = {(r.number, r.payment_due): r.payment for r in payments.worker_payouts(counts).collect()}
    supers = {(r.number, r.payment_due): r.payment for r in payments.supervisor_payouts(counts).collect()}
    return workers, supers


def test_payout_example(spark):
    workers, supers = _pay(spark, _base())
    d = dt.date
    assert workers == {("01", d(2018, 2, 2)): 12000, ("01", d(2018, 4, 2)): 12000, ("02", d(2018, 4, 2)): 10000,
                       ("03", d(2018, 4, 2)): 11000, ("01", d(2018, 5, 2)): 10000, ("04", d(2018, 5, 2)): 10000}
    assert supers == {("13", d(2018, 2, 2)): 10000, ("13", d(2018, 4, 2)): 10000, ("12", d(2018, 4, 2)): 12000,
                      ("14", d(2018, 4, 2)): 11000, ("2", d(2018, 5, 2)): 12000, ("11", d(2018, 5, 2)): 10000}


def test_exclusions_change_nothing(spark):
    d, ts = dt.date, dt.datetime
    extra = [_row(20, "01", 13, 2, d(2018, 2, 1), ts(2018, 5, 1)),
             _row(21, "01", 13, 2, d(2018, 2, 1), ts(2018, 3, 1), training=True),
             _row(22, "01", 13, 2, d(2018, 2, 1), ts(2018, 3, 1), invalid=True)]
    assert _pay(spark, _base() + extra) == _pay(spark, _base())


def test_exactly_six_weeks_late_is_paid(spark):
    d, ts = dt.date, dt.datetime
    rows = [_row(1, "01", 13, 2, d(2018, 2, 1), ts(2018, 3, 15)), _row(2, "01", 13, 2, d(2018, 2, 1),
                                                                           ts(2018, 3, 15, 0, 0, 1))]
    workers, _ = _pay(spark, rows)
    assert workers == {("01", d(2018, 2, 2)): 12000}


def test_cap_applies_to_workers_not_supervisors(spark):
    d, ts = dt.date, dt.datetime
    extra = [_row(100 + i, "05", 14, 3, d(2018, 3, 3), ts(2018, 3, 1)) for i in range(49)]
    extra += [_row(200 + i, "05", 14, 3, d(2018, 4, 3), ts(2018, 4, 1)) for i in range(49)]
    workers, supers = _pay(spark, _base() + extra)
    assert workers[("05", d(2018, 4, 2))] == 40000 and workers[("05", d(2018, 5, 2))] == 40000
    assert supers[("14", d(2018, 4, 2))] == 41000 and supers[("14", d(2018, 5, 2))] == 40000


def test_supervisor_arm_from_smallest_worker_with_an_arm(spark):
    d, ts = dt.date, dt.datetime
    rows = [_row(1, "01", 9, None, d(2018, 2, 1), ts(2018, 3, 1)), _row(2, "02", 9, 3, d(2018, 2, 1), ts(2018, 3, 1)),
            _row(3, "03", 9, 1, d(2018, 2, 1), ts(2018, 3, 1))]
    _, supers = _pay(spark, rows)
    assert supers == {("9", d(2018, 2, 2)): 10000 + 3 * 1000}


def test_breakdown_adds_up_to_the_supervisor_payment(spark):
    counts = payments.capped_counts(spark.createDataFrame(_base(), SCHEMA), AS_OF)
    paid = {(r.number, r.payment_due): (r.payment, r.reports) for r in payments.supervisor_payouts(counts).collect()}
    parts = {}
    for r in payments.supervisor_breakdown(counts).collect():
        amount, reports, payment = parts.get((r.number, r.payment_due), (0, 0, r.payment))
        assert payment == r.payment
        parts[r.number, r.payment_due] = (amount + r.amount, reports + r.reports, payment)
    assert {k: (10_000 + a, n) for k, (a, n, _) in parts.items()} == paid == {k: (p, n) for k, (_, n, p) in parts.items()}
