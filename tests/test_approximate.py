"""Approximate views against exact brute-force answers on the stored tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldledger.plans import analytics, reports
from sql_compare import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return data_dir(request.param) if request.param != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_distinct_patients_within_five_percent(spark, folder):
    est = analytics.approx_distinct_patients_per_worker(spark, folder)
    exact = reports.enrich_reports(spark, folder).where(~F.col("training")).groupBy("paymentPhone").agg(
        F.count_distinct("patientPhone").alias("true_patients"))
    rows = est.join(exact, "paymentPhone").collect()
    ok = [r for r in rows if abs(r.patients - r.true_patients) <= 0.05 * max(r.true_patients, 1)]
    assert len(ok) >= 0.95 * len(rows)
    assert all(r.patients <= r.reports for r in rows)


def test_daily_senders_within_five_percent(spark, folder):
    est = analytics.approx_daily_distinct_senders(spark, folder)
    raw = spark.read.parquet(f"{folder}/rawmessages.parquet")
    exact = raw.groupBy(F.to_date("Report_Date").alias("day")).agg(
        F.count(F.lit(1)).alias("true_messages"), F.count_distinct("Sender_Phone_Number").alias("true_senders"))
    rows = est.join(exact, "day").collect()
    assert all(r.messages == r.true_messages for r in rows)
    ok = [r for r in rows if abs(r.senders - r.true_senders) <= 0.05 * max(r.true_senders, 1)]
    assert len(ok) >= 0.95 * len(rows)


def test_lag_quantiles_are_actual_values_near_the_exact_rank(spark, folder):
    est = {r.month: r for r in analytics.approx_report_lag_quantiles(spark, folder).collect()}
    lags = reports.enrich_reports(spark, folder).select(
        F.trunc("serviceDate", "month").alias("month"), analytics.lag_hours().alias("lag"))
    w = Window.partitionBy("month").orderBy("lag")
    ranked = lags.withColumn("rank", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(
        Window.partitionBy("month")))
    for month, group in _by_month(ranked.collect()).items():
        n = len(group)
        values = [g.lag for g in group]
        assert est[month].reports == n
        for q, got in ((0.5, est[month].p50), (0.9, est[month].p90), (0.99, est[month].p99)):
            target = max(1, int(round(q * n)))
            positions = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert positions, "quantile is not an actual value"
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n) + 1


def test_frequent_patients_meet_the_bounds(spark, folder):
    phi = 0.0005
    unique = reports.dedupe_reports(spark, folder).where(
        F.col("patientPhone").isNotNull() & (F.col("patientPhone") != ""))
    n = unique.count()
    exact = dict(unique.groupBy("patientPhone").count().collect())
    got = dict(analytics.approx_frequent_patients(spark, folder, phi).collect())
    assert {p for p, c in exact.items() if c >= phi * n} <= set(got)
    assert all(exact[p] >= (phi - 0.0001) * n and abs(c - exact[p]) <= 0.0001 * n for p, c in got.items())


def _by_month(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.month, r.rank)):
        out.setdefault(r.month, []).append(r)
    return out
