"""Monitoring and audit views over reports, payouts, calls and events.

Each is one or two aggregations over the enriched report table or the raw
tables; all are partially aggregated before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.config import AS_OF, CALL_LOOKBACK_DAYS, EVENT_NAMES, LATE_DAYS, REPORT_CAP, UNKNOWN_EVENT_TIME, as_datetime, \
    prepare_session, ntz
from fieldledger.functions.dates import at_midnight, month_start, week_start
from fieldledger.operators import cleaning, enrichment, payments, volume
from fieldledger.plans import payments as payment_plans
from fieldledger.plans import reports as report_plans
from fieldledger.plans.reports import enriched_reports, enrichment_inputs
from fieldledger.sources.tables import scan_call_events, scan_raw_reports


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def lag_hours() -> F.Column:
    """Hours from the service day at 00:00 to the report time."""
    return (F.unix_micros(F.col("timestamp").cast("timestamp")) -
            F.unix_micros(at_midnight(F.col("serviceDate")).cast("timestamp"))) / F.lit(3.6e9)


# Raw-history volume

def daily_message_volume(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return volume.daily_volume(scan_raw_reports(spark, root))


def recent_daily_volume(spark: SparkSession, root: str, n: int = 150) -> DataFrame:
    return volume.last_n_days(daily_message_volume(spark, root), n)


def approx_daily_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: exact message count, estimated distinct senders (HLL++)."""
    prepare_session(spark)
    raw = scan_raw_reports(spark, root)
    return raw.groupBy(F.to_date("Report_Date").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("Sender_Phone_Number", 0.01).alias("senders"))


def shared_content_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids sent from several numbers, with the sender that is credited."""
    prepare_session(spark)
    normalized = cleaning.normalize_reports(scan_raw_reports(spark, root))
    first = F.min(F.struct("timestamp", "senderPhone")).alias("first")
    agg = normalized.groupBy("_id").agg(F.count_distinct("senderPhone").alias("senders"),
                                        F.count(F.lit(1)).alias("rows"), first)
    return agg.where(F.col("senders") >= 2).select(
        "_id", "senders", "rows", F.col("first.senderPhone").alias("credited_sender"),
        F.col("first.timestamp").alias("first_timestamp"))


def resend_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per sender: raw rows, exact repeats, distinct ids, rows kept and dropped.

    The messages are read once: equal ones become a row with their count,
    those become one row per id and sender, and the id's first sender keeps it.
    """
    prepare_session(spark)
    raw = scan_raw_reports(spark, root)
    rows = cleaning.normalize_reports(raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n")))
    per_sender = rows.groupBy("_id", "senderPhone").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.min("timestamp").alias("first"))
    mine = F.struct("first", "senderPhone")
    marked = per_sender.withColumn("kept", (mine == F.min(mine).over(Window.partitionBy("_id"))).cast("long"))
    out = marked.groupBy("senderPhone").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"), F.sum("kept").alias("kept"))
    return out.select("senderPhone", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias(
        "exact_repeats"), "distinct_ids", "kept", (F.col("rows") - F.col("kept")).alias("dropped"))


# Enriched-report views

def patient_visit_history(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_reports(spark, root).where(~F.col("training") & F.col("patientPhone").isNotNull()
                                           & (F.col("patientPhone") != ""))
    return e.groupBy("patientPhone").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("paymentPhone").alias("workers"),
        F.count_distinct("patientName").alias("names"), F.min("serviceDate").alias("first_visit"),
        F.max("serviceDate").alias("last_visit"), F.array_sort(F.collect_set("code")).alias("codes"))


def high_volume_days(spark: SparkSession, root: str, threshold: int = 15) -> DataFrame:
    e = enriched_reports(spark, root, keep_status=True).where(~F.col("training"))
    agg = e.groupBy("paymentPhone", "serviceDate").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("patientPhone").alias("patients"),
        F.count_if(F.col("date_status") != "accepted").alias("fallback"), F.max("chw_district").alias("chw_district"))
    return agg.where(F.col("reports") >= threshold)


def date_repair_summary(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_reports(spark, root, keep_status=True)
    s = F.col("date_status")
    agg = e.groupBy("paymentPhone").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(s == "accepted").alias("accepted"),
        F.count_if(s == "unparseable").alias("unparseable"), F.count_if(s == "future").alias("future"),
        F.count_if(s == "before_training").alias("before_training"))
    return agg.withColumn("fallback_share", (F.col("reports") - F.col("accepted")).cast("double") / F.col("reports"))


def district_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_reports(spark, root).where(~F.col("training"))
    return e.groupBy("chw_district", month_start(F.col("serviceDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("paymentPhone").alias("workers"),
        F.count_distinct("patientPhone").alias("patients"), F.count_if("invalid").alias("invalid"))


def call_outcomes_by_worker(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_reports(spark, root).where(~F.col("training"))
    agg = e.groupBy("paymentPhone", month_start(F.col("serviceDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("called").alias("called"),
        F.count_if(F.col("attempted") & ~F.col("called")).alias("attempted_only"),
        F.count_if("noConsent").alias("no_consent"),
        F.count_if(~F.col("called") & ~F.col("attempted") & ~F.col("noConsent")).alias("never_tried"))
    return agg.withColumn("call_share", F.col("called").cast("double") / F.col("reports"))


def report_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_reports(spark, root)
    start = at_midnight(F.col("serviceDate"))
    lag_lt = lambda days: F.col("timestamp") < start + F.make_dt_interval(F.lit(days))
    lag_le = lambda days: F.col("timestamp") <= start + F.make_dt_interval(F.lit(days))
    return e.groupBy(month_start(F.col("serviceDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(lag_lt(1)).alias("same_day"),
        F.count_if(~lag_lt(1) & lag_lt(8)).alias("week"),
        F.count_if(~lag_lt(8) & lag_le(LATE_DAYS)).alias("six_weeks"),
        F.count_if(~lag_le(LATE_DAYS)).alias("over"))


def approx_report_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per service month: exact count and approximate lag quantiles in hours
    (relative rank error at most 1/10000)."""
    e = enriched_reports(spark, root).withColumn("lag_hours", lag_hours())
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], 10000)
    agg = e.groupBy(month_start(F.col("serviceDate")).alias("month")).agg(F.count(F.lit(1)).alias("reports"),
                                                                          q.alias("q"))
    return agg.select("month", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_patients_per_worker(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_reports(spark, root).where(~F.col("training"))
    agg = e.groupBy("paymentPhone").agg(F.count(F.lit(1)).alias("reports"),
                                        F.approx_count_distinct("patientPhone", 0.01).alias("patients"))
    return agg.withColumn("patients", F.least("patients", "reports"))


def approx_frequent_patients(spark: SparkSession, root: str, phi: float = 0.0005) -> DataFrame:
    """Patient phones holding at least ``phi`` of all unique reports.

    Counts are exact (a partially aggregated group-by), which meets any
    approximation bound; the threshold is a scalar subquery over the same
    reports, so no join or collect is needed.
    """
    unique = report_plans.dedupe_reports(spark, root).where(
        F.col("patientPhone").isNotNull() & (F.col("patientPhone") != ""))
    total = unique.select(F.count(F.lit(1))).scalar()
    counts = unique.groupBy("patientPhone").agg(F.count(F.lit(1)).alias("reports"))
    return counts.where(F.col("reports") >= F.lit(phi) * total)


def worker_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    inp = enrichment_inputs(spark, root)
    cw = enrichment.reduce_crosswalk(inp.crosswalk)
    roster = enrichment.translated_roster(inp.roster, cw, inp.crosswalk_bytes).select("reporting_number")
    ends = enrichment.latest_end_dates(inp.end_dates, cw, inp.crosswalk_bytes)
    e = enriched_reports(spark, root)
    agg = e.groupBy(F.col("paymentPhone").alias("reporting_number")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("training").alias("training_reports"),
        F.count_if("invalid").alias("invalid_reports"),
        F.count_distinct(F.when(~F.col("training"), F.col("serviceDate"))).alias("active_days"),
        F.min("serviceDate").alias("first_service"), F.max("serviceDate").alias("last_service"))
    out = roster.join(agg, "reporting_number", "left").join(ends, "reporting_number", "left")
    return out.select("reporting_number", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                            ("reports", "training_reports", "invalid_reports", "active_days")],
                      "first_service", "last_service", "endline")


def worker_weekly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per rostered worker, every week from the week after training to the
    latest service week in the data, with reports and active days (0 allowed).

    The week grid is generated per worker, so it grows with workers times
    weeks, never with reports.
    """
    roster = report_plans.translated_roster(spark, root)
    e = enriched_reports(spark, root).where(~F.col("training"))
    last_week = e.select(week_start(F.max("serviceDate"))).scalar()
    first_week = week_start(F.date_add("training_date", 1))
    weeks = F.when(first_week <= last_week, F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS")))
    grid = roster.where(F.col("training_date").isNotNull()).select(
        "reporting_number", F.explode(weeks).alias("week"))
    weekly = e.groupBy(F.col("paymentPhone").alias("reporting_number"), week_start(F.col("serviceDate")).alias(
        "week")).agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("serviceDate").alias("active_days"))
    out = grid.join(weekly, ["reporting_number", "week"], "left")
    return out.select("reporting_number", "week", F.coalesce("reports", F.lit(0)).alias("reports"),
                      F.coalesce("active_days", F.lit(0)).alias("active_days"))


def supervisor_team_summary(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_reports(spark, root).where(F.col("phone_ps").isNotNull())
    return e.groupBy("phone_ps", month_start(F.col("serviceDate")).alias("month")).agg(
        F.count_distinct("paymentPhone").alias("workers"), F.count(F.lit(1)).alias("reports"),
        F.count_if("training").alias("training"), F.count_if("invalid").alias("invalid"),
        F.count_if("called").alias("called"))


# Payment views

def over_cap_periods(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    c = payment_plans.worker_period_counts(spark, root, as_of)
    return c.where(F.col("reports") > REPORT_CAP).select(
        "paymentPhone", "payment_due", "reports", (F.col("reports") - REPORT_CAP).alias("excess"), "treat",
        "chw_district")


def payout_totals_by_month(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    counts = payment_plans.worker_period_counts(spark, root, as_of)
    w = payments.worker_payouts(counts).groupBy(month_start(F.col("payment_due")).alias("month")).agg(
        F.count(F.lit(1)).alias("workers_paid"), F.sum("payment").alias("worker_total"),
        F.sum("reports").alias("reports"))
    s = payments.supervisor_payouts(counts).groupBy(month_start(F.col("payment_due")).alias("month")).agg(
        F.count(F.lit(1)).alias("supervisors_paid"), F.sum("payment").alias("supervisor_total"))
    out = w.join(s, "month", "full_outer")
    return out.select("month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                 ("workers_paid", "worker_total", "supervisors_paid", "supervisor_total", "reports")])


def payout_by_arm(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    counts = payment_plans.worker_period_counts(spark, root, as_of)
    paid = payments.worker_payouts(counts).select(F.col("number").alias("paymentPhone"), "payment_due", "payment")
    rows = counts.join(paid, ["paymentPhone", "payment_due"])
    agg = rows.groupBy("treat", month_start(F.col("payment_due")).alias("month")).agg(
        F.count_distinct("paymentPhone").alias("workers"), F.sum("reports").alias("reports"),
        F.sum("counted").alias("counted"), F.sum("payment").alias("worker_pay"))
    return agg.withColumn("mean_counted", F.col("counted").cast("double") / F.col("workers"))


def payment_exclusions(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per worker and service month, why reports were or were not paid."""
    when = as_datetime(as_of, AS_OF)
    e = enriched_reports(spark, root)
    late = payments.is_late(F.col("timestamp"), F.col("serviceDate"))
    with_due = payments.assign_pay_period(e, when)
    cls = (F.when(F.col("training"), "training").when(F.col("invalid"), "invalid").when(late, "late")
            .when(F.col("payment_due").isNull(), "no_period").otherwise("paid"))
    classed = with_due.withColumn("class", cls)
    agg = classed.groupBy("paymentPhone", month_start(F.col("serviceDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.count_if(F.col("class") == k).alias(k) for k in ("training", "invalid", "late", "no_period", "paid")])
    return agg


def reports_after_due(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    when = as_datetime(as_of, AS_OF)
    due = payments.assign_pay_period(payments.filter_payable(enriched_reports(spark, root)), when)
    late = due.where(F.col("payment_due").isNotNull() & (F.col("timestamp") >= at_midnight(F.col("payment_due"))))
    return late.groupBy("paymentPhone", "payment_due").agg(F.count(F.lit(1)).alias("late_reports"),
                                                           F.max("timestamp").alias("latest"))


# Event-log views

def call_attempt_history(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    unique = report_plans.dedupe_reports(spark, root).select("_id", "timestamp")
    ev = scan_call_events(spark, root)
    known = ev.where(F.col("event").isin(list(EVENT_NAMES)) & (F.col("event_time") > ntz(UNKNOWN_EVENT_TIME)))
    per_report = known.groupBy(F.col("record._id").alias("_id")).agg(
        F.count_distinct(F.when(F.col("event") == "attempted", F.col("event_time"))).alias("attempts"),
        F.min(F.when(F.col("event") == "attempted", F.col("event_time"))).alias("first_attempt"),
        F.min(F.when(F.col("event") == "called", F.col("event_time"))).alias("called_at"),
        F.min(F.when(F.col("event") == "noConsent", F.col("event_time"))).alias("refused_at"))
    joined = per_report.join(unique, "_id")
    hours = (F.unix_micros(F.col("called_at").cast("timestamp")) - F.unix_micros(F.col("timestamp").cast(
        "timestamp"))) / F.lit(3.6e9)
    return joined.select("_id", "attempts", "first_attempt", "called_at", "refused_at", hours.alias("hours_to_call"))


def event_log_integrity(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    ev = scan_call_events(spark, root)
    ids = cleaning.normalize_reports(scan_raw_reports(spark, root)).select("_id").distinct().withColumn(
        "__known", F.lit(True))
    # Equal log rows become one with their count, so the log is read and shuffled once.
    rows = ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("copies"))
    marked = rows.join(ids, rows["record"]["_id"] == ids["_id"], "left")
    copies_if = lambda cond: F.sum(F.when(cond, F.col("copies")).otherwise(0))
    epoch = ntz(UNKNOWN_EVENT_TIME)
    per_event = marked.groupBy("event").agg(
        F.sum("copies").alias("events"), F.count(F.lit(1)).alias("distinct_rows"),
        copies_if(F.col("__known").isNull()).alias("unknown_report"),
        copies_if(F.col("event_time") == epoch).alias("no_time"),
        F.min(F.when(F.col("event_time") > epoch, F.col("event_time"))).alias("first_time"),
        F.max(F.when(F.col("event_time") > epoch, F.col("event_time"))).alias("last_time"))
    return per_event.select("event", "events", F.col("event").isin(list(EVENT_NAMES)).alias("known_name"),
                      "unknown_report", (F.col("events") - F.col("distinct_rows")).alias("repeated"), "no_time",
                      "first_time", "last_time")


def late_event_report(spark: SparkSession, root: str, max_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    """Logged events from before their report arrived, or more than
    ``max_days`` days after the visit, as a check of the call center's log."""
    events = (scan_call_events(spark, root).where(F.col("event_time") != ntz(UNKNOWN_EVENT_TIME))
              .groupBy(F.col("record._id").alias("_id"), "event", "event_time").agg(F.count(F.lit(1)).alias("copies")))
    reports = enriched_reports(spark, root).select("_id", "timestamp", "serviceDate")
    last = at_midnight(F.date_add(F.col("serviceDate"), max_days))
    flagged = (events.join(reports, "_id")
               .withColumn("before_report", F.coalesce(F.col("event_time") < F.col("timestamp"), F.lit(False)))
               .withColumn("long_after", F.coalesce(F.col("event_time") > last, F.lit(False))))
    return flagged.where("before_report or long_after").select(
        "_id", "event", "event_time", "copies", "timestamp", "serviceDate", "before_report", "long_after")
