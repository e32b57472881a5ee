"""Monthly payouts of workers and supervisors.

A report is payable when it is neither training nor after the worker's end
date and was sent at most six weeks after the visit. Each payable report
falls into a monthly pay period counted from the day after training; the
period is paid once it is complete. Counts per worker and period are capped,
then priced by the arm's rate on top of a base amount. Supervisors are paid
from the sum of their workers' already capped counts, with no second cap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.config import (AS_OF, BASE_PAYMENT, LATE_DAYS, REPORT_CAP, SUPERVISOR_RATES, WORKER_RATES,
                                ntz)
from fieldledger.functions.dates import at_midnight, months_completed, with_pay_period_due
from fieldledger.functions.payouts import tiered_payment

PAYOUT_COLUMNS = ("number", "payment", "reports", "payment_due")
PAYOUT_ORDER = ("payment_due", "number")


def is_late(timestamp: Column, service_date: Column, days: int = LATE_DAYS) -> Column:
    """Sent more than ``days`` after the visit day at 00:00; exactly that many stays."""
    return timestamp > at_midnight(service_date) + F.make_dt_interval(F.lit(days))


def filter_payable(enriched: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    return enriched.where(~F.col("training") & ~F.col("invalid")
                          & ~F.coalesce(is_late(F.col("timestamp"), F.col("serviceDate"), late_days), F.lit(False)))


def assign_pay_period(payable: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Adds ``payment_due``: end of the completed pay period of the service
    date, or null. A closed-form expression per row, so no join or shuffle."""
    return with_pay_period_due(payable, "training_date", "serviceDate", ntz(as_of))


def paid_reports(enriched: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payable reports of completed pay periods, those above the cap included."""
    return assign_pay_period(filter_payable(enriched), as_of).where(F.col("payment_due").isNotNull())


# Characters with the Unicode property White_Space.
WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def recounted_visits(enriched: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Visits with several paid reports that differ only in how they were typed:
    phones are compared by their digits, names and codes without white space."""
    typed = {"patientPhone": F.regexp_replace("patientPhone", "[^0-9]", ""),
             "patientName": F.regexp_replace("patientName", WHITE_SPACE, ""),
             "code": F.regexp_replace("code", WHITE_SPACE, "")}
    known = paid_reports(enriched, as_of).withColumns(typed).where(" and ".join(f"{c} != ''" for c in typed))
    return known.groupBy("paymentPhone", "serviceDate", *typed).agg(
        F.min("payment_due").alias("payment_due"), F.count(F.lit(1)).alias("reports"),
        F.array_sort(F.collect_list("_id")).alias("ids")).where("reports > 1")


def pay_calendar(roster: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every completed monthly pay period of every worker with a training date."""
    anchor = F.date_add(F.col("training_date"), 1)
    n = months_completed(F.col("__anchor"), F.to_date(ntz(as_of)))
    # The period ending on the cut-off day counts only if the cut-off is at
    # or after its midnight, which holds for any time on that day.
    periods = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return (roster.where(F.col("training_date").isNotNull())
            .withColumn("__anchor", anchor)
            .select("reporting_number", "__anchor", F.explode(periods).alias("period"))
            .select("reporting_number", F.col("period").cast("int").alias("period"),
                    F.add_months(F.col("__anchor"), F.col("period")).alias("period_start"),
                    F.add_months(F.col("__anchor"), F.col("period") + 1).alias("period_end")))


def count_per_period(with_due: DataFrame, cap: int = REPORT_CAP,
                     attributes: tuple[str, ...] = ("phone_ps", "treat", "chw_district")) -> DataFrame:
    """Reports per worker and completed period, capped at ``cap``.

    The worker's attributes come from the one roster row of its payment
    number, so they are constant within a group and ride along as keys.
    Partial aggregation runs before the shuffle, so a worker with a huge
    share of reports costs one row per task, not one task.
    """
    keyed = with_due.where(F.col("paymentPhone").isNotNull() & F.col("payment_due").isNotNull())
    counts = keyed.groupBy("paymentPhone", "payment_due", *attributes).agg(F.count(F.lit(1)).alias("reports"))
    return counts.select("paymentPhone", "payment_due", "reports",
                         F.least(F.col("reports"), F.lit(cap)).cast("long").alias("counted"), *attributes)


def capped_counts(enriched: DataFrame, as_of: dt.datetime = AS_OF, cap: int = REPORT_CAP) -> DataFrame:
    return count_per_period(assign_pay_period(filter_payable(enriched), as_of), cap)


def arm_bonus(rates: Mapping[int, int] = WORKER_RATES) -> Column:
    """The bonus rule in force: capped reports times the rate of the worker's arm."""
    return tiered_payment(F.col("counted"), F.col("treat"), rates, 0)


def with_bonus(counts: DataFrame, rule: Column) -> DataFrame:
    """Adds ``bonus``, a whole amount that ``rule`` gives from the columns of each row; null where it gives null.

    A rule is an expression over any of the columns, so it runs where the
    rows are and a table of any size can be priced by it. A rule that gives
    fractions is rounded down.
    """
    return counts.withColumn("bonus", F.floor(rule).cast("long"))


def worker_payouts(counts: DataFrame, rule: Column | None = None, base: int = BASE_PAYMENT) -> DataFrame:
    """Base amount plus bonus, if any, of every worker and period with a counted report."""
    paid = with_bonus(counts.where(F.col("counted") > 0), arm_bonus() if rule is None else rule)
    return paid.select(F.col("paymentPhone").alias("number"), (F.lit(base).cast("long") + F.coalesce("bonus", F.lit(0))).alias("payment"),
                       "reports", "payment_due")


def supervisor_payouts(counts: DataFrame, rates: Mapping[int, int] = SUPERVISOR_RATES,
                       base: int = BASE_PAYMENT, cap: int | None = None) -> DataFrame:
    """Per supervisor and due date: summed reports and capped counts; the arm
    is that of the row with the smallest worker number among rows with one.
    The sum has no cap of its own unless ``cap`` sets one."""
    arm = F.min(F.when(F.col("treat").isNotNull(), F.struct("paymentPhone", "treat")))["treat"]
    per_super = (counts.where(F.col("phone_ps").isNotNull())
                 .groupBy("phone_ps", "payment_due")
                 .agg(F.sum("reports").alias("reports"), F.sum("counted").alias("counted"), arm.alias("treat")))
    if cap is not None:
        per_super = per_super.withColumn("counted", F.least(F.col("counted"), F.lit(cap)))
    return (per_super.where(F.col("counted") > 0)
            .select(F.col("phone_ps").cast("string").alias("number"),
                    tiered_payment(F.col("counted"), F.col("treat"), rates, base).alias("payment"),
                    F.col("reports").cast("long").alias("reports"), "payment_due"))


def supervisor_breakdown(counts: DataFrame, rates: Mapping[int, int] = SUPERVISOR_RATES,
                         base: int = BASE_PAYMENT) -> DataFrame:
    """The rows behind ``supervisor_payouts``: each worker's counts, the arm
    that set the supervisor's rate, and the amount they add to the payment.
    A window holds one supervisor's team for one due date."""
    team = Window.partitionBy("phone_ps", "payment_due")
    arm = F.min(F.when(F.col("treat").isNotNull(), F.struct("paymentPhone", "treat"))).over(team)["treat"]
    rated = counts.where(F.col("phone_ps").isNotNull()).withColumn("rate_treat", arm)
    return rated.select(
        F.col("phone_ps").cast("string").alias("number"), "payment_due", "paymentPhone", "treat", "reports", "counted",
        "rate_treat", tiered_payment(F.col("counted"), F.col("rate_treat"), rates, 0).alias("amount"),
        tiered_payment(F.sum("counted").over(team), F.col("rate_treat"), rates, base).alias("payment"))


def sort_payouts(payouts: DataFrame) -> DataFrame:
    return payouts.orderBy(*PAYOUT_ORDER)


def both_payouts(workers: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Worker and supervisor payouts as one table; equal numbers are told apart by ``payee``."""
    return (workers.select(F.lit("worker").alias("payee"), *PAYOUT_COLUMNS)
            .unionByName(supervisors.select(F.lit("supervisor").alias("payee"), *PAYOUT_COLUMNS)))


def payouts_of(counts: DataFrame) -> DataFrame:
    """Both payouts under the current rules."""
    return both_payouts(worker_payouts(counts), supervisor_payouts(counts))


# Turns capped period counts into rows of payee, number, payment_due and payment.
Policy = Callable[[DataFrame], DataFrame]


def capped_supervisor_policy(counts: DataFrame, cap: int = REPORT_CAP) -> DataFrame:
    """The current rules, but a supervisor's summed reports are capped as well."""
    return both_payouts(worker_payouts(counts), supervisor_payouts(counts, cap=cap))


def compare_payouts(before: DataFrame, after: DataFrame, before_name: str, after_name: str,
                    change_name: str) -> DataFrame:
    """Payments of two payout tables side by side, 0 where one lacks the row, and their difference.

    Both are summed in one aggregate, which is also right for null keys.
    """
    zero = F.lit(0).cast("long")
    payment = F.col("payment").cast("long")
    keys = ["payee", "number", "payment_due"]
    rows = (before.select(*keys, payment.alias("b"), zero.alias("a"))
            .unionByName(after.select(*keys, zero.alias("b"), payment.alias("a"))))
    sums = rows.groupBy(*keys).agg(F.sum("b").alias(before_name), F.sum("a").alias(after_name))
    return sums.withColumn(change_name, F.col(after_name) - F.col(before_name))
