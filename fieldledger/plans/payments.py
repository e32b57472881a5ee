"""Payment queries and the scheduled payment run."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import AS_OF, PREVIOUS_RUN, as_datetime, export_folder, measured_bytes, ntz, run_folder
from fieldledger.operators import effects, enrichment, payments
from fieldledger.plans.dimensions import worker_identity_groups
from fieldledger.plans.reports import (EnrichmentInputs, current_reports, enriched_from, enriched_reports, enrichment_inputs,
                                       unique_reports)
from fieldledger.sinks.files import export_csv, materialize


def report_pay_periods(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each payable report with its worker's completed pay period due date."""
    payable = payments.filter_payable(enriched_reports(spark, root))
    with_due = payments.assign_pay_period(payable, as_of_value(as_of))
    return with_due.select("_id", "paymentPhone", "serviceDate", "training_date", "payment_due")


def as_of_value(as_of) -> dt.datetime:
    return as_datetime(as_of, AS_OF)


def pay_calendar(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    inp = enrichment_inputs(spark, root)
    roster = enrichment.translated_roster(inp.roster, enrichment.reduce_crosswalk(inp.crosswalk), inp.crosswalk_bytes)
    return payments.pay_calendar(roster, as_of_value(as_of))


def worker_period_counts(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return payments.capped_counts(enriched_reports(spark, root), as_of_value(as_of))


def exported(payouts: DataFrame, key: str, when: dt.datetime) -> DataFrame:
    """Store payouts and export them as CSV, by due date and number.

    The export is stamped with ``when``, so a rerun replaces what a stopped
    run for the same time left of it.
    """
    spark = payouts.sparkSession
    stored = materialize(payouts, f"{run_folder(spark, 'payments')}/{key}")
    export_csv(stored, export_folder(spark), key, when, payments.PAYOUT_ORDER)
    return payments.sort_payouts(stored)


def worker_payouts(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """What each worker is owed per completed period, exported as ``workers``."""
    payouts = payments.worker_payouts(worker_period_counts(spark, root, as_of))
    return exported(payouts, "workers", as_of_value(as_of))


def supervisor_payouts(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """What each supervisor is owed per due date, exported as ``supers``."""
    payouts = payments.supervisor_payouts(worker_period_counts(spark, root, as_of))
    return exported(payouts, "supers", as_of_value(as_of))


def supervisor_payout_breakdown(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each worker's part in a supervisor's payment, to answer disputes."""
    return payments.supervisor_breakdown(worker_period_counts(spark, root, as_of))


def with_bonus(spark: SparkSession, root: str, rule: Column | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Each worker period's bonus under the caller's ``rule``, an expression over the columns of
    ``worker_period_counts``; without one, under the rule in force."""
    return payments.with_bonus(worker_period_counts(spark, root, as_of), payments.arm_bonus() if rule is None else rule)


def payments_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The scheduled payment run.

    Counts reports per period once, from the stored enriched table if the
    session names one; writes the worker and supervisor CSV exports sorted by
    due date and number, each into a folder stamped with ``as_of``
    (overwriting any partial output of an earlier attempt), logs row counts,
    and returns both payouts with a ``payee`` column.
    """
    when = as_of_value(as_of)
    counts = materialize(payments.capped_counts(current_reports(spark, root), when), f"{run_folder(spark, 'payments')}/period_counts")
    return payments.both_payouts(exported(payments.worker_payouts(counts), "workers", when),
                                 exported(payments.supervisor_payouts(counts), "supers", when))


def payout_settlement_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                          previous: dt.datetime | None = None) -> DataFrame:
    """What to transfer now: what is owed as known at ``as_of``, less what the
    run at ``previous`` paid from what was known then.

    Late reports and newer spreadsheets change old periods, so balances may
    be negative. Exported as ``settlement``, stamped with ``as_of``.
    """
    now, then = as_of_value(as_of), as_datetime(previous, PREVIOUS_RUN)
    owed, paid = (payments.payouts_of(payments.capped_counts(enriched_reports(spark, root, known_before=t), t))
                  for t in (now, then))
    balances = payments.compare_payouts(paid, owed, "paid", "owed", "balance").where(F.col("balance") != 0)
    stored = materialize(balances, f"{run_folder(spark, 'settlement')}/balances")
    export_csv(stored, export_folder(spark), "settlement", now, ("payee", "payment_due", "number"))
    return stored


def payout_policy_comparison(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                             policy: payments.Policy = payments.capped_supervisor_policy) -> DataFrame:
    """Each payout under the current rules next to that under a proposed ``policy``.

    The policy turns the capped period counts into rows of payee, number,
    payment_due and payment.
    """
    counts = materialize(worker_period_counts(spark, root, as_of), f"{run_folder(spark, 'policy')}/period_counts")
    return payments.compare_payouts(payments.payouts_of(counts), policy(counts), "current", "proposed", "difference")


# The inputs of a payment run in the order in which a settlement explains their changes.
CAUSES = ("time", "reports", "roster", "end_dates", "number_changes")


def settlement_causes(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                      previous: dt.datetime | None = None) -> DataFrame:
    """Each settlement balance split by what changed since the earlier run.

    One input after another is brought from its earlier to its later state,
    and the payouts are computed anew after each; a cause's share is what the
    payment changed by. Reports are made unique once, for all of these runs.
    """
    now, then = as_of_value(as_of), as_datetime(previous, PREVIOUS_RUN)
    work = run_folder(spark, "settlement_causes")
    before, after = (enrichment_inputs(spark, root, known_before=t) for t in (then, now))
    late = after if now >= then else before
    unique = materialize(unique_reports(spark, late, max(now, then)), f"{work}/reports")
    known = lambda t: unique.where(F.col("timestamp") < ntz(t))
    state = {"time": then, "reports": then, "inputs": before}
    later = {"time": {"time": now}, "reports": {"reports": now},
             "roster": {"inputs": ("roster", "roster_bytes")}, "end_dates": {"inputs": ("end_dates", "end_bytes")},
             "number_changes": {"inputs": ("crosswalk", "crosswalk_bytes")}}
    runs = []
    for i, cause in enumerate((None, *CAUSES)):
        for key, value in later.get(cause, {}).items():
            state[key] = replace(state["inputs"], **{f: getattr(after, f) for f in value}) if key == "inputs" else value
        enriched = enriched_from(state["inputs"], known(state["reports"]))
        counts = materialize(payments.capped_counts(enriched, state["time"]), f"{work}/counts-{i}")
        runs.append(payments.payouts_of(counts).select("payee", "number", "payment_due", F.lit(i).alias("run"), "payment"))
    paid = [F.sum(F.when(F.col("run") == i, F.col("payment")).otherwise(0)) for i in range(len(runs))]
    return reduce(DataFrame.unionByName, runs).groupBy("payee", "number", "payment_due").agg(
        *[(paid[i + 1] - paid[i]).alias(f"from_{cause}") for i, cause in enumerate(CAUSES)],
        (paid[-1] - paid[0]).alias("balance")).where("balance != 0")


def back_pay_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """What workers are still owed, or got too much, since their number changed more than once or was entered twice.

    Payouts are computed with each worker's group of numbers in place of one
    hop through the number changes, and compared with what the group's numbers
    are paid today. Exported as ``back_pay``, stamped with ``as_of``.
    """
    when, work = as_of_value(as_of), run_folder(spark, "back_pay")
    groups = materialize(worker_identity_groups(spark, root), f"{work}/groups")
    inp = enrichment_inputs(spark, root)
    unique = materialize(unique_reports(spark, inp), f"{work}/reports")
    by_group = groups.select(F.col("number").alias("old_number"), F.col("group_id").alias("new_payment_number"))
    size = measured_bytes(by_group)

    def paid(inputs: EnrichmentInputs) -> DataFrame:
        return payments.worker_payouts(payments.capped_counts(enriched_from(inputs, unique), when))

    today = enrichment.translate_keys(paid(inp), by_group, "number", "number", size)
    owed = paid(replace(inp, crosswalk=by_group, crosswalk_bytes=size))
    kind = F.lit("worker").alias("payee")
    balances = payments.compare_payouts(today.select(kind, "*"), owed.select(kind, "*"), "paid", "owed", "balance").where("balance != 0")
    rostered = groups.groupBy(F.col("group_id").alias("number")).agg(F.count_if("rostered").alias("rostered"))
    stored = materialize(balances.join(rostered, "number", "left").select(
        "number", "payment_due", "owed", "paid", "balance", F.coalesce("rostered", F.lit(0)).alias("rostered")), f"{work}/balances")
    export_csv(stored, export_folder(spark), "back_pay", when, payments.PAYOUT_ORDER)
    return stored


def treatment_effects(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How many more reports a month workers send under each arm than under arm 0, and how certain that is."""
    inp = enrichment_inputs(spark, root)
    changes = enrichment.reduce_crosswalk(inp.crosswalk)
    roster = enrichment.translated_roster(inp.roster, changes, inp.crosswalk_bytes)
    ends = enrichment.latest_end_dates(inp.end_dates, changes, inp.crosswalk_bytes)
    monthly = effects.monthly_reports(payments.pay_calendar(roster, as_of_value(as_of)), ends, worker_period_counts(spark, root, as_of))
    workers = roster.where("treat is not null").select(F.col("reporting_number").alias("number"), "treat", "phone_ps").join(monthly, "number")
    return effects.effects_by_arm(materialize(workers, f"{run_folder(spark, 'effects')}/workers"))


def recounted_visits(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Visits that count more than once towards pay because they were typed differently when sent again."""
    return payments.recounted_visits(enriched_reports(spark, root), as_of_value(as_of))
