"""Treatment effects on how much workers report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import at_midnight


def monthly_reports(calendar: DataFrame, end_dates: DataFrame, counts: DataFrame) -> DataFrame:
    """(number, y): reports a month of every worker over the completed pay periods before their end date.

    Reports are not capped, and months without any count as 0. Workers without a whole month have no row.
    """
    ends = end_dates.select(F.col("reporting_number").alias("ended"), "endline")
    months = (calendar.join(ends, F.col("reporting_number") == F.col("ended"), "left")
              .where(F.col("endline").isNull() | (at_midnight(F.col("period_end")) <= F.col("endline"))))
    sent = counts.select(F.col("paymentPhone").alias("reporting_number"), F.col("payment_due").alias("period_end"), "reports")
    return months.join(sent, ["reporting_number", "period_end"], "left").groupBy(F.col("reporting_number").alias("number")).agg(
        (F.coalesce(F.sum("reports"), F.lit(0)) / F.count(F.lit(1))).alias("y"))


def effects_by_arm(workers: DataFrame) -> DataFrame:
    """Mean of ``y`` per arm, its difference from arm 0, and the standard error of that difference.

    ``workers`` has number, treat, phone_ps and y. Workers of one supervisor may
    be alike, so deviations are added up per supervisor before they are
    squared; a worker without one stands alone. Only sums per supervisor and
    arm are joined. Without an arm 0 there is nothing to compare with.
    """
    arms = workers.groupBy("treat").agg(F.count(F.lit(1)).alias("workers"), F.avg("y").alias("mean_reports"))
    team = F.coalesce(F.concat(F.lit("team "), "phone_ps"), F.concat(F.lit("worker "), "number"))
    deviations = workers.join(F.broadcast(arms), "treat").groupBy(team.alias("team"), "treat").agg(
        F.sum((F.col("y") - F.col("mean_reports")) / F.col("workers")).alias("d"))
    control = deviations.where("treat = 0").select("team", F.col("d").alias("d0"))
    # The part of the summed (d - d0)^2 that an arm's own teams give; for arm 0 that is minus the sum of its squares.
    own = deviations.join(control, "team", "left").groupBy("treat").agg(
        F.sum(F.col("d") * F.col("d") - 2 * F.col("d") * F.coalesce("d0", F.lit(0.0))).alias("own"))
    # One row per arm.
    of_base = lambda value: F.max(F.when(F.col("treat") == 0, value)).over(Window.partitionBy())
    compared = arms.join(own, "treat").withColumns({"mean_0": of_base(F.col("mean_reports")), "control": of_base(-F.col("own"))})
    squares = F.col("own") + F.col("control")
    is_base = F.col("treat") == 0
    return compared.select(
        "treat", "workers", "mean_reports", F.when(is_base, 0.0).otherwise(F.col("mean_reports") - F.col("mean_0")).alias("effect"),
        F.when(is_base | (squares < 0), 0.0).otherwise(F.sqrt(squares)).alias("std_error"))
