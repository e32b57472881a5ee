"""Parsing of hand-typed dates and the monthly pay-period arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day, month and a four-digit year above zero separated by dots, after cleaning.
DAY_FIRST_PATTERN = r"^([0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4})\z"
# Roster training days: day, month and a two-digit year.
SHORT_YEAR_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}\z"
# Two-digit years from this value up belong to the 1900s.
SHORT_YEAR_PIVOT = 69


def dotted_digits(text: Column) -> Column:
    """Replace each run of non-ASCII-digit characters with one dot and drop a
    leading dot. A trailing dot stays, so such text later fails to parse."""
    return F.regexp_replace(F.regexp_replace(text, r"[^0-9]+", "."), r"^\.", "")


def strict_day_month_year(text: Column) -> Column:
    """``d.m.yyyy`` naming a real date with a year above zero, else null.

    Text of another shape becomes empty and fails the parse, so ``text`` is
    referenced once and the expression stays small when Catalyst inlines it.
    """
    return F.try_to_date(F.regexp_extract(text, DAY_FIRST_PATTERN, 1), "d.M.yyyy")


def day_first_date(text: Column) -> Column:
    """A hand-typed day-first date after separator cleaning, or null."""
    return strict_day_month_year(dotted_digits(text))


def short_year_date(text: Column) -> Column:
    """``d.m.yy`` with years 69-99 in the 1900s and 00-68 in the 2000s."""
    parsed = F.when(text.rlike(SHORT_YEAR_PATTERN), F.try_to_date(text, "d.M.yy"))
    late = F.substring_index(text, ".", -1).cast("int") >= SHORT_YEAR_PIVOT
    return F.add_months(parsed, F.when(late, -1200).otherwise(0))


def at_midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def date_and_clock(text: Column) -> Column:
    """``yyyy-mm-dd`` as that day at 00:00 and ``yyyy-mm-dd hh:mm:ss`` as that
    time; any other text gives null. No time zone is involved."""
    day_part = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    date_only = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    with_clock = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    seconds = (F.substring(text, 12, 2).cast("int") * 3600
               + F.substring(text, 15, 2).cast("int") * 60
               + F.substring(text, 18, 2).cast("int"))
    return (F.when(date_only, at_midnight(day_part))
             .when(with_clock, F.timestamp_add("SECOND", seconds, at_midnight(day_part))))


def visit_date(text: Column) -> Column:
    """Survey visit dates: ISO date, ISO date-time (its date) or month-first
    ``M/D/yyyy``; anything else is null."""
    iso = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    iso_time = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    month_first = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")
    return (F.when(iso | iso_time, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
             .when(month_first, F.try_to_date(text, "M/d/yyyy")))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def months_completed(anchor: Column, d: Column) -> Column:
    """Largest m with add_months(anchor, m) <= d (may be negative).

    add_months keeps the day of month and clamps it to the end of a shorter
    month; every bound is counted from the anchor, never from the bound
    before it.
    """
    k = (F.year(d) - F.year(anchor)) * 12 + F.month(d) - F.month(anchor)
    return k - F.when(F.add_months(anchor, k) > d, 1).otherwise(0)


def with_day_first_date(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the cleaned day-first parse of ``text_col``."""
    return df.withColumn(out_col, day_first_date(F.col(text_col)))


def with_pay_period_due(df: DataFrame, training_col: str, service_col: str, as_of: Column,
                        out_col: str = "payment_due") -> DataFrame:
    """Adds ``out_col``: end of the completed monthly pay period holding the
    service date.

    Periods run from the day after training in steps of one calendar month.
    Null before the first period, for a period not yet over at ``as_of``,
    and when the training date is unknown.
    """
    staged = df.withColumn("__anchor", F.date_add(F.col(training_col), 1))
    staged = staged.withColumn("__m", months_completed(F.col("__anchor"), F.col(service_col)))
    staged = staged.withColumn("__due", F.add_months(F.col("__anchor"), F.col("__m") + 1))
    due = F.when((F.col("__m") >= 0) & (at_midnight(F.col("__due")) <= as_of), F.col("__due"))
    return staged.withColumn(out_col, due).drop("__anchor", "__m", "__due")
