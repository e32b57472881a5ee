"""Daily message volume over the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(raw: DataFrame) -> DataFrame:
    """Messages with a service code per calendar day of arrival, raw rows as
    received (repeats count each time); days without messages are absent."""
    return raw.groupBy(F.to_date("Report_Date").alias("day")).agg(F.count("Service_Code").alias("messages"))


def daily_volume(raw: DataFrame) -> DataFrame:
    """Daily counts with empty days between the first and last shown as 0.

    Each counted day also yields the empty days up to the next one, so the
    messages are read once. The window runs over one row per day, a number
    that grows with the calendar and not with the data.
    """
    counts = daily_counts(raw).where(F.col("day").isNotNull())
    following = F.lead("day").over(Window.orderBy("day"))
    gap = F.sequence("day", F.coalesce(F.date_sub("next", 1), F.col("day")))
    days = counts.withColumn("next", following).select(F.col("day").alias("counted"), "messages",
                                                       F.explode(gap).alias("day"))
    return days.select("day", F.when(F.col("day") == F.col("counted"), F.col("messages")).otherwise(0).alias("messages"))


def last_n_days(volume: DataFrame, n: int = 150) -> DataFrame:
    """The ``n`` latest days, returned oldest first."""
    return volume.orderBy(F.desc("day")).limit(n).orderBy("day")
