"""One-off migrations of the legacy message collection.

Call outcomes stored as flags and attempt times on legacy messages become
event-log entries, inserted only when their key is new; stored service
dates are re-derived from the original typed text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldledger.config import UNKNOWN_EVENT_TIME, bounded_broadcast, ntz
from fieldledger.functions.dates import at_midnight, day_first_date, strict_day_month_year
from fieldledger.operators.cleaning import normalized_fields
from fieldledger.schemas import CALL_EVENT

CANDIDATE_COLUMNS = ("message_id", "event", "event_time", "record_id", "senderPhone", "timestamp", "ogServiceDate",
                     "patientName", "patientPhone", "code", "updates_code")
RECORD_FIELDS = ("senderPhone", "timestamp", "ogServiceDate", "patientName", "patientPhone", "code")


def legacy_event_candidates(legacy: DataFrame) -> DataFrame:
    """One row per event a legacy message implies: ``called`` and
    ``noConsent`` at the unknown time, one ``attempted`` per attempt time.

    The events of a message are built as one array and exploded, so the
    collection is scanned once.
    """
    epoch = ntz(UNKNOWN_EVENT_TIME)
    event = T.StructType([T.StructField("event", T.StringType()), T.StructField("event_time", T.TimestampNTZType()),
                          T.StructField("updates_code", T.StringType())])
    none = F.array().cast(T.ArrayType(event))
    called = F.when(F.coalesce(F.col("called"), F.lit(False)),
                    F.array(F.struct(F.lit("called").alias("event"), epoch.alias("event_time"),
                                     F.col("code").alias("updates_code")))).otherwise(none)
    attempted = F.transform(F.coalesce(F.col("attempts"), F.array().cast("array<timestamp_ntz>")),
                            lambda t: F.struct(F.lit("attempted").alias("event"), t.alias("event_time"),
                                               F.lit(None).cast("string").alias("updates_code")))
    refused = F.when(F.coalesce(F.col("noConsent"), F.lit(False)),
                     F.array(F.struct(F.lit("noConsent").alias("event"), epoch.alias("event_time"),
                                      F.lit(None).cast("string").alias("updates_code")))).otherwise(none)
    record = normalized_fields(lambda name: F.col("originalEntry")[name])
    events = legacy.select(F.col("_id").alias("message_id"), *record,
                           F.explode(F.concat(called, attempted.cast(T.ArrayType(event)), refused)).alias("e"))
    return events.select("message_id", "e.event", "e.event_time", F.col("_id").alias("record_id"),
                         *RECORD_FIELDS, "e.updates_code")


def one_per_key(candidates: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` fields of one candidate per key as ``row``, the key's fields as ``new0``, ``new1``, ...

    ``keys`` are field paths, dotted for nested fields; nulls are equal.
    """
    return candidates.groupBy(*[F.col(path).alias(f"new{i}") for i, path in enumerate(keys)]).agg(
        F.min(F.struct(*keep)).alias("row"))


def absent_rows(unique: DataFrame, existing: DataFrame, keys: Sequence[str], key_bytes: int | None = None) -> DataFrame:
    """The rows of ``one_per_key`` whose key no ``existing`` row has in its fields ``keys``. Values compare exactly.

    A long table is first reduced to the rows that have a wanted key. With
    few candidates, as their measured ``key_bytes`` tell, these keys are
    broadcast, so the table is read in place and hardly any of it is shuffled.
    """
    wanted = unique.select(*[f"new{i}" for i in range(len(keys))])
    known = existing.select(*[F.col(path).alias(f"old{i}") for i, path in enumerate(keys)])
    same = [F.col(f"new{i}").eqNullSafe(F.col(f"old{i}")) for i in range(len(keys))]
    met = known.join(bounded_broadcast(wanted, key_bytes), same, "left_semi").distinct()
    return unique.join(met, same, "left_anti").select("row.*")


# The key of an event among the candidates and in the log.
CANDIDATE_KEY = ("event_time", "event", "record_id")
EVENT_KEY = ("event_time", "event", "record._id")


def code_corrections(events: DataFrame) -> DataFrame:
    """Per report, the code that the latest ``called`` event corrected it to;
    the greatest code among equal times."""
    corrected = events.where((F.col("event") == "called") & F.col("updates.code").isNotNull())
    return corrected.groupBy(F.col("record._id").alias("_id")).agg(
        F.max(F.struct("event_time", "updates.code"))["code"].alias("code"))


def as_log_rows(events: DataFrame) -> DataFrame:
    """Flat event rows in the nested layout of the event log. Rows without a column ``updates_code`` update nothing."""
    record = F.struct(F.col("record_id").alias("_id"), *[F.col(c) for c in RECORD_FIELDS])
    updates = F.lit(None).cast(CALL_EVENT["updates"].dataType)
    if "updates_code" in events.columns:
        updates = F.when(F.col("updates_code").isNotNull() | (F.col("event") == "called"),
                         F.struct(F.col("updates_code").alias("code")))
    return events.select("event", "event_time", record.alias("record"), updates.alias("updates"))


def with_backfilled_date(legacy: DataFrame, out_col: str) -> DataFrame:
    """Adds ``out_col``: the service date re-derived from the typed text,
    that day at 00:00 when it parses and is not after the report time, else
    the report time itself. There is no training-date bound."""
    entry = F.col("originalEntry")
    staged = legacy.withColumn("__parsed", day_first_date(entry["Service_Date"]))
    ok = F.col("__parsed").isNotNull() & (at_midnight(F.col("__parsed")) <= entry["Report_Date"])
    return staged.withColumn(out_col, F.when(ok, at_midnight(F.col("__parsed"))).otherwise(
        entry["Report_Date"])).drop("__parsed")


def backfill_service_dates(legacy: DataFrame) -> DataFrame:
    """Per legacy message: stored date text and the re-derived date."""
    return with_backfilled_date(legacy, "__new").select(
        "_id", F.col("serviceDate").alias("old_serviceDate"), F.col("__new").alias("serviceDate"))


def update_by_key(table: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """``table`` with ``column`` replaced from ``updates`` for matching keys;
    every other column and row unchanged. ``updates`` holds one row per key."""
    u = updates.select(F.col(key).alias("__k"), F.col(column).alias("__v"), F.lit(True).alias("__hit"))
    joined = table.join(u, table[key] == u["__k"], "left")
    return joined.select(*[F.when(F.col("__hit"), F.col("__v")).otherwise(F.col(c)).alias(c) if c == column
                           else F.col(c) for c in table.columns])


def parse_date_or_keep(legacy: DataFrame) -> DataFrame:
    """Strict day.month.year parse of the stored text with no cleaning;
    unparsed text is kept in ``leftover``."""
    staged = legacy.withColumn("__parsed", strict_day_month_year(F.col("serviceDate")))
    return staged.select("_id", F.col("__parsed").alias("parsed"),
                         F.when(F.col("__parsed").isNull(), F.col("serviceDate")).alias("leftover"))
