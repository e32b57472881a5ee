"""Normalization and deduplication of raw text-message reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.config import bounded_broadcast
from fieldledger.functions.ids import content_id

RAW_FIELDS = ("Report_Date", "Sender_Phone_Number", "Service_Date", "Patient_Name",
              "Patient_Phone_Number", "Service_Code")
REPORT_COLUMNS = ("_id", "senderPhone", "timestamp", "ogServiceDate", "patientName", "patientPhone", "code")


def normalized_fields(field) -> list[Column]:
    """The report columns computed from a raw entry; ``field(name)`` returns
    the raw column, so this serves top-level rows and nested entries alike."""
    name = F.upper(field("Patient_Name"))
    code = F.upper(field("Service_Code"))
    return [
        content_id(field("Service_Date"), name, field("Patient_Phone_Number"), code).alias("_id"),
        field("Sender_Phone_Number").alias("senderPhone"),
        field("Report_Date").alias("timestamp"),
        field("Service_Date").alias("ogServiceDate"),
        name.alias("patientName"),
        field("Patient_Phone_Number").alias("patientPhone"),
        code.alias("code"),
    ]


def normalize_reports(raw: DataFrame) -> DataFrame:
    """Rename the six raw fields, upper-case name and code, attach the id.

    Nothing is trimmed. Columns other than the six raw fields pass through.
    """
    extra = [c for c in raw.columns if c not in RAW_FIELDS]
    return raw.select(*normalized_fields(F.col), *extra)


def first_received(recent: DataFrame, earlier: DataFrame, recent_bytes: int | None = None) -> DataFrame:
    """Of ``recent`` unique reports, those without a copy among ``earlier`` ones.

    The earlier reports are first reduced to the recent ids, which fit a
    broadcast when few, so the long history is read but not shuffled.
    """
    ids = bounded_broadcast(recent.select("_id"), recent_bytes)
    return recent.join(earlier.select("_id").join(ids, "_id", "left_semi").distinct(), "_id", "left_anti")


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per content id: the earliest received copy.

    Copies are ordered by timestamp, then sender; rows equal in both are
    ordered by their remaining columns. The reduction is an aggregate, so
    each task pre-reduces its own copies before the shuffle on ``_id`` and a
    heavily repeated id never gathers all its copies in one place.
    """
    rest = [c for c in reports.columns if c not in ("_id", "timestamp", "senderPhone")]
    first = F.min(F.struct("timestamp", "senderPhone", *rest)).alias("first")
    kept = reports.groupBy("_id").agg(first)
    return kept.select("_id", *[F.col(f"first.{c}").alias(c) for c in reports.columns if c != "_id"]).select(
        *reports.columns)
