"""The shared enrichment step every downstream job starts from.

Unique reports get the worker's current payment number (one hop through the
number-change crosswalk), the roster row and end date of that number, a
repaired service date, and training, invalid and call-center flags.

Dimensions are joined with a size-checked broadcast, so the report table is
never shuffled for them; the only shuffle of reports is on ``_id`` for the
deduplication, and the event flags, aggregated on ``_id`` too, join into
that same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.config import EVENT_NAMES, bounded_broadcast
from fieldledger.functions.dates import at_midnight, with_day_first_date

# Parse of the typed service date alone. Unique-report inputs may carry it,
# computed before deduplication: the aggregate on ``_id`` then hides the
# regular expressions from filters that Catalyst pushes down, which would
# otherwise inline them once per reference.
TYPED_DATE = "typed_date"

ROSTER_ATTRIBUTES = ("name", "training_date", "contact_number", "phone_ps", "treat", "chw_district")

ENRICHED_COLUMNS = (
    "_id", "senderPhone", "paymentPhone", "timestamp", "ogServiceDate", "patientName", "patientPhone", "code",
    "workerName", "training_date", "phone_ps", "treat", "chw_district", "endline", "serviceDate",
    "training", "invalid", "called", "noConsent", "attempted",
)


def reduce_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """One target per old number: rows with a blank side are ignored and an
    old number listed several times keeps its greatest new number (as text)."""
    return (crosswalk.where(F.col("old_number").isNotNull() & F.col("new_payment_number").isNotNull())
            .groupBy("old_number").agg(F.max("new_payment_number").alias("new_payment_number")))


def translate_keys(df: DataFrame, crosswalk: DataFrame, old_key: str, new_key: str,
                   crosswalk_bytes: int | None = None, flag: str | None = None) -> DataFrame:
    """Map ``old_key`` to the current number by exactly one hop.

    ``crosswalk`` must already hold one row per old number (reduce_crosswalk).
    The result goes to ``new_key`` (which may equal ``old_key``); a number
    with no mapping is kept. ``flag`` names an optional boolean column that
    tells whether a mapping applied.
    """
    cw = bounded_broadcast(crosswalk.select(F.col("old_number").alias("__old"),
                                            F.col("new_payment_number").alias("__new")), crosswalk_bytes)
    joined = df.join(cw, F.col(old_key) == F.col("__old"), "left")
    cols = [c for c in df.columns if c != new_key]
    out = [F.col(c) for c in cols]
    if new_key == old_key:
        out = [F.coalesce(F.col("__new"), F.col(c)).alias(c) if c == old_key else F.col(c) for c in df.columns]
    else:
        out.append(F.coalesce(F.col("__new"), F.col(old_key)).alias(new_key))
    if flag:
        out.append(F.col("__new").isNotNull().alias(flag))
    return joined.select(*out)


def translated_roster(roster: DataFrame, crosswalk: DataFrame, crosswalk_bytes: int | None = None) -> DataFrame:
    """Roster re-keyed to current payment numbers, one row per number.

    Rows that land on the same number (two old numbers mapped to one new
    number, or repeated rows) keep the one sorting last by the attributes,
    nulls lowest.
    """
    keyed = translate_keys(roster, crosswalk, "reporting_number", "reporting_number", crosswalk_bytes)
    last = F.max(F.struct(*ROSTER_ATTRIBUTES)).alias("r")
    return (keyed.groupBy("reporting_number").agg(last)
            .select("reporting_number", *[F.col(f"r.{c}").alias(c) for c in ROSTER_ATTRIBUTES]))


def latest_end_dates(end_dates: DataFrame, crosswalk: DataFrame, crosswalk_bytes: int | None = None) -> DataFrame:
    """End dates re-keyed to current payment numbers, the latest per number."""
    keyed = translate_keys(end_dates, crosswalk, "reporting_number", "reporting_number", crosswalk_bytes)
    return keyed.groupBy("reporting_number").agg(F.max("endline").alias("endline"))


def repair_service_date(reports: DataFrame) -> DataFrame:
    """Adds ``serviceDate`` and ``date_status`` to reports carrying
    ``ogServiceDate``, ``timestamp`` and ``training_date``.

    The typed text is used when it parses as a real day-first date that is
    not later than the report time and not before training (no lower bound
    without a training date); otherwise the report day is used.
    """
    parsed = reports if TYPED_DATE in reports.columns else with_day_first_date(reports, "ogServiceDate", TYPED_DATE)
    p = F.col(TYPED_DATE)
    status = (F.when(p.isNull(), F.lit("unparseable"))
               .when(at_midnight(p) > F.col("timestamp"), F.lit("future"))
               .when(F.col("training_date").isNotNull() & (p < F.col("training_date")), F.lit("before_training"))
               .otherwise(F.lit("accepted")))
    with_status = parsed.withColumn("date_status", status)
    service = F.when(F.col("date_status") == "accepted", p).otherwise(F.to_date(F.col("timestamp")))
    return with_status.withColumn("serviceDate", service).drop(TYPED_DATE)


def event_flags(events: DataFrame, names: Sequence[str] = EVENT_NAMES) -> DataFrame:
    """Per report id, whether some event of each name (exact text) names it.

    Only events of the wanted names are shuffled, already pre-aggregated per
    task; repeated events change nothing.
    """
    wanted = events.where(F.col("event").isin(list(names)))
    flags = [F.bool_or(F.col("event") == F.lit(n)).alias(n) for n in names]
    return wanted.groupBy(F.col("record._id").alias("_id")).agg(*flags)


def apply_event_flags(reports: DataFrame, events: DataFrame, names: Sequence[str] = EVENT_NAMES) -> DataFrame:
    """Reports with one never-null boolean per event name."""
    joined = reports.join(event_flags(events, names), "_id", "left")
    return joined.select(*reports.columns, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])


def attach_worker(reports: DataFrame, roster: DataFrame, roster_bytes: int | None = None) -> DataFrame:
    """Left-join the re-keyed roster on paymentPhone; the name becomes
    ``workerName`` and ``rostered`` tells whether a roster row matched."""
    dim = roster.select(
        F.col("reporting_number").alias("__rn"), F.col("name").alias("workerName"), "training_date",
        "phone_ps", "treat", "chw_district", F.lit(True).alias("rostered"))
    joined = reports.join(bounded_broadcast(dim, roster_bytes), F.col("paymentPhone") == F.col("__rn"), "left")
    return joined.drop("__rn").withColumn("rostered", F.coalesce(F.col("rostered"), F.lit(False)))


def attach_end_date(reports: DataFrame, end_dates: DataFrame, end_bytes: int | None = None) -> DataFrame:
    dim = end_dates.select(F.col("reporting_number").alias("__en"), "endline")
    joined = reports.join(bounded_broadcast(dim, end_bytes), F.col("paymentPhone") == F.col("__en"), "left")
    return joined.drop("__en")


def enrich_reports(unique_reports: DataFrame, roster: DataFrame, end_dates: DataFrame, crosswalk: DataFrame,
                   events: DataFrame | None, *, flags: DataFrame | None = None, roster_bytes: int | None = None, end_bytes: int | None = None,
                   crosswalk_bytes: int | None = None, keep_status: bool = False) -> DataFrame:
    """The enriched report table, one row per unique report.

    ``roster``, ``end_dates`` and ``crosswalk`` are the newest snapshot rows
    as loaded; they are reduced and re-keyed here. Row counts, when known,
    decide whether a dimension is broadcast. Call flags come from the raw
    ``events`` or from ``flags`` already aggregated per ``_id``.
    """
    cw = reduce_crosswalk(crosswalk)
    dim_roster = translated_roster(roster, cw, crosswalk_bytes)
    dim_end = latest_end_dates(end_dates, cw, crosswalk_bytes)
    keyed = translate_keys(unique_reports, cw, "senderPhone", "paymentPhone", crosswalk_bytes)
    with_worker = attach_end_date(attach_worker(keyed, dim_roster, roster_bytes), dim_end, end_bytes)
    repaired = repair_service_date(with_worker)
    flagged = repaired.withColumns({
        "training": (~F.col("rostered")) | F.coalesce(F.col("training_date") >= F.col("serviceDate"), F.lit(False)),
        "invalid": F.coalesce(F.col("timestamp") >= F.col("endline"), F.lit(False)),
    })
    if flags is None:
        flags = event_flags(events)
    joined = flagged.join(flags.select("_id", *EVENT_NAMES), "_id", "left")
    out = joined.select(*flagged.columns, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in EVENT_NAMES])
    cols = list(ENRICHED_COLUMNS) + (["date_status"] if keep_status else [])
    return out.select(*cols)
