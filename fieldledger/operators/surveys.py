"""Verification-survey responses and their reconciliation with reports.

Fetched pages are parsed with a declared JSON schema; pages that failed
(error status, a body that is not JSON, JSON without items) are set aside
with a reason instead of stopping the run. Responses are keyed by token,
collapsed to one row per patient visit, and matched to reports in two
passes: first with the visit date, then, for surveys left over, without it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.config import AS_OF, CARE_QUESTION, SURVEY_FORM, UNKNOWN_EVENT_TIME, bounded_broadcast, day, ntz
from fieldledger.functions.dates import visit_date
from fieldledger.schemas import SURVEY_BODY, SURVEY_HIDDEN_FIELDS, SURVEY_PAGE

RESPONSE_COLUMNS = ("token", "landing_id", "submitted_at", "has_hidden", *SURVEY_HIDDEN_FIELDS, "care_answer")
CLEAN_COLUMNS = ("token", "workerphone", "patientphone", "patient", "code", "visitdate", "messageid", "worker",
                 "called", "provided_care")
REPORT_KEYS = ("senderPhone", "patientPhone", "patientName", "code")
SURVEY_KEYS = ("workerphone", "patientphone", "patient", "code")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``parsed`` (the body as a struct, null when it is not a JSON
    object) and ``reason`` (null for a usable page)."""
    parsed = pages.withColumn("parsed", F.from_json(F.col("body"), SURVEY_BODY, {"mode": "PERMISSIVE"}))
    # Inside brackets, text after the object or a missing end makes the whole unreadable.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    is_object = (F.col("body").rlike(r"^\s*\{(?s:.*)\}\s*\z") & whole.isNotNull()
                 & F.try_variant_get(whole, "$[1]", "variant").isNull())
    reason = (F.when(F.col("status") != 200, F.lit("status"))
               .when(~is_object | F.col("parsed").isNull(), F.lit("not_json"))
               .when(F.col("parsed.items").isNull(), F.lit("no_items")))
    return parsed.withColumn("reason", reason)


def form_pages(pages: DataFrame, form: str = SURVEY_FORM, as_of: dt.datetime = AS_OF) -> DataFrame:
    return pages.where((F.col("form_id") == form) & (F.col("window_since") < ntz(as_of)))


def failed_pages(pages: DataFrame, form: str = SURVEY_FORM, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The form's pages that cannot be used, with the reason."""
    return (parse_pages(form_pages(pages, form, as_of)).where(F.col("reason").isNotNull())
            .select("page_id", "form_id", "window_since", "window_until", "status", "reason"))


def page_items(parsed_pages: DataFrame) -> DataFrame:
    """One row per item of a usable page."""
    usable = parsed_pages.where(F.col("reason").isNull())
    return usable.select("page_id", "window_since", F.explode(F.col("parsed.items")).alias("item"))


def flatten_items(items: DataFrame, question: str = CARE_QUESTION) -> DataFrame:
    item = F.col("item")
    answer = F.get(F.filter(item["answers"], lambda a: a["field"]["id"] == F.lit(question)), 0)["boolean"]
    submitted = F.regexp_replace(item["submitted_at"], "Z$", "").try_cast("timestamp_ntz")
    return items.select(
        item["token"].alias("token"), item["landing_id"].alias("landing_id"), submitted.alias("submitted_at"),
        item["hidden"].isNotNull().alias("has_hidden"),
        *[item["hidden"][f].alias(f) for f in SURVEY_HIDDEN_FIELDS],
        answer.alias("care_answer"))


def distinct_responses(flat: DataFrame) -> DataFrame:
    """One row per token. Re-fetched windows repeat items; equal tokens carry
    equal items, so any copy will do and the smallest is kept."""
    rest = [c for c in flat.columns if c != "token"]
    return flat.groupBy("token").agg(F.min(F.struct(*rest)).alias("r")).select(
        "token", *[F.col(f"r.{c}").alias(c) for c in rest])


def ingest_pages(pages: DataFrame, form: str = SURVEY_FORM, as_of: dt.datetime = AS_OF,
                 question: str = CARE_QUESTION) -> DataFrame:
    """Distinct survey responses of the form's usable pages."""
    flat = flatten_items(page_items(parse_pages(form_pages(pages, form, as_of))), question)
    return distinct_responses(flat).select(*RESPONSE_COLUMNS)


def clean_survey(responses: DataFrame) -> DataFrame:
    """One row per patient visit as typed: answered responses grouped on the
    raw (patientphone, patient, code, visitdate) texts, earliest response
    first, care provided if any response says so; then the visit date is
    parsed and patient and code are upper-cased. Groups that become equal
    after that both stay."""
    answered = responses.where(F.col("has_hidden") & F.col("care_answer").isNotNull())
    keys = ["patientphone", "patient", "code", "visitdate"]
    keyed = answered.where(F.col("patientphone").isNotNull() & F.col("patient").isNotNull()
                           & F.col("code").isNotNull() & F.col("visitdate").isNotNull())
    first = F.min(F.struct("submitted_at", "token", "workerphone", "messageid", "worker")).alias("first")
    groups = keyed.groupBy(*keys).agg(first, F.bool_or("care_answer").alias("provided_care"))
    return groups.select(
        F.col("first.token").alias("token"), F.col("first.workerphone").alias("workerphone"), "patientphone",
        F.upper("patient").alias("patient"), F.upper("code").alias("code"),
        visit_date(F.col("visitdate")).alias("visitdate"),
        F.col("first.messageid").alias("messageid"), F.col("first.worker").alias("worker"),
        F.lit(True).alias("called"), "provided_care")


def filter_recent(enriched: DataFrame, as_of: dt.datetime = AS_OF, weeks: int = 9999) -> DataFrame:
    """Reports whose service day is no more than ``weeks`` weeks before ``as_of``."""
    return enriched.where(F.col("serviceDate") >= F.date_sub(day(as_of), 7 * weeks))


SIDE_KEYS = tuple(f"s_{k}" for k in SURVEY_KEYS)


def _key_match(reports: DataFrame, side: DataFrame, with_date: bool):
    cond = [reports[r] == side[s] for r, s in zip(REPORT_KEYS, SIDE_KEYS)]
    if with_date:
        cond.append(reports["serviceDate"] == side["visitdate"])
    return cond


def survey_side(surveys: DataFrame) -> DataFrame:
    """Survey columns renamed so none clashes with a report column."""
    return surveys.select(
        "token", *[F.col(k).alias(s) for k, s in zip(SURVEY_KEYS, SIDE_KEYS)], "visitdate", "messageid",
        "worker", F.col("called").alias("called_typeform"), "provided_care")


def reconcile(reports: DataFrame, surveys: DataFrame) -> DataFrame:
    """Both matching passes, duplicates kept, with ``match_pass``.

    Pass 1 pairs every report with each survey matching sender, patient
    phone, patient name, code and date (0 when none). Surveys matching no
    report in pass 1 are then paired with every report matching the first
    four keys (pass 2). Keys compare exactly and nulls never match.
    """
    s = survey_side(surveys)
    first = reports.join(s, _key_match(reports, s, True), "left")
    first = first.withColumn("match_pass", F.when(F.col("token").isNotNull(), 1).otherwise(0))
    near = reports_with_answers(reports, surveys)
    leftover = s.join(near, _key_match(near, s, True), "left_anti")
    second = near.join(leftover, _key_match(near, leftover, False), "inner").withColumn("match_pass", F.lit(2))
    return first.unionByName(second)


def reports_with_answers(reports: DataFrame, surveys: DataFrame) -> DataFrame:
    """The reports that can match a survey in either pass, so that only they are shuffled for matching.

    Only 64-bit hashes of the four keys are sent around. Reports let through
    by an equal hash of other keys find no match later.
    """
    keys = surveys.select(F.xxhash64(*SURVEY_KEYS).alias("__keys")).distinct()
    return reports.join(bounded_broadcast(keys, 8 * surveys.count()), F.xxhash64(*REPORT_KEYS) == F.col("__keys"), "left_semi")


def orphans(reports: DataFrame, surveys: DataFrame) -> DataFrame:
    """Surveys that match no report on the four keys without the date, which
    are exactly those matched in neither pass."""
    keys = reports.select(*REPORT_KEYS)
    cond = [surveys[s] == keys[r] for r, s in zip(REPORT_KEYS, SURVEY_KEYS)]
    return surveys.join(keys, cond, "left_anti")


def survey_only_calls(matched: DataFrame, responses: DataFrame) -> DataFrame:
    """A ``called`` event for every report that an answered survey matches with its date although the log has no call.

    The call took place when the earliest of its answers was submitted, or at
    the unknown time if none says. Answers without the visit date may belong
    to another visit and prove nothing.
    """
    calls = matched.where((F.col("match_pass") == 1) & ~F.col("called_app"))
    submitted = responses.select("token", "submitted_at")
    record = ("senderPhone", "timestamp", "ogServiceDate", "patientName", "patientPhone", "code")
    per_report = calls.join(submitted, "token", "left").groupBy("_id").agg(
        F.min("submitted_at").alias("event_time"), F.min(F.struct(*record)).alias("r"))
    return per_report.select(F.lit("called").alias("event"), F.coalesce("event_time", ntz(UNKNOWN_EVENT_TIME)).alias("event_time"),
                             F.col("_id").alias("record_id"), "r.*")


# Names of the four key pairs as shown to staff.
PAIR_NAMES = ("worker", "phone", "name", "code")


def suggest_reports(unmatched: DataFrame, reports: DataFrame) -> DataFrame:
    """Per unmatched survey answer, the report agreeing on exactly three of the four keys.

    One equality join per left-out key finds the candidates; an answer that
    matches no report can't agree on the fourth as well, so no candidate is
    found twice. The nearest service date wins, then the smallest ``_id``.
    Candidates are reduced by an aggregate, never gathered.
    """
    found = []
    for left_out, name in enumerate(PAIR_NAMES):
        side = unmatched.select("token", "visitdate", *[F.col(k).alias(f"s_{k}") for k in SURVEY_KEYS])
        cond = [F.col(r) == F.col(f"s_{s}") for i, (r, s) in enumerate(zip(REPORT_KEYS, SURVEY_KEYS)) if i != left_out]
        days = F.abs(F.datediff("serviceDate", "visitdate"))
        found.append(reports.select("_id", "serviceDate", *REPORT_KEYS).join(side, cond).select(
            "token", F.struct(F.coalesce(days, F.lit(0)).alias("order"), "_id", F.lit(name).alias("differs"),
                              days.alias("days_apart")).alias("c")))
    best = reduce(DataFrame.unionByName, found).groupBy("token").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("c").alias("c"))
    return unmatched.select("token").join(best, "token", "left").select(
        "token", F.coalesce("candidates", F.lit(0)).alias("candidates"), "c._id", "c.differs", "c.days_apart")


def replayed_pages(pages: DataFrame, windows: DataFrame, form: str = SURVEY_FORM) -> DataFrame:
    """Stored pages of the windows as if fetched now: numbered within their window, with new page ids.

    A form's window holds the few pages that one request returned, so
    numbering them is small work per group.
    """
    asked = windows.select(F.col("since").alias("window_since"), F.col("until").alias("window_until"))
    order = Window.partitionBy("window_since").orderBy("fetched_at", "page_id")
    numbered = pages.where(F.col("form_id") == form).join(asked, ["window_since", "window_until"]).withColumn(
        "page", F.row_number().over(order).cast("long"))
    now = F.localtimestamp().cast("timestamp_ntz")
    new_id = F.shiftrightunsigned(F.xxhash64("page_id", "window_since", "page", now), 1)
    return numbered.withColumns({"page_id": new_id, "fetched_at": now}).select(*SURVEY_PAGE.names, "page")


def landed_pages(numbered: DataFrame) -> DataFrame:
    """One row per page received: its number in the window, whether it is usable and its items.
    A request that broke off is a page with status 0, shown without a status."""
    usable = F.col("reason").isNull()
    return parse_pages(numbered).select(
        F.col("window_since").alias("since"), F.col("window_until").alias("until"), "page",
        F.when(F.col("status") != 0, F.col("status")).alias("status"), usable.alias("usable"),
        F.when(usable, F.size("parsed.items")).cast("long").alias("items"))


def conflicting_answers(responses: DataFrame) -> DataFrame:
    """Visits with both a yes and a no about care."""
    answered = responses.where(F.col("has_hidden") & F.col("care_answer").isNotNull())
    keyed = answered.select("patientphone", F.upper("patient").alias("patient"), F.upper("code").alias("code"),
                            visit_date(F.col("visitdate")).alias("visitdate"), "care_answer", "submitted_at")
    keyed = keyed.na.drop("any", subset=["patientphone", "patient", "code", "visitdate"])
    agg = keyed.groupBy("patientphone", "patient", "code", "visitdate").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("care_answer")).alias("yes"),
        F.count_if(~F.col("care_answer")).alias("no"),
        F.min("submitted_at").alias("first_submitted"), F.max("submitted_at").alias("last_submitted"))
    return agg.where((F.col("yes") > 0) & (F.col("no") > 0))


def weekly_windows(spark, start: dt.datetime, as_of: dt.datetime, weeks: int = 1) -> DataFrame:
    """Back-to-back windows of ``weeks`` weeks from ``start`` while the window
    start is before ``as_of``; none when ``start`` is not before it."""
    step = F.make_dt_interval(F.lit(7 * weeks))
    bounds = spark.range(1).select(ntz(start).alias("s"), ntz(as_of).alias("e"))
    starts = F.when(F.col("s") < F.col("e"), F.sequence(F.col("s"), F.col("e"), step)).otherwise(
        F.array().cast("array<timestamp_ntz>"))
    return (bounds.select(F.explode(starts).alias("since"))
            .where(F.col("since") < ntz(as_of))
            .select("since", (F.col("since") + step).alias("until")))
