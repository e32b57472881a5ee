"""Verification-call sampling and the per-district call queues.

Each worker with recent callable reports gets a quota of calls, the share
``target`` of those reports minus the ones already called. The quota is
filled with a seeded random pick of the worker's uncalled reports, and the
picks are loaded, shuffled, into the queue of the worker's district.

Picks and queue positions are exact ranks computed bucket-wise
(``functions.ranking``), so neither a worker with a huge share of reports
nor a whole district is ever ranked inside one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.config import (AS_OF, CALL_LOOKBACK_DAYS, CALL_TARGET, PRACTICE_DISTRICT, PRACTICE_SAMPLE,
                                PRACTICE_TRAINING_DATE, PRACTICE_WORKER_NAME, SAMPLE_SEED, bounded_broadcast, day, ntz)
from fieldledger.functions.dates import at_midnight
from fieldledger.functions.ids import content_id
from fieldledger.functions.ranking import rank_within, seeded_order


def filter_callable(enriched: DataFrame, as_of: dt.datetime = AS_OF,
                    lookback_days: int = CALL_LOOKBACK_DAYS) -> DataFrame:
    """Recent reports that may be called: service day strictly after
    ``as_of`` minus the lookback, not training, no refused consent."""
    since = ntz(as_of) - F.make_dt_interval(F.lit(lookback_days))
    return enriched.where((at_midnight(F.col("serviceDate")) > since) & ~F.col("training") & ~F.col("noConsent"))


def filter_uncalled(reports: DataFrame) -> DataFrame:
    return reports.where(~F.col("called") & ~F.col("noConsent"))


def call_counts(callable_reports: DataFrame) -> DataFrame:
    return callable_reports.groupBy("paymentPhone").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("called")).alias("called"))


def call_quotas(counts: DataFrame, target: float = CALL_TARGET) -> DataFrame:
    """``needed = ceil(reports * target) - called``, the product taken in
    double precision; zero and negative quotas are kept."""
    needed = F.ceil(F.col("reports").cast("double") * F.lit(float(target))).cast("long") - F.col("called")
    return counts.select("paymentPhone", "reports", "called", needed.alias("needed"))


def sample_to_quota(callable_reports: DataFrame, quotas: DataFrame, seed: str = SAMPLE_SEED,
                    negative_means_all_but: bool = False) -> DataFrame:
    """Per worker, a seeded random pick of ``needed`` uncalled reports, all of
    them if fewer. A negative quota picks none, unless
    ``negative_means_all_but`` asks for all but that many."""
    candidates = filter_uncalled(callable_reports).withColumn("__order", seeded_order(seed + ":pick", "_id"))
    # Ranked before the worker's quota is joined, so that one busy worker's reports are ranked in many tasks.
    ranked = rank_within(candidates, ["paymentPhone"], "__order", "_id", "__rank")
    with_quota = ranked.join(quotas.select("paymentPhone", "needed"), "paymentPhone", "inner")
    if negative_means_all_but:
        sizes = candidates.groupBy("paymentPhone").agg(F.count(F.lit(1)).alias("__size"))
        with_quota = with_quota.join(sizes, "paymentPhone").withColumn(
            "needed", F.when(F.col("needed") < 0, F.col("__size") + F.col("needed")).otherwise(F.col("needed"))
        ).drop("__size")
    return with_quota.where(F.col("__rank") <= F.col("needed")).drop("__order", "__rank", "needed")


def shuffle_into_queues(picks: DataFrame, seed: str = SAMPLE_SEED) -> DataFrame:
    """Drop picks without a district and give each a 0-based position in a
    seeded random order of its district's queue."""
    keyed = picks.where(F.col("chw_district").isNotNull()).withColumn("__order", seeded_order(seed + ":queue", "_id"))
    ranked = rank_within(keyed, ["chw_district"], "__order", "_id", "__rank")
    return ranked.withColumn("position", F.col("__rank") - 1).drop("__order", "__rank")


def prepare_practice_rows(enriched: DataFrame) -> DataFrame:
    """Training reports dressed for the practice queue."""
    return (enriched.where(F.col("training"))
            .withColumns({
                "chw_district": F.lit(PRACTICE_DISTRICT),
                "training_date": F.coalesce(F.col("training_date"), day(PRACTICE_TRAINING_DATE)),
                "workerName": F.coalesce(F.col("workerName"), F.lit(PRACTICE_WORKER_NAME)),
            }))


def sample_n(rows: DataFrame, n: int = PRACTICE_SAMPLE, seed: str = SAMPLE_SEED) -> DataFrame:
    """``n`` rows in seeded random order (all if fewer), with 0-based positions.

    The order-and-limit is planned as a distributed top-k, so at most ``n``
    rows per task reach the final merge; only those ``n`` are then numbered.
    """
    order = seeded_order(seed + ":practice", "_id")
    picked = rows.withColumn("__order", order).orderBy("__order", "_id").limit(n)
    position = F.row_number().over(Window.orderBy("__order", "_id")) - 1
    return picked.withColumn("position", position.cast("long")).drop("__order")


def queue_sizes(queued: DataFrame) -> DataFrame:
    return queued.where(F.col("chw_district").isNotNull()).groupBy("chw_district").agg(
        F.count(F.lit(1)).alias("queued"))


def replace_queues(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Queue state after loading ``batch``: each district present in the
    batch holds exactly its batch rows; every other district keeps its
    entries untouched."""
    districts = batch.select("chw_district").distinct()
    kept = current.join(districts, "chw_district", "left_anti").select(
        "chw_district", "position", F.lit(None).cast("string").alias("_id"), "payload", F.lit("kept").alias("source"))
    new = batch.select("chw_district", "position", "_id", "payload", F.lit("new").alias("source"))
    return kept.unionByName(new)


def payload_text(payload: Column, field: str) -> tuple[Column, Column]:
    """A text field of a JSON object, and whether the object holds it as a text or null."""
    value = F.try_variant_get(payload, f"$.{field}", "variant")
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", F.try_variant_get(payload, f"$.{field}", "string")), F.coalesce(kind.isin("STRING", "VOID"), F.lit(False))


def with_report_id(entries: DataFrame) -> DataFrame:
    """Adds ``_id``, the content id of the queued report by its JSON ``payload``; null if the payload lacks one of its parts."""
    parsed = entries.withColumn("__json", F.try_parse_json("payload"))
    fields = {name: payload_text(F.col("__json"), name) for name in ("ogServiceDate", "patientName", "patientPhone", "code")}
    date, name, phone, code = (text for text, _ in fields.values())
    whole = reduce(and_, [there for _, there in fields.values()])
    return parsed.withColumn("_id", F.when(whole, content_id(date, F.upper(name), phone, F.upper(code)))).drop("__json")


def settled_entries(entries: DataFrame, events: DataFrame, size: int | None = None) -> DataFrame:
    """Queued entries, with their ``_id``, whose report was called or refused since, and whether it was ``refused``.

    The practice queue is left alone. Of the event log only events of queued reports are aggregated.
    """
    waiting = entries.where((F.col("chw_district") != PRACTICE_DISTRICT) & F.col("_id").isNotNull())
    ids = bounded_broadcast(waiting.select("_id"), size)
    settling = events.where(F.col("event").isin("called", "noConsent")).select("event", F.col("record._id").alias("_id"))
    outcome = settling.join(ids, "_id", "left_semi").groupBy("_id").agg(F.bool_or(F.col("event") == "noConsent").alias("refused"))
    return waiting.join(outcome, "_id")


def queue_outcomes(snapshots: DataFrame) -> DataFrame:
    """Per queue, what became of its entries between copies of all queues.

    An entry of the newest copy is waiting. One that is missing from the copy
    after its last was replaced if that copy shows new entries in its queue,
    else consumed. Windows run over the copies of one entry, and over the
    times at which copies were made.
    """
    entry = ["chw_district", "position", "queued_at"]
    shown = snapshots.select(*entry, "snapshot_at").distinct()
    in_order = Window.orderBy("snapshot_at")
    times = snapshots.select("snapshot_at").distinct().select(
        "snapshot_at", F.lag("snapshot_at").over(in_order).alias("before"),
        F.lead("snapshot_at").over(in_order).alias("after"))
    copies = Window.partitionBy(*entry).orderBy("snapshot_at")
    marked = shown.withColumns({"seen": F.lag("snapshot_at").over(copies), "again": F.lead("snapshot_at").over(copies)}
                               ).join(times, "snapshot_at")
    reloads = marked.where(~F.col("seen").eqNullSafe(F.col("before"))).select(
        "chw_district", F.col("snapshot_at").alias("after"), F.lit(True).alias("reloaded")).distinct()
    last = marked.where(F.col("again").isNull()).join(reloads, ["chw_district", "after"], "left")
    gone = F.col("after").isNotNull()
    return last.groupBy("chw_district").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(gone & F.col("reloaded").isNull()).alias("consumed"),
        F.count_if(gone & F.col("reloaded")).alias("replaced"), F.count_if(~gone).alias("waiting"))
