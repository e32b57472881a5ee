"""Audits of the spreadsheet dimensions: number-change chains, worker
identity groups, roster history and conflicting entries.

Graph walks are iterative self-joins of DataFrames. Each round's result is
checkpointed to the shared checkpoint folder, which keeps the plan small and
lets a lost executor recompute one round instead of the whole walk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import date_and_clock

ROSTER_VALUES = ("chw_name", "training_date", "contact_number", "phone_ps", "treat", "chw_district")


def follow_chains(crosswalk: DataFrame) -> DataFrame:
    """Walk each old number through every hop to its final number.

    ``crosswalk`` holds one ``new_payment_number`` per ``old_number``. The
    walk doubles its reach each round (pointer jumping): after round i a row
    has followed up to 2**i hops, so ceil(log2(n)) + 1 rounds settle every
    chain of n numbers. A row still pointing at an old number afterwards is
    on a loop.
    """
    spark = crosswalk.sparkSession
    edges = crosswalk.select(F.col("old_number").alias("node"), F.col("new_payment_number").alias("target"),
                             F.lit(1).alias("hops"))
    n = edges.count()
    state = edges.checkpoint()
    for _ in range(max(1, math.ceil(math.log2(max(n, 2)))) + 1):
        nxt = state.select(F.col("node").alias("t_node"), F.col("target").alias("t_target"),
                           F.col("hops").alias("t_hops"))
        stepped = state.join(nxt, state["target"] == nxt["t_node"], "left").select(
            "node", F.coalesce("t_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("t_hops", F.lit(0))).alias("hops"))
        state = stepped.checkpoint()
    olds = crosswalk.select(F.col("old_number").alias("o")).withColumn("__old", F.lit(True))
    marked = state.join(olds, state["target"] == olds["o"], "left")
    cyclic = F.coalesce(F.col("__old"), F.lit(False))
    return marked.select(F.col("node").alias("old_number"), F.when(~cyclic, F.col("target")).alias("final_number"),
                         F.when(~cyclic, F.col("hops")).cast("int").alias("hops"), cyclic.alias("cyclic"))


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has ``node`` (bigint); ``edges`` has ``src`` and ``dst``. Each
    round every edge offers one end's label to the other end and to that
    end's own label, and every node then takes the label of its label. Labels
    so reach about twice as far each round, and a long chain needs few rounds.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        label_of = {k: labels.select(F.col("node").alias(k), F.col("label").alias(f"{k}_label")) for k in ("src", "dst")}
        offers = (both.join(label_of["src"], "src").join(label_of["dst"], "dst").where("src_label < dst_label")
                  .select(F.explode(F.array("dst", "dst_label")).alias("node"), F.col("src_label").alias("offer"))
                  .groupBy("node").agg(F.min("offer").alias("offer"))).checkpoint()
        if offers.isEmpty():
            return labels
        lowered = labels.join(offers, "node", "left").select("node", F.least("label", "offer").alias("label")).checkpoint()
        further = lowered.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = lowered.join(further, "label").select("node", F.col("next").alias("label")).checkpoint()


def per_file_rows(roster: DataFrame) -> DataFrame:
    """One row per (file, number): the one sorting last by the six values,
    nulls lowest, with the file's upload order."""
    keyed = roster.where(F.col("z08_2").isNotNull())
    last = F.max(F.struct(*ROSTER_VALUES)).alias("v")
    rows = keyed.groupBy("file_name", "uploaded_at", "z08_2").agg(last)
    return rows.select("file_name", "uploaded_at", "z08_2", *[F.col(f"v.{c}").alias(c) for c in ROSTER_VALUES])


def file_order(roster: DataFrame) -> DataFrame:
    """Files numbered in upload order (ties by name). One row per uploaded
    file: the window runs over the list of files, not over roster rows."""
    files = roster.groupBy("file_name").agg(F.max("uploaded_at").alias("uploaded_at"))
    w = Window.orderBy("uploaded_at", "file_name")
    return files.select("file_name", "uploaded_at", F.row_number().over(w).alias("file_no"))


def roster_history(roster: DataFrame) -> DataFrame:
    """Runs of consecutive files in which a number's values stay the same."""
    files = file_order(roster)
    rows = per_file_rows(roster).drop("uploaded_at").join(files, "file_name")
    same = F.struct(*ROSTER_VALUES)
    w = Window.partitionBy("z08_2").orderBy("file_no")
    prev_no = F.lag("file_no").over(w)
    prev_vals = F.lag(same).over(w)
    starts = rows.withColumn("__start", prev_no.isNull() | (prev_no != F.col("file_no") - 1)
                             | ~prev_vals.eqNullSafe(same))
    runs = starts.withColumn("__run", F.sum(F.col("__start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy("z08_2", "__run", *ROSTER_VALUES).agg(
        F.min("file_no").alias("first_no"), F.max("file_no").alias("last_no"), F.min("uploaded_at").alias("valid_from"))
    nxt = files.select(F.col("file_no").alias("__next_no"), F.col("uploaded_at").alias("valid_to"))
    out = grouped.join(nxt, grouped["last_no"] + 1 == nxt["__next_no"], "left")
    return out.select(F.col("z08_2").cast("string").alias("reporting_number"), *ROSTER_VALUES, "valid_from",
                      "valid_to")


def roster_file_changes(roster: DataFrame) -> DataFrame:
    """Per file after the first: numbers added, removed or changed against
    the previous file, with the names of changed columns."""
    files = file_order(roster)
    rows = per_file_rows(roster).drop("uploaded_at").join(files.drop("uploaded_at"), "file_name")
    pairs = files.alias("c").join(files.alias("p"), F.col("p.file_no") == F.col("c.file_no") - 1).select(
        F.col("c.file_name").alias("file_name"), F.col("c.file_no").alias("file_no"),
        F.col("p.file_name").alias("previous_file"), F.col("p.file_no").alias("prev_no"))
    cur = rows.select("file_no", "z08_2", F.struct(*ROSTER_VALUES).alias("cur"))
    prev = rows.select(F.col("file_no").alias("prev_no"), "z08_2", F.struct(*ROSTER_VALUES).alias("prev"))
    cur_side = pairs.join(cur, "file_no")
    prev_side = pairs.join(prev, "prev_no")
    both = cur_side.join(prev_side, ["file_name", "file_no", "previous_file", "prev_no", "z08_2"], "full_outer")
    change = (F.when(F.col("prev").isNull(), F.lit("added")).when(F.col("cur").isNull(), F.lit("removed"))
               .when(~F.col("cur").eqNullSafe(F.col("prev")), F.lit("changed")))
    diff_cols = F.filter(F.array(*[F.when(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}")), F.lit(c))
                                   for c in ROSTER_VALUES]), lambda x: x.isNotNull())
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select("file_name", "previous_file", F.col("z08_2").cast("string").alias("reporting_number"),
                      "change", F.when(F.col("change") == "changed", diff_cols).otherwise(
                          F.array().cast("array<string>")).alias("changed_columns"))


def end_date_conflicts(newest_rows: DataFrame) -> DataFrame:
    parsed = newest_rows.withColumn("__t", date_and_clock(F.col("endline")))
    agg = parsed.groupBy("chw_phone").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("endline").alias("distinct_texts"),
        F.count_if(F.col("__t").isNull()).alias("unparsed"), F.min("__t").alias("earliest"),
        F.max("__t").alias("latest"))
    return agg.where((F.col("rows") > 1) | (F.col("unparsed") > 0))


def crosswalk_conflicts(newest_rows: DataFrame) -> DataFrame:
    olds = newest_rows.where(F.col("old_number").isNotNull()).select(
        F.col("old_number").alias("__o")).distinct().withColumn("__is_old", F.lit(True))
    marked = newest_rows.join(olds, newest_rows["last_number"] == olds["__o"], "left")
    agg = marked.groupBy("old_number").agg(
        F.array_sort(F.collect_set("last_number")).alias("targets"),
        F.count_if(F.col("last_number").isNull()).alias("__blank"),
        F.bool_or(F.coalesce(F.col("__is_old"), F.lit(False))).alias("chained"))
    out = agg.select("old_number", "targets", (F.size("targets") >= 2).alias("multiple"),
                     (F.col("__blank") > 0).alias("blank"), "chained")
    return out.where(F.col("multiple") | F.col("blank") | F.col("chained") | F.col("old_number").isNull())
