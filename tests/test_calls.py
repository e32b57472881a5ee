import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldledger.functions.payload import to_queue_payload
from fieldledger.functions.ranking import rank_within, seeded_order
from fieldledger.operators import calls

# Invented worker numbers and districts, made up for these tests.
CALL = "_id string, paymentPhone string, serviceDate date, called boolean, noConsent boolean, chw_district string"


def test_quota_and_picks(spark):
    rows = [("a1", "A", dt.date(2018, 5, 1), True, False, "North"), ("a2", "A", dt.date(2018, 5, 1), False, False,
                                                                      "North"),
            ("b1", "B", dt.date(2018, 5, 1), False, False, "South")]
    df = spark.createDataFrame(rows, CALL)
    quotas = calls.call_quotas(calls.call_counts(df), 0.6)
    assert {r.paymentPhone: (r.reports, r.called, r.needed) for r in quotas.collect()} == {
        "A": (2, 1, 1), "B": (1, 0, 1)}
    picks = calls.sample_to_quota(df, quotas)
    assert sorted(r._id for r in picks.collect()) == ["a2", "b1"]


def test_quota_uses_binary_doubles(spark):
    counts = spark.createDataFrame([("A", 100, 0)], "paymentPhone string, reports bigint, called bigint")
    assert calls.call_quotas(counts, 0.07).first().needed == 8


def test_negative_quota_picks_none_unless_asked(spark):
    rows = [(f"x{i}", "A", dt.date(2018, 5, 1), False, False, "N") for i in range(5)]
    df = spark.createDataFrame(rows, CALL)
    quotas = spark.createDataFrame([("A", 5, 7, -2)], "paymentPhone string, reports bigint, called bigint, "
                                                       "needed bigint")
    assert calls.sample_to_quota(df, quotas).count() == 0
    assert calls.sample_to_quota(df, quotas, negative_means_all_but=True).count() == 3


def test_bucketed_rank_equals_row_number(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("_id"),
                                  (F.col("id") % 3).cast("string").alias("g"))
    df = df.withColumn("o", seeded_order("s", "_id"))
    mine = rank_within(df, ["g"], "o", "_id", "r", bucket_bits=4)
    ref = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy("o", "_id")))
    joined = mine.join(ref.select("_id", "r2"), "_id")
    assert joined.where(F.col("r") != F.col("r2")).count() == 0 and joined.count() == 5000


def test_queue_positions_are_dense_per_district(spark):
    rows = [(f"r{i}", f"w{i % 4}", dt.date(2018, 5, 1), False, False, ["N", "S", None][i % 3]) for i in range(30)]
    out = calls.shuffle_into_queues(spark.createDataFrame(rows, CALL))
    per = {r.chw_district: sorted(r.ps) for r in out.groupBy("chw_district").agg(
        F.collect_list("position").alias("ps")).collect()}
    assert set(per) == {"N", "S"} and all(ps == list(range(len(ps))) for ps in per.values())


def test_practice_sample_size_and_defaults(spark):
    rows = [(f"t{i}", "X", None, None, True) for i in range(7)]
    df = spark.createDataFrame(rows, "_id string, paymentPhone string, workerName string, training_date date, "
                                     "training boolean")
    out = calls.sample_n(calls.prepare_practice_rows(df), 5).collect()
    assert len(out) == 5 and sorted(r.position for r in out) == list(range(5))
    assert {r.workerName for r in out} == {"Tester McTesterson"} and {r.chw_district for r in out} == {"Test"}
    assert {r.training_date for r in out} == {dt.date(1970, 1, 1)}
    assert calls.sample_n(calls.prepare_practice_rows(df), 500).count() == 7


def test_replace_queues_keeps_other_districts(spark):
    current = spark.createDataFrame([("N", 0, "{}"), ("N", 1, "{}"), ("S", 0, "{}")],
                                    "chw_district string, position bigint, payload string")
    batch = spark.createDataFrame([("N", 0, "n1", "{}")], "chw_district string, position bigint, _id string, "
                                                         "payload string")
    out = calls.replace_queues(current, batch).collect()
    assert sorted((r.chw_district, r.position, r.source) for r in out) == [("N", 0, "new"), ("S", 0, "kept")]


def test_payload_nulls_and_dates(spark):
    df = spark.createDataFrame([("x", None, dt.datetime(2026, 2, 12, 11, 31, 39), float("nan"), dt.date(1970, 1, 2),
                                 dt.datetime(2030, 1, 1))],
                               "a string, b string, t timestamp_ntz, f double, d date, endline timestamp_ntz")
    payload = df.select(to_queue_payload(df)).first()[0]
    assert payload == ('{"a":"x","b":null,"t":{"$date":1770895899000},"f":null,'
                       '"d":{"$date":86400000}}')


def test_rows_without_a_group_are_ranked_too(spark):
    rows = spark.range(20).select(F.when(F.col("id") % 2 == 0, "a").alias("g"), F.xxhash64("id").alias("o"), "id")
    got = rank_within(rows, ["g"], "o", "id").groupBy("g").agg(F.sort_array(F.collect_list("rank")).alias("r")).collect()
    assert {r.g: r.r for r in got} == {None: list(range(1, 11)), "a": list(range(1, 11))}
