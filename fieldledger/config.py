"""Programme defaults and small session helpers shared by every job."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Time the scheduled jobs treat as "now" unless a caller passes another.
AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0)

# The payment run whose payouts a settlement takes as already paid.
PREVIOUS_RUN = dt.datetime(2026, 1, 1, 0, 0, 0)

# Payment rules: a flat base per paid period, a cap on counted reports and
# per-arm bonus rates for workers and for supervisors.
BASE_PAYMENT = 10_000
REPORT_CAP = 30
WORKER_RATES = {2: 2000, 3: 1000}
SUPERVISOR_RATES = {1: 2000, 3: 1000}
LATE_DAYS = 42

# Call-center sampling: share of recent reports to verify, how far back a
# report is still callable, and the size of the practice sample.
CALL_TARGET = 0.2
CALL_LOOKBACK_DAYS = 28
PRACTICE_SAMPLE = 500
PRACTICE_DISTRICT = "Test"
PRACTICE_WORKER_NAME = "Tester McTesterson"
PRACTICE_TRAINING_DATE = dt.date(1970, 1, 1)
SAMPLE_SEED = "fieldledger"

# Event names the call center writes, and the time stamp of events whose
# time is unknown.
EVENT_NAMES = ("called", "noConsent", "attempted")
UNKNOWN_EVENT_TIME = dt.datetime(1970, 1, 1, 0, 0, 0)

# Verification survey: form id, the boolean "was care provided" question and
# the first weekly window.
SURVEY_FORM = "kP2vQ8"
CARE_QUESTION = "qC4re9xL"
SURVEY_START = dt.datetime(2025, 2, 3, 0, 0, 0)
SURVEY_REPORT_WEEKS = 9999

# Dimension tables are broadcast only while the measured text of their
# files is at most this large; beyond it joins fall back to a shuffle.
BROADCAST_MAX_BYTES = 128 * 2**20


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def day(value: dt.date | dt.datetime | str) -> Column:
    """A date literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_datetime(value: dt.datetime | dt.date | str | None, default: dt.datetime = AS_OF) -> dt.datetime:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC session time and adaptive execution.

    All stored times are naive, so the session zone only matters where Spark
    converts between zoned and naive values; pinning it to UTC keeps those
    conversions stable wherever a job runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write between steps.

    It is the cluster's shared ``spark.checkpoint.dir``. Only a session with
    a local master, where every task runs on this machine, may fall back to
    a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="fieldledger-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of one job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/fieldledger/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def enriched_table(spark: SparkSession) -> str | None:
    """The folder of an enriched report table written earlier, from which the scheduled jobs start:
    the session setting ``spark.fieldledger.enriched``. Without it each job enriches for itself."""
    return spark.conf.get("spark.fieldledger.enriched", None)


def history_folder(spark: SparkSession) -> str | None:
    """The folder of the report history kept by content id, if the session setting
    ``spark.fieldledger.history`` names one. Without it the raw tables are read."""
    return spark.conf.get("spark.fieldledger.history", None)


def survey_folder(spark: SparkSession) -> str | None:
    """Where fetched survey pages land and are read from, if the session setting ``spark.fieldledger.surveys``
    names a folder. Without it the stored pages are read."""
    return spark.conf.get("spark.fieldledger.surveys", None)


def history_buckets(spark: SparkSession) -> int:
    """Into how many buckets the report history is split: the session setting ``spark.fieldledger.buckets``,
    by default the number of shuffle partitions. A bucket should fit one task."""
    return int(spark.conf.get("spark.fieldledger.buckets", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def export_folder(spark: SparkSession) -> str:
    """Where the jobs write their CSV exports: the session setting
    ``spark.fieldledger.exports``, by default a folder under the shared root.

    It is the same for every run, and exports are named after the time they
    are made for, so a rerun replaces what a stopped run left.
    """
    return spark.conf.get("spark.fieldledger.exports", None) or f"{shared_root(spark)}/fieldledger/exports"


def total_bytes(df: DataFrame) -> DataFrame:
    """One row with ``size``, the bytes of all rows: their texts, and eight for every column."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    return df.agg(F.coalesce(F.sum(sum(texts, F.lit(8 * len(df.columns))).cast("long")), F.lit(0)).alias("size"))


def measured_bytes(df: DataFrame) -> int:
    return total_bytes(df).first()["size"]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a scan to all cores if it has fewer tasks than that, as over a file with one row group.

    A large table has more tasks than cores and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def bounded_broadcast(df: DataFrame, size: int | None, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size is within the bound.

    Without a measured size the join is left to the planner, which broadcasts
    on its own estimates and shuffles otherwise.
    """
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
