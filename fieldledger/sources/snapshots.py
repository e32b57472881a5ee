"""Spreadsheet dimensions: every uploaded file version is stacked in one
table, and jobs use only the newest file.

The newest file is chosen by upload time, then by name; file names alone do
not sort in upload order. Choosing it reads just these two columns. The filter
on them is pushed into the Parquet scan, so of the other columns only the
newest file's are read. ``add_snapshot`` keeps a table partitioned by upload:
there the choice reads no rows at all and older uploads are never opened.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import ntz, total_bytes
from fieldledger.functions.dates import date_and_clock, short_year_date
from fieldledger.functions.phones import digits_text
from fieldledger.sources.tables import read_table

SNAPSHOT_TABLES = ("chw_roster", "end_dates", "number_changes")


def snapshot_files(stacked: DataFrame) -> DataFrame:
    """One row per uploaded file: file_name, uploaded_at, rows."""
    return stacked.groupBy("file_name").agg(
        F.max("uploaded_at").alias("uploaded_at"), F.count(F.lit(1)).alias("rows"))


def newest_file_row(stacked: DataFrame) -> DataFrame:
    """The newest file of a stacked table as a one-row DataFrame."""
    newest = F.max_by(F.struct("file_name", "uploaded_at", "rows"), F.struct("uploaded_at", "file_name"))
    return snapshot_files(stacked).agg(newest.alias("f")).select("f.*").where(F.col("file_name").isNotNull())


def latest_snapshot_files(spark: SparkSession, root: str, names=SNAPSHOT_TABLES) -> DataFrame:
    """Newest file of each snapshot table: source, file_name, uploaded_at, rows."""
    parts = [newest_file_row(read_table(spark, root, name)).select(F.lit(name).alias("source"), "*")
             for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Snapshot:
    """Rows of the newest file of one stacked table, and their bytes."""

    rows: DataFrame
    file_name: str | None
    uploaded_at: dt.datetime | None
    size: int


def add_snapshot(rows: DataFrame, table: str) -> None:
    """Add uploaded rows to the stacked table at ``table``, in a folder for each upload.

    Adding an upload again replaces it. A spreadsheet is small, so each upload is one file.
    """
    (rows.repartition("uploaded_at", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("uploaded_at", "file_name").parquet(table))


def newest_snapshots(spark: SparkSession, root: str, names=SNAPSHOT_TABLES,
                     before: dt.datetime | None = None) -> dict[str, Snapshot]:
    """Newest file of several stacked tables, among those uploaded ``before`` a time if given.

    One job finds the greatest (uploaded_at, file_name) of all tables; another
    measures the chosen files, whose size decides whether a dimension may be
    broadcast.
    """
    tables = {name: read_table(spark, root, name) for name in names}
    if before is not None:
        tables = {name: t.where(F.col("uploaded_at") < ntz(before)) for name, t in tables.items()}
    choices = [t.agg(F.max(F.struct("uploaded_at", "file_name")).alias("newest"))
               .select(F.lit(name).alias("source"), "newest.*") for name, t in tables.items()]
    newest = {r["source"]: r for r in reduce(DataFrame.unionByName, choices).collect()}
    rows = {name: t.where(F.col("file_name") == newest[name]["file_name"]) if newest[name]["file_name"] is not None else t.limit(0)
            for name, t in tables.items()}
    sizes = reduce(DataFrame.unionByName, [total_bytes(r).withColumn("source", F.lit(name)) for name, r in rows.items()])
    size = {r["source"]: r["size"] for r in sizes.collect()}
    return {name: Snapshot(rows[name], newest[name]["file_name"], newest[name]["uploaded_at"], size[name]) for name in tables}


def newest_snapshot(spark: SparkSession, root: str, name: str) -> Snapshot:
    return newest_snapshots(spark, root, (name,))[name]


def roster_columns(rows: DataFrame) -> DataFrame:
    """Typed roster rows; a training date that does not parse becomes null."""
    return rows.where(F.col("z08_2").isNotNull()).select(
        digits_text(F.col("z08_2")).alias("reporting_number"),
        F.col("chw_name").alias("name"),
        short_year_date(F.col("training_date")).alias("training_date"),
        "contact_number", "phone_ps", "treat", "chw_district",
    )


def load_roster(spark: SparkSession, root: str) -> DataFrame:
    """Newest roster file: reporting number as text, training day parsed."""
    return roster_columns(newest_snapshot(spark, root, "chw_roster").rows)


def roster_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Newest-file roster rows whose training date text is present but unreadable."""
    rows = newest_snapshot(spark, root, "chw_roster").rows.where(F.col("z08_2").isNotNull())
    return rows.where(F.col("training_date").isNotNull() & short_year_date(F.col("training_date")).isNull())


def end_date_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("chw_phone").alias("reporting_number"),
        date_and_clock(F.col("endline")).alias("endline"),
    ).na.drop("any")


def load_end_dates(spark: SparkSession, root: str) -> DataFrame:
    """Newest end-date file: number as stored, end time parsed, incomplete rows dropped."""
    return end_date_columns(newest_snapshot(spark, root, "end_dates").rows)


def crosswalk_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        digits_text(F.col("old_number")).alias("old_number"),
        digits_text(F.col("last_number")).alias("new_payment_number"),
    )


def load_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Newest number-change file as text keys; blank cells stay null."""
    return crosswalk_columns(newest_snapshot(spark, root, "number_changes").rows)
