"""File sinks shared by the jobs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back.

    This cuts the lineage at a stored table in the shared folder, so later
    steps reuse the rows without recomputing them, and a lost executor only
    costs re-reading files. Ids and stand-ins are hex digits, which Zstandard
    halves and the default compression leaves as they are.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, folder: str, key: str, when: dt.datetime | None = None,
               order_by: Sequence[str] = (), compression: str = "none") -> str:
    """Write a CSV export with a header into ``<folder>/<key>-<date>_<HHMM>``.

    With ``order_by`` the files, read one after another by name, are in that
    order: the sort is the last step before the write, so that each task holds
    one range of the rows. A stored table read back has no order to rely on.

    Exports with a row for every report are large; ``compression`` "gzip"
    makes their files ``.csv.gz``, which pandas, R and Spark read as they are.

    Overwrite mode replaces any partial output of an interrupted run with
    the same stamp. The jobs export tables they have already materialized,
    so counting the rows for the log re-reads stored rows only.
    """
    stamp = (when or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%d_%H%M")
    path = f"{folder}/{key}-{stamp}"
    in_order = df.orderBy(*order_by) if order_by else df
    in_order.write.mode("overwrite").option("header", True).option("compression", compression).csv(path)
    log.info("export %s: %s rows to %s", key, df.count(), path)
    return path
