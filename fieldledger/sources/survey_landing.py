"""Landed survey pages: every fetch of a window is kept, and readers take the newest whole one.

The landing folder has the layout of ``survey_pages``, in folders by form, window and fetch. A window is fetched again by
every run, so reading all fetches would parse the same answers again and again. Which fetch of a window counts is decided
from the pages' status alone; the bodies of other fetches are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldledger.config import survey_folder
from fieldledger.schemas import SURVEY_PAGE
from fieldledger.sources.tables import scan_survey_pages

PARTS = ("form_id", "window_since", "fetch")
LANDED = StructType([*SURVEY_PAGE.fields, StructField("fetch", StringType())])


def land_pages(pages: DataFrame, landing: str) -> None:
    """Add the pages of one run, which becomes the newest fetch of every window it has pages of."""
    fetch = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    (pages.select(*SURVEY_PAGE.names, F.lit(fetch).alias("fetch")).repartition("form_id", "window_since")
     .write.mode("append").partitionBy(*PARTS).parquet(landing))


def newest_pages(spark: SparkSession, landing: str) -> DataFrame:
    """The pages of each window's newest fetch in which no request failed; of all its fetches if every one had a failure.

    The driver holds one line per window, and the choice is a filter on folders.
    """
    pages = spark.read.schema(LANDED).parquet(landing)
    whole = pages.groupBy(*PARTS).agg(F.bool_and(F.col("status") == 200).alias("whole"))
    chosen = whole.groupBy("form_id", "window_since").agg(F.max(F.when(F.col("whole"), F.col("fetch"))).alias("fetch"))
    windows = defaultdict(list)
    for r in chosen.collect():
        windows[r.form_id, r.fetch].append(r.window_since)
    wanted = [(F.col("form_id") == form) & F.col("window_since").isin([F.lit(str(t)).cast("timestamp_ntz") for t in since])
              & (F.lit(True) if fetch is None else F.col("fetch") == fetch) for (form, fetch), since in windows.items()]
    return pages.where(reduce(or_, wanted, F.lit(False))).select(*SURVEY_PAGE.names)


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """The survey pages to read: the newest in the landing folder if the session names one, else the stored table."""
    landing = survey_folder(spark)
    return scan_survey_pages(spark, root) if landing is None else newest_pages(spark, landing)
