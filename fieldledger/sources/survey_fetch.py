"""Fetching survey pages window by window on executors.

The survey service answers one request per time window. Windows are a small
DataFrame spread over tasks; each task calls the caller's ``fetch`` for its
windows and yields the raw pages, which then go through the same parsing as
pages already landed in the ``survey_pages`` table. A window may return
several pages, each kept as it arrives; a failed request comes back as one more
page with its error text, so it is reported rather than fatal.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from fieldledger.config import SURVEY_FORM
from fieldledger.operators.surveys import weekly_windows
from fieldledger.schemas import SURVEY_PAGE

# fetch(form, since, until) -> iterable of (status, body) pages.
Fetch = Callable[[str, dt.datetime, dt.datetime], Iterable[tuple[int, str]]]


def _received(fetch: Fetch, form: str, since: dt.datetime, until: dt.datetime) -> Iterator[tuple[int, str]]:
    try:
        yield from fetch(form, since, until)
    except Exception as exc:  # the pages received so far stay
        yield 0, f"fetch failed: {exc}"


def _page_id(*parts: object) -> int:
    """A number that no other page of any window or run has."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8], "big") >> 1


def fetch_pages(windows: DataFrame, fetch: Fetch, form: str = SURVEY_FORM, tasks: int | None = None) -> DataFrame:
    """Pages for every window (``since``, ``until``), fetched in parallel."""
    return numbered_pages(windows, fetch, form, tasks).drop("page")


def numbered_pages(windows: DataFrame, fetch: Fetch, form: str = SURVEY_FORM, tasks: int | None = None) -> DataFrame:
    """The fetched pages with ``page``: 1, 2, ... as received within the window."""
    spark = windows.sparkSession
    layout = StructType([*SURVEY_PAGE.fields, StructField("page", LongType())])
    n = tasks or spark.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for since, until in batch.itertuples(index=False):
                since, until = pd.Timestamp(since).to_pydatetime(), pd.Timestamp(until).to_pydatetime()
                for i, (status, body) in enumerate(_received(fetch, form, since, until), 1):
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    row = (_page_id(form, since, until, i, now), form, since, until, now, int(status), body, i)
                    yield pd.DataFrame([row], columns=layout.names)

    return windows.select("since", "until").repartition(n).mapInPandas(run, layout)


def fetch_since(spark: SparkSession, fetch: Fetch, start: dt.datetime, as_of: dt.datetime,
                form: str = SURVEY_FORM, weeks: int = 1) -> DataFrame:
    """Pages for back-to-back windows of ``weeks`` weeks from ``start`` to ``as_of``."""
    return fetch_pages(weekly_windows(spark, start, as_of, weeks), fetch, form)
