"""Stand-ins for identifying values."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_stand_in(value: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of a text under ``secret``; null stays null.

    The hash runs in Python workers on purpose. As a built-in expression it
    would put the secret into the query plan, which Spark writes to its logs.
    """
    key = secret.encode()

    def stand_ins(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else hmac.digest(key, t.encode(), "sha256").hex() for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(stand_ins, "string")(value)
