"""Queue payloads: one JSON document per queued report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a naive timestamp, with no zone shift."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def extended_json_value(col: Column, dtype: T.DataType) -> Column:
    """Times and dates become ``{"$date": millis}``; doubles lose NaN."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        ts = col.cast("timestamp_ntz")
        return F.when(ts.isNotNull(), F.struct(epoch_millis(ts).alias("$date")))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def to_queue_payload(df: DataFrame, drop: tuple[str, ...] = ("endline",)) -> Column:
    """A JSON document of the row's columns (minus ``drop``) with explicit nulls."""
    fields = [extended_json_value(F.col(f.name), f.dataType).alias(f.name)
              for f in df.schema.fields if f.name not in drop]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
