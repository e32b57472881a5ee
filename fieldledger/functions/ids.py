"""Content id of a report."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_id(service_date: Column, patient_name: Column, patient_phone: Column, code: Column) -> Column:
    """Lower-case hex MD5 of the four content fields joined without separator.

    A missing part is written as the text ``None``, so a null never turns the
    whole id null. Sender and report time are not part of the id: a re-send
    and the same visit reported by two senders share it.
    """
    parts = [F.coalesce(c, F.lit("None")) for c in (service_date, patient_name, patient_phone, code)]
    return F.md5(F.concat(*parts))
