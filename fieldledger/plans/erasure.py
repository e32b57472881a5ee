"""Erasure of patients who refused consent."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import measured_bytes, prepare_session, run_folder
from fieldledger.operators import erasure
from fieldledger.sources.tables import read_table, scan_call_events, table_path

log = logging.getLogger(__name__)


def refused_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phones of the patients who refused consent, by the call center's event log."""
    return scan_call_events(spark, root).where(F.col("event") == "noConsent").select(F.col("record.patientPhone").alias("phone"))


def erase_patients_job(spark: SparkSession, root: str, phones: Iterable[str] | None = None, out_root: str | None = None,
                       secret: str | None = None) -> DataFrame:
    """Write a version of every stored table with reports in which the patients of ``phones``, by default those who refused
    consent, have neither name nor phone number.

    Stand-ins take their place, equal wherever the texts were equal, so reports still meet their re-sends and call events,
    and payments stay the same. The tables are written to ``out_root``, by default a folder of this run; the inputs stay.
    They depend on ``secret``. By default that is drawn for this run and then forgotten, so nobody can trace a stand-in
    back; pass one to keep stand-ins equal over several runs. Tables derived earlier, such as a kept history, enriched reports
    or landed survey pages, must be built again from the new version. Returns how many rows changed in each table.
    """
    prepare_session(spark)
    out_root = out_root or run_folder(spark, "erased")
    if out_root.rstrip("/") == root.rstrip("/"):
        raise ValueError("the erased tables need a folder of their own")
    secret = secret or secrets.token_hex(32)
    # The list is not stored between steps, which would leave phone numbers behind.
    given = refused_phones(spark, root) if phones is None else spark.createDataFrame([(p,) for p in phones], "phone string")
    listed = given.select(erasure.phone_digits(F.col("phone")).alias("digits")).where("digits is not null").distinct()
    size = measured_bytes(listed)
    by = (listed, secret, size)
    table = lambda name: read_table(spark, root, name)
    payloads = lambda name: erasure.erase_json(table(name), "payload", erasure.QUEUED_REPORT, *by)
    erased = {
        "rawmessages": erasure.erase_messages(table("rawmessages"), *by),
        "call_events": erasure.erase_events(table("call_events"), *by),
        "legacy_messages": erasure.erase_legacy_messages(table("legacy_messages"), *by),
        "call_queues": payloads("call_queues"),
        "queue_snapshots": payloads("queue_snapshots"),
        "survey_pages": erasure.erase_json(table("survey_pages"), "body", erasure.SURVEY_PATIENT, *by),
    }
    changed = []
    for name, rows in erased.items():
        seen = Observation()
        rows.observe(seen, F.count_if(erasure.ERASED).alias("rows")).drop(erasure.ERASED).write.parquet(table_path(out_root, name))
        changed.append((name, seen.get["rows"]))
        log.info("erased patients in %s rows of %s", changed[-1][1], name)
    return spark.createDataFrame(changed, "table_name string, rows long")
