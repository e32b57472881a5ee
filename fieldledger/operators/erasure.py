"""Erasing the names and phone numbers of patients from stored reports and their copies."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.config import bounded_broadcast
from fieldledger.functions.ids import content_id
from fieldledger.functions.json_text import json_objects, plain_value, with_values

#: Whether a row was changed, which the functions below add.
ERASED = "__erased"
_LETTERS = str.maketrans("0123456789abcdef", "GHIJKLMNOPABCDEF")


@dataclass(frozen=True)
class PatientFields:
    """Where the objects of a JSON text hold a patient, and what a content id beside it is made of."""
    path: tuple
    phone: str
    name: str
    date: str | None = None
    code: str | None = None


QUEUED_REPORT = PatientFields((), "patientPhone", "patientName", "ogServiceDate", "code")
SURVEY_PATIENT = PatientFields(("items", None, "hidden"), "patientphone", "patient")


def phone_digits(phone: Column) -> Column:
    """The digits 0-9 of a phone text, by which phones are compared; null if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def stand_in(kind: str, text: str, secret: str) -> str:
    """32 capital letters in place of a text: equal for equal texts of one kind, and not to be traced back without the secret.

    Without digits, a stand-in is never taken for a phone; in capitals, it is the same when upper-cased.
    """
    return hmac.digest(secret.encode(), f"{kind}:{text}".encode("utf-8", "surrogatepass"), "sha256").hex()[:32].translate(_LETTERS)


def phone_stand_in(text: str, secret: str) -> str:
    return stand_in("phone", text, secret)


def name_stand_in(text: str, secret: str) -> str:
    return stand_in("name", text.upper(), secret)


def _replaced(value: Column, make: Callable[[str, str], str], secret: str) -> Column:
    # In Python workers, since a built-in hash would put the secret into the query plan, which Spark logs.
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else make(t, secret) for t in texts.to_pylist()], pa.string())
    return F.coalesce(F.arrow_udf(run, "string")(F.when(F.col(ERASED), value)), value)


def _marked(rows: DataFrame, phone: Column, phones: DataFrame, size: int | None) -> DataFrame:
    listed = bounded_broadcast(phones.select(F.col("digits").alias("__digits"), F.lit(True).alias(ERASED)), size)
    return (rows.withColumn("__digits", phone_digits(phone)).join(listed, "__digits", "left").drop("__digits")
            .withColumn(ERASED, F.coalesce(ERASED, F.lit(False))))


def erase_messages(raw: DataFrame, phones: DataFrame, secret: str, size: int | None = None) -> DataFrame:
    """Raw messages with stand-ins for patients whose phone is among ``phones`` (digits, unique)."""
    phone, name = F.col("Patient_Phone_Number"), F.col("Patient_Name")
    return _marked(raw, phone, phones, size).withColumns({
        "Patient_Phone_Number": _replaced(phone, phone_stand_in, secret), "Patient_Name": _replaced(name, name_stand_in, secret)})


def erase_events(events: DataFrame, phones: DataFrame, secret: str, size: int | None = None) -> DataFrame:
    """The event log with stand-ins in its copies of reports, whose ids follow."""
    record = F.col("record")
    marked = _marked(events, record["patientPhone"], phones, size).withColumns({
        "__phone": _replaced(record["patientPhone"], phone_stand_in, secret),
        "__name": _replaced(record["patientName"], name_stand_in, secret)})
    new_id = content_id(record["ogServiceDate"], F.upper("__name"), F.col("__phone"), F.upper(record["code"]))
    erased = record.withField("patientPhone", F.col("__phone")).withField("patientName", F.col("__name")).withField("_id", new_id)
    return marked.withColumn("record", F.when(F.col(ERASED), erased).otherwise(record)).drop("__phone", "__name")


def erase_legacy_messages(legacy: DataFrame, phones: DataFrame, secret: str, size: int | None = None) -> DataFrame:
    """The old message collection with stand-ins in the original entries, from which the ids are derived anew."""
    entry = F.col("originalEntry")
    marked = _marked(legacy, entry["Patient_Phone_Number"], phones, size).withColumns({
        "__phone": _replaced(entry["Patient_Phone_Number"], phone_stand_in, secret),
        "__name": _replaced(entry["Patient_Name"], name_stand_in, secret)})
    new_id = content_id(entry["Service_Date"], F.upper("__name"), F.col("__phone"), F.upper(entry["Service_Code"]))
    erased = entry.withField("Patient_Phone_Number", F.col("__phone")).withField("Patient_Name", F.col("__name"))
    return marked.withColumns({"_id": F.when(F.col(ERASED), new_id).otherwise(F.col("_id")),
                               "originalEntry": F.when(F.col(ERASED), erased).otherwise(entry)}).drop("__phone", "__name")


def _digits(text: str | None) -> str:
    return re.sub("[^0-9]", "", text or "")


def json_phones(text: str | None, fields: PatientFields) -> set[str]:
    """The digits of all patient phones in a JSON text."""
    found = {_digits(plain_value(text, span)) for path, values in json_objects(text) if path == fields.path
             for span in values.get(fields.phone, [])}
    return found - {""}


def erased_json(text: str, phones: set[str], fields: PatientFields, secret: str) -> str:
    """The text with stand-ins for the patients of ``phones``, and all else as it was."""
    changes = {}
    for path, values in json_objects(text):
        spans = values.get(fields.phone, [])
        if path != fields.path or not any(_digits(plain_value(text, s)) in phones for s in spans):
            continue
        now = {name: plain_value(text, places[-1]) for name, places in values.items()}
        for name, make in ((fields.phone, phone_stand_in), (fields.name, name_stand_in)):
            for span in values.get(name, []):
                if (value := plain_value(text, span)) is not None:
                    changes[span] = now[name] = make(value, secret)
        if fields.date and now.get("_id") is not None:
            parts = (now.get(fields.date), now.get(fields.name), now.get(fields.phone), (now.get(fields.code) or "").upper() or now.get(fields.code))
            new_id = hashlib.md5("".join("None" if p is None else p for p in parts).encode("utf-8", "surrogatepass")).hexdigest()
            changes |= {span: new_id for span in values["_id"]}
    return with_values(text, changes)


def erase_json(rows: DataFrame, column: str, fields: PatientFields, phones: DataFrame, secret: str, size: int | None = None) -> DataFrame:
    """Rows whose JSON text ``column`` has stand-ins for patients whose phone is among ``phones``; texts that are not JSON stay.

    Phones are looked up by a join, so the list may be of any length; only texts with a listed phone are written anew.
    """
    def phones_in(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(json_phones(t, fields)) for t in texts.to_pylist()], pa.list_(pa.string()))

    def rewritten(texts: pa.Array, listed: pa.Array) -> pa.Array:
        return pa.array([None if found is None else erased_json(t, set(found), fields, secret)
                         for t, found in zip(texts.to_pylist(), listed.to_pylist())], pa.string())

    key, text = F.xxhash64(column).alias("__key"), F.col(column)
    named = rows.select(key, F.explode(F.arrow_udf(phones_in, "array<string>")(text)).alias("digits"))
    listed = named.join(bounded_broadcast(phones, size), "digits", "left_semi").groupBy("__key").agg(F.collect_set("digits").alias("__listed"))
    new = F.arrow_udf(rewritten, "string")(F.when(F.col("__listed").isNotNull(), text), F.col("__listed"))
    return (rows.withColumn("__key", key).join(listed, "__key", "left").withColumn("__new", F.coalesce(new, text))
            .withColumn(ERASED, ~F.col("__new").eqNullSafe(text)).withColumn(column, F.col("__new")).drop("__key", "__listed", "__new"))
