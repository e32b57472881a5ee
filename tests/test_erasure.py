"""Erasing patients changes their names and phones everywhere, and nothing else."""

import datetime as dt
import hashlib
import json
import re

import pytest

from fieldledger.functions.json_text import json_objects, plain_value, with_values
from fieldledger.operators import erasure
from fieldledger.plans import erasure as plans
from fieldledger.plans import payments, reports
from fieldledger.schemas import TABLES
from fieldledger.sources.tables import read_table
from sql_compare import data_dir

COPIES = ("rawmessages", "call_events", "legacy_messages", "call_queues", "queue_snapshots", "survey_pages")


def counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_json_places_and_changes():
    text = '{ "a":"x\\"}", "b" : [1, {"a": 2.50}, "a"], "c":{"a":null,"a":"é"} }'
    found = {path: {k: [plain_value(text, s) for s in v] for k, v in fields.items()} for path, fields in json_objects(text)}
    assert found == {(): {"a": ['x"}']}, ("b", None): {"a": ["2.50"]}, ("c",): {"a": [None, "é"]}}
    (span,) = dict(json_objects(text))[("b", None)]["a"]
    assert with_values(text, {span: 'q"'}) == text.replace("2.50", '"q\\""')
    assert not [o for bad in (None, "", "oops", '{"a":1} x', "[" * 100_000) for o in json_objects(bad)]


def test_json_copies_change_only_the_listed_patients():
    # Made-up queue entries and survey items.
    one = '{"_id":"old","patientName":"Anna","patientPhone":"07 1","code":"a","ogServiceDate":null,"n":1.0}'
    new = json.loads(erasure.erased_json(one, {"071"}, erasure.QUEUED_REPORT, "s"))
    name, phone = erasure.name_stand_in("ANNA", "s"), erasure.phone_stand_in("07 1", "s")
    assert (new["patientName"], new["patientPhone"]) == (name, phone) and re.fullmatch("[A-P]{32}", name)
    assert new["_id"] == hashlib.md5(f"None{name}{phone}A".encode()).hexdigest()
    assert erasure.erased_json(one, {"72"}, erasure.QUEUED_REPORT, "s") == one
    page = '{"items":[{"hidden":{"patientphone":71,"patient":null}},{"hidden":{"patientphone":"72","patient":"bea"}},{"patientphone":"71"}]}'
    assert erasure.json_phones(page, erasure.SURVEY_PATIENT) == {"71", "72"}
    assert erasure.erased_json(page, {"71"}, erasure.SURVEY_PATIENT, "s") == page.replace(
        ":71", f':"{erasure.phone_stand_in("71", "s")}"')


def test_refusing_patients_disappear_and_pay_stays(spark, scratch):
    root = data_dir("sf0.001")
    for name in set(TABLES) - set(COPIES):
        read_table(spark, root, name).write.parquet(f"{scratch}/{name}.parquet")
    changed = counts(plans.erase_patients_job(spark, root, out_root=scratch))

    digits = lambda text: re.sub("[^0-9]", "", text or "")
    refused = {digits(r.phone) for r in plans.refused_phones(spark, root).collect()} - {""}
    hidden = lambda body: [i.get("hidden") or {} for i in (json.loads(body).get("items") or [])] if body.startswith("{") and body.endswith("}") else []
    phones = {  # every copy of a patient's phone in a row, read without the library
        "rawmessages": lambda r: [r.Patient_Phone_Number], "call_events": lambda r: [r.record and r.record.patientPhone],
        "legacy_messages": lambda r: [r.originalEntry.Patient_Phone_Number],
        "call_queues": lambda r: [json.loads(r.payload)["patientPhone"]], "queue_snapshots": lambda r: [json.loads(r.payload)["patientPhone"]],
        "survey_pages": lambda r: [h.get("patientphone") for h in hidden(r.body)]}
    for name in COPIES:
        old, new = read_table(spark, root, name), read_table(spark, scratch, name)
        known = lambda row: any(digits(p) in refused for p in phones[name](row))
        assert changed[name] == sum(map(known, old.collect())) and not any(map(known, new.collect()))
        assert new.count() == old.count() and old.exceptAll(new).count() == changed[name]
    assert changed["rawmessages"] and changed["call_events"]

    pay = [payments.payments_job(spark, r) for r in (root, scratch)]
    assert pay[0].exceptAll(pay[1]).isEmpty() and pay[1].exceptAll(pay[0]).isEmpty()
    flags = [reports.apply_event_flags(spark, r).groupBy("called", "noConsent", "attempted").count() for r in (root, scratch)]
    assert sorted(flags[0].collect()) == sorted(flags[1].collect())
    assert set(counts(plans.erase_patients_job(spark, scratch)).values()) == {0}


def test_given_phones_nulls_and_empty_tables(spark, scratch):
    # Made-up messages.
    at = dt.datetime(2025, 3, 1)
    rows = [(at, "1", "1.3.2025", "Anna", " 07-1", "a"), (at, "1", "1.3.2025", None, "071", "a"), (at, "1", None, "ANNA", "071", None),
            (at, "1", "1.3.2025", "Bea", None, "a"), (at, "1", "1.3.2025", "Bea", "", "a")]
    for name, schema in TABLES.items():
        spark.createDataFrame(rows if name == "rawmessages" else [], schema).write.parquet(f"{scratch}/{name}.parquet")
    changed = counts(plans.erase_patients_job(spark, scratch, phones=["0 71", "", "-", None], out_root=f"{scratch}/new", secret="s"))
    assert changed == {name: 3 if name == "rawmessages" else 0 for name in COPIES}
    new = read_table(spark, f"{scratch}/new", "rawmessages").select("Patient_Name", "Patient_Phone_Number").collect()
    name, spaced, plain = erasure.name_stand_in("ANNA", "s"), erasure.phone_stand_in(" 07-1", "s"), erasure.phone_stand_in("071", "s")
    assert sorted(map(tuple, new), key=str) == sorted([(name, spaced), (None, plain), (name, plain), ("Bea", None), ("Bea", "")], key=str)
    assert set(counts(plans.erase_patients_job(spark, scratch, phones=[])).values()) == {0}
    with pytest.raises(ValueError):
        plans.erase_patients_job(spark, scratch, out_root=f"{scratch}/")
