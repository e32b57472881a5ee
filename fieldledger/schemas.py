"""Explicit schemas of the stored tables, so no job infers types from data."""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

RAW_REPORT = T.StructType([
    T.StructField("Report_Date", TS),
    T.StructField("Sender_Phone_Number", S),
    T.StructField("Service_Date", S),
    T.StructField("Patient_Name", S),
    T.StructField("Patient_Phone_Number", S),
    T.StructField("Service_Code", S),
])

REPORT_RECORD = T.StructType([
    T.StructField("_id", S),
    T.StructField("senderPhone", S),
    T.StructField("timestamp", TS),
    T.StructField("ogServiceDate", S),
    T.StructField("patientName", S),
    T.StructField("patientPhone", S),
    T.StructField("code", S),
])

CALL_EVENT = T.StructType([
    T.StructField("event", S),
    T.StructField("event_time", TS),
    T.StructField("record", REPORT_RECORD),
    T.StructField("updates", T.StructType([T.StructField("code", S)])),
])

LEGACY_MESSAGE = T.StructType([
    T.StructField("_id", S),
    T.StructField("originalEntry", RAW_REPORT),
    T.StructField("code", S),
    T.StructField("serviceDate", S),
    T.StructField("called", T.BooleanType()),
    T.StructField("noConsent", T.BooleanType()),
    T.StructField("attempts", T.ArrayType(TS)),
])

ROSTER_FILE = T.StructType([
    T.StructField("file_name", S),
    T.StructField("uploaded_at", TS),
    T.StructField("z08_2", T.LongType()),
    T.StructField("chw_name", S),
    T.StructField("training_date", S),
    T.StructField("contact_number", S),
    T.StructField("phone_ps", T.LongType()),
    T.StructField("treat", T.IntegerType()),
    T.StructField("chw_district", S),
])

END_DATE_FILE = T.StructType([
    T.StructField("file_name", S),
    T.StructField("uploaded_at", TS),
    T.StructField("chw_phone", S),
    T.StructField("endline", S),
])

NUMBER_CHANGE_FILE = T.StructType([
    T.StructField("file_name", S),
    T.StructField("uploaded_at", TS),
    T.StructField("old_number", T.LongType()),
    T.StructField("last_number", T.LongType()),
])

SURVEY_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("form_id", S),
    T.StructField("window_since", TS),
    T.StructField("window_until", TS),
    T.StructField("fetched_at", TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", S),
])

CALL_QUEUE = T.StructType([
    T.StructField("chw_district", S),
    T.StructField("position", T.LongType()),
    T.StructField("payload", S),
    T.StructField("queued_at", TS),
])

QUEUE_SNAPSHOT = T.StructType([T.StructField("snapshot_at", TS), *CALL_QUEUE.fields])

# Body of one fetched survey page. Hidden fields arrive as an object whose
# keys may be missing; answers are a list with one entry per question.
SURVEY_ANSWER = T.StructType([
    T.StructField("field", T.StructType([
        T.StructField("id", S), T.StructField("type", S), T.StructField("ref", S),
    ])),
    T.StructField("type", S),
    T.StructField("boolean", T.BooleanType()),
    T.StructField("text", S),
])

SURVEY_HIDDEN_FIELDS = ("workerphone", "patientphone", "patient", "code", "visitdate", "messageid", "worker")

SURVEY_ITEM = T.StructType([
    T.StructField("landing_id", S),
    T.StructField("token", S),
    T.StructField("submitted_at", S),
    T.StructField("hidden", T.StructType([T.StructField(f, S) for f in SURVEY_HIDDEN_FIELDS])),
    T.StructField("answers", T.ArrayType(SURVEY_ANSWER)),
])

SURVEY_BODY = T.StructType([
    T.StructField("total_items", T.LongType()),
    T.StructField("page_count", T.LongType()),
    T.StructField("page", T.LongType()),
    T.StructField("items", T.ArrayType(SURVEY_ITEM)),
])

TABLES = {
    "rawmessages": RAW_REPORT,
    "call_events": CALL_EVENT,
    "legacy_messages": LEGACY_MESSAGE,
    "chw_roster": ROSTER_FILE,
    "end_dates": END_DATE_FILE,
    "number_changes": NUMBER_CHANGE_FILE,
    "survey_pages": SURVEY_PAGE,
    "call_queues": CALL_QUEUE,
    "queue_snapshots": QUEUE_SNAPSHOT,
}
