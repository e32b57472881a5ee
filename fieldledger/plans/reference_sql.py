"""Reference SQL for the report queries, written for DuckDB over the stored
tables registered as views under their own names.

It restates what the Spark jobs compute in plain SQL, so tests can compare
the two on the same inputs. As-of times are the library defaults.
"""

# Newest file of each snapshot table, typed dimensions, unique reports and
# the enriched report table, as a chain of common table expressions.
ENRICHED_CTE = r"""
WITH
norm AS (
  SELECT md5(coalesce(Service_Date, 'None') || coalesce(upper(Patient_Name), 'None')
             || coalesce(Patient_Phone_Number, 'None') || coalesce(upper(Service_Code), 'None')) AS _id,
         Sender_Phone_Number AS senderPhone, Report_Date AS "timestamp", Service_Date AS ogServiceDate,
         upper(Patient_Name) AS patientName, Patient_Phone_Number AS patientPhone, upper(Service_Code) AS code
  FROM rawmessages),
uniq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY "timestamp", senderPhone, ogServiceDate, patientName,
                                 patientPhone, code) AS rn
    FROM norm) WHERE rn = 1),
newest AS (
  SELECT 'chw_roster' AS source, file_name, uploaded_at, rows FROM (
    SELECT file_name, max(uploaded_at) AS uploaded_at, count(*) AS rows FROM chw_roster GROUP BY file_name
    ORDER BY uploaded_at DESC, file_name DESC LIMIT 1)
  UNION ALL
  SELECT 'end_dates', file_name, uploaded_at, rows FROM (
    SELECT file_name, max(uploaded_at) AS uploaded_at, count(*) AS rows FROM end_dates GROUP BY file_name
    ORDER BY uploaded_at DESC, file_name DESC LIMIT 1)
  UNION ALL
  SELECT 'number_changes', file_name, uploaded_at, rows FROM (
    SELECT file_name, max(uploaded_at) AS uploaded_at, count(*) AS rows FROM number_changes GROUP BY file_name
    ORDER BY uploaded_at DESC, file_name DESC LIMIT 1)),
roster_rows AS (
  SELECT CAST(z08_2 AS VARCHAR) AS reporting_number, chw_name AS name,
         CASE WHEN regexp_full_match(training_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}')
              THEN CAST(try_strptime(training_date, '%d.%m.%y') AS DATE) END AS training_date,
         contact_number, phone_ps, treat, chw_district
  FROM chw_roster
  WHERE file_name = (SELECT file_name FROM newest WHERE source = 'chw_roster') AND z08_2 IS NOT NULL),
end_rows AS (
  SELECT * FROM (
    SELECT chw_phone AS reporting_number,
           CASE WHEN regexp_full_match(endline, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(endline, '%Y-%m-%d')
                WHEN regexp_full_match(endline, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(endline, '%Y-%m-%d %H:%M:%S') END AS endline
    FROM end_dates WHERE file_name = (SELECT file_name FROM newest WHERE source = 'end_dates'))
  WHERE reporting_number IS NOT NULL AND endline IS NOT NULL),
crosswalk_rows AS (
  SELECT CAST(old_number AS VARCHAR) AS old_number, CAST(last_number AS VARCHAR) AS new_payment_number
  FROM number_changes WHERE file_name = (SELECT file_name FROM newest WHERE source = 'number_changes')),
cw AS (
  SELECT old_number, max(new_payment_number) AS new_payment_number FROM crosswalk_rows
  WHERE old_number IS NOT NULL AND new_payment_number IS NOT NULL GROUP BY old_number),
troster AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT coalesce(cw.new_payment_number, r.reporting_number) AS reporting_number, r.name, r.training_date,
           r.contact_number, r.phone_ps, r.treat, r.chw_district,
           row_number() OVER (PARTITION BY coalesce(cw.new_payment_number, r.reporting_number)
                              ORDER BY r.name DESC NULLS LAST, r.training_date DESC NULLS LAST,
                                       r.contact_number DESC NULLS LAST, r.phone_ps DESC NULLS LAST,
                                       r.treat DESC NULLS LAST, r.chw_district DESC NULLS LAST) AS rn
    FROM roster_rows r LEFT JOIN cw ON r.reporting_number = cw.old_number) WHERE rn = 1),
tends AS (
  SELECT coalesce(cw.new_payment_number, e.reporting_number) AS reporting_number, max(e.endline) AS endline
  FROM end_rows e LEFT JOIN cw ON e.reporting_number = cw.old_number GROUP BY 1),
keyed AS (
  SELECT u.*, coalesce(cw.new_payment_number, u.senderPhone) AS paymentPhone,
         cw.new_payment_number IS NOT NULL AS translated
  FROM uniq u LEFT JOIN cw ON u.senderPhone = cw.old_number),
withdims AS (
  SELECT k.*, r.name AS workerName, r.training_date, r.phone_ps, r.treat, r.chw_district,
         r.reporting_number IS NOT NULL AS rostered, e.endline,
         regexp_replace(regexp_replace(k.ogServiceDate, '[^0-9]+', '.', 'g'), '^\.', '') AS dotted
  FROM keyed k LEFT JOIN troster r ON k.paymentPhone = r.reporting_number
  LEFT JOIN tends e ON k.paymentPhone = e.reporting_number),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(dotted, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                  AND CAST(split_part(dotted, '.', 3) AS INTEGER) > 0
                 THEN CAST(try_strptime(dotted, '%d.%m.%Y') AS DATE) END AS typed
  FROM withdims),
statused AS (
  SELECT *, CASE WHEN typed IS NULL THEN 'unparseable'
                 WHEN CAST(typed AS TIMESTAMP) > "timestamp" THEN 'future'
                 WHEN training_date IS NOT NULL AND typed < training_date THEN 'before_training'
                 ELSE 'accepted' END AS status
  FROM parsed),
dated AS (
  SELECT *, CASE WHEN status = 'accepted' THEN typed ELSE CAST("timestamp" AS DATE) END AS serviceDate FROM statused),
flags AS (
  SELECT record._id AS _id, bool_or(event = 'called') AS called, bool_or(event = 'noConsent') AS noConsent,
         bool_or(event = 'attempted') AS attempted
  FROM call_events WHERE event IN ('called', 'noConsent', 'attempted') GROUP BY 1),
enriched AS (
  SELECT d._id, senderPhone, paymentPhone, "timestamp", ogServiceDate, patientName, patientPhone, code, workerName,
         training_date, phone_ps, treat, chw_district, endline, serviceDate,
         (NOT rostered) OR coalesce(training_date >= serviceDate, false) AS training,
         coalesce("timestamp" >= endline, false) AS invalid,
         coalesce(f.called, false) AS called, coalesce(f.noConsent, false) AS noConsent,
         coalesce(f.attempted, false) AS attempted, status
  FROM dated d LEFT JOIN flags f ON d._id = f._id),
payable AS (
  SELECT * FROM enriched
  WHERE NOT training AND NOT invalid AND NOT ("timestamp" > CAST(serviceDate AS TIMESTAMP) + INTERVAL 42 DAY)),
anchored AS (
  SELECT *, training_date + 1 AS anchor,
         (year(serviceDate) - year(training_date + 1)) * 12 + month(serviceDate) - month(training_date + 1) AS k
  FROM payable),
stepped AS (
  SELECT *, CASE WHEN CAST(anchor + to_months(k) AS DATE) > serviceDate THEN k - 1 ELSE k END AS m FROM anchored),
periods AS (
  SELECT *, CASE WHEN m >= 0 AND CAST(anchor + to_months(m + 1) AS DATE) <= DATE '2026-03-01'
                 THEN CAST(anchor + to_months(m + 1) AS DATE) END AS payment_due
  FROM stepped),
period_counts AS (
  SELECT paymentPhone, payment_due, count(*) AS reports, least(count(*), 30) AS counted, phone_ps, treat,
         chw_district
  FROM periods WHERE paymentPhone IS NOT NULL AND payment_due IS NOT NULL
  GROUP BY paymentPhone, payment_due, phone_ps, treat, chw_district),
worker_pay AS (
  SELECT paymentPhone AS number,
         CAST(10000 + counted * CASE treat WHEN 2 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS BIGINT) AS payment,
         reports, payment_due
  FROM period_counts WHERE counted > 0),
super_groups AS (
  SELECT phone_ps, payment_due, CAST(sum(reports) AS BIGINT) AS reports, CAST(sum(counted) AS BIGINT) AS counted,
         arg_min(treat, paymentPhone) FILTER (WHERE treat IS NOT NULL) AS treat
  FROM period_counts WHERE phone_ps IS NOT NULL GROUP BY phone_ps, payment_due),
super_pay AS (
  SELECT CAST(phone_ps AS VARCHAR) AS number,
         CAST(10000 + counted * CASE treat WHEN 1 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS BIGINT) AS payment,
         reports, payment_due
  FROM super_groups WHERE counted > 0)
"""

NORMALIZED_REPORTS_SQL = ENRICHED_CTE + "SELECT * FROM norm"
UNIQUE_REPORTS_SQL = ENRICHED_CTE + "SELECT * FROM uniq"
NEWEST_SNAPSHOT_FILES_SQL = ENRICHED_CTE + "SELECT * FROM newest"
NEWEST_ROSTER_SQL = ENRICHED_CTE + "SELECT * FROM roster_rows"
NEWEST_END_DATES_SQL = ENRICHED_CTE + "SELECT * FROM end_rows"
NEWEST_CROSSWALK_SQL = ENRICHED_CTE + "SELECT * FROM crosswalk_rows"
SENDER_PAYMENT_NUMBERS_SQL = ENRICHED_CTE + "SELECT _id, senderPhone, paymentPhone, translated FROM keyed"
REKEYED_ROSTER_SQL = ENRICHED_CTE + "SELECT * FROM troster"
REKEYED_END_DATES_SQL = ENRICHED_CTE + "SELECT * FROM tends"
REPAIRED_SERVICE_DATES_SQL = ENRICHED_CTE + (
    'SELECT _id, ogServiceDate, "timestamp", training_date, serviceDate, status FROM dated')
REPORT_CALL_FLAGS_SQL = ENRICHED_CTE + """
SELECT u._id, coalesce(f.called, false) AS called, coalesce(f.noConsent, false) AS noConsent,
       coalesce(f.attempted, false) AS attempted
FROM uniq u LEFT JOIN flags f ON u._id = f._id"""
UNKNOWN_SENDERS_SQL = ENRICHED_CTE + """
SELECT paymentPhone, count(*) AS reports, count(DISTINCT senderPhone) AS senders, min("timestamp") AS first_report,
       max("timestamp") AS last_report
FROM enriched WHERE paymentPhone NOT IN (SELECT reporting_number FROM troster) GROUP BY paymentPhone"""
ENRICHED_REPORTS_SQL = ENRICHED_CTE + "SELECT * EXCLUDE (status) FROM enriched"
REPORT_PAY_PERIODS_SQL = ENRICHED_CTE + "SELECT _id, paymentPhone, serviceDate, training_date, payment_due FROM periods"
WORKER_PERIOD_COUNTS_SQL = ENRICHED_CTE + "SELECT * FROM period_counts"
PERIOD_BONUSES_SQL = ENRICHED_CTE + """
SELECT *, counted * CASE treat WHEN 2 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS bonus FROM period_counts"""
WORKER_PAYOUTS_SQL = ENRICHED_CTE + "SELECT * FROM worker_pay"
SUPERVISOR_PAYOUTS_SQL = ENRICHED_CTE + "SELECT * FROM super_pay"
ALL_PAYOUTS_SQL = ENRICHED_CTE + """
SELECT 'worker' AS payee, * FROM worker_pay UNION ALL SELECT 'supervisor' AS payee, * FROM super_pay"""
PAY_CALENDAR_SQL = ENRICHED_CTE + """
, anchors AS (
  SELECT reporting_number, training_date + 1 AS anchor,
         (year(DATE '2026-03-01') - year(training_date + 1)) * 12 + month(DATE '2026-03-01')
           - month(training_date + 1) AS k
  FROM troster WHERE training_date IS NOT NULL),
counts AS (
  SELECT reporting_number, anchor,
         CASE WHEN CAST(anchor + to_months(k) AS DATE) > DATE '2026-03-01' THEN k - 1 ELSE k END AS n FROM anchors)
SELECT reporting_number, CAST(p AS INTEGER) AS period, CAST(anchor + to_months(p) AS DATE) AS period_start,
       CAST(anchor + to_months(p + 1) AS DATE) AS period_end
FROM (SELECT reporting_number, anchor, unnest(range(0, greatest(n, 0))) AS p FROM counts)"""
CALL_COUNTS_SQL = ENRICHED_CTE + """
SELECT paymentPhone, count(*) AS reports, count(*) FILTER (WHERE called) AS called
FROM enriched
WHERE CAST(serviceDate AS TIMESTAMP) > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 28 DAY
  AND NOT training AND NOT noConsent
GROUP BY paymentPhone"""
CALL_QUOTAS_SQL = ENRICHED_CTE + """
SELECT paymentPhone, reports, called,
       CAST(ceil(CAST(reports AS DOUBLE) * 0.2) AS BIGINT) - called AS needed
FROM (""" + CALL_COUNTS_SQL[len(ENRICHED_CTE):] + ")"

# Raw-history volume.
DAILY_VOLUME_SQL = """
WITH days AS (
  SELECT CAST(unnest(range(min(CAST(Report_Date AS DATE)), max(CAST(Report_Date AS DATE)) + INTERVAL 1 DAY,
                           INTERVAL 1 DAY)) AS DATE) AS day
  FROM rawmessages),
counts AS (SELECT CAST(Report_Date AS DATE) AS day, count(Service_Code) AS messages FROM rawmessages GROUP BY 1)
SELECT d.day, coalesce(c.messages, 0) AS messages FROM days d LEFT JOIN counts c ON d.day = c.day"""
RECENT_DAILY_VOLUME_SQL = "SELECT * FROM (" + DAILY_VOLUME_SQL + ") ORDER BY day DESC LIMIT 150"
NONZERO_DAILY_VOLUME_SQL = "SELECT * FROM (" + DAILY_VOLUME_SQL + ") WHERE messages > 0"

# Legacy collection.
LEGACY_EVENTS_CTE = r"""
WITH legacy AS (
  SELECT _id AS message_id, code AS stored_code, called, noConsent, attempts,
         md5(coalesce(originalEntry.Service_Date, 'None') || coalesce(upper(originalEntry.Patient_Name), 'None')
             || coalesce(originalEntry.Patient_Phone_Number, 'None')
             || coalesce(upper(originalEntry.Service_Code), 'None')) AS record_id,
         originalEntry.Sender_Phone_Number AS senderPhone, originalEntry.Report_Date AS "timestamp",
         originalEntry.Service_Date AS ogServiceDate, upper(originalEntry.Patient_Name) AS patientName,
         originalEntry.Patient_Phone_Number AS patientPhone, upper(originalEntry.Service_Code) AS code
  FROM legacy_messages),
candidates AS (
  SELECT message_id, 'called' AS event, TIMESTAMP '1970-01-01 00:00:00' AS event_time, record_id, senderPhone,
         "timestamp", ogServiceDate, patientName, patientPhone, code, stored_code AS updates_code
  FROM legacy WHERE called
  UNION ALL
  SELECT message_id, 'attempted', unnest(attempts), record_id, senderPhone, "timestamp", ogServiceDate,
         patientName, patientPhone, code, NULL
  FROM legacy WHERE attempts IS NOT NULL AND len(attempts) > 0
  UNION ALL
  SELECT message_id, 'noConsent', TIMESTAMP '1970-01-01 00:00:00', record_id, senderPhone, "timestamp",
         ogServiceDate, patientName, patientPhone, code, NULL
  FROM legacy WHERE noConsent)
"""
LEGACY_EVENT_CANDIDATES_SQL = LEGACY_EVENTS_CTE + "SELECT * FROM candidates"
NEW_LEGACY_EVENTS_SQL = LEGACY_EVENTS_CTE + """
, keyed AS (
  SELECT * EXCLUDE (rn, message_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_time, event, record_id
                                 ORDER BY senderPhone, "timestamp", ogServiceDate, patientName, patientPhone, code,
                                          updates_code) AS rn
    FROM candidates) WHERE rn = 1)
SELECT * FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM call_events l WHERE l.event_time IS NOT DISTINCT FROM k.event_time
                    AND l.event IS NOT DISTINCT FROM k.event AND l.record._id IS NOT DISTINCT FROM k.record_id)"""
BACKFILLED_DATES_SQL = r"""
WITH d AS (
  SELECT _id, serviceDate AS old_serviceDate, originalEntry.Report_Date AS reported,
         regexp_replace(regexp_replace(originalEntry.Service_Date, '[^0-9]+', '.', 'g'), '^\.', '') AS dotted
  FROM legacy_messages),
p AS (
  SELECT *, CASE WHEN regexp_full_match(dotted, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                  AND CAST(split_part(dotted, '.', 3) AS INTEGER) > 0
                 THEN try_strptime(dotted, '%d.%m.%Y') END AS typed
  FROM d)
SELECT _id, old_serviceDate,
       CASE WHEN typed IS NOT NULL AND typed <= reported THEN typed ELSE reported END AS serviceDate
FROM p"""
STRICT_STORED_DATES_SQL = r"""
WITH p AS (
  SELECT _id, serviceDate,
         CASE WHEN regexp_full_match(serviceDate, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
               AND CAST(split_part(serviceDate, '.', 3) AS INTEGER) > 0
              THEN CAST(try_strptime(serviceDate, '%d.%m.%Y') AS DATE) END AS parsed
  FROM legacy_messages)
SELECT _id, parsed, CASE WHEN parsed IS NULL THEN serviceDate END AS leftover FROM p"""

# Monitoring views over the enriched reports.
PATIENT_VISITS_SQL = ENRICHED_CTE + """
SELECT patientPhone, count(*) AS visits, count(DISTINCT paymentPhone) AS workers,
       count(DISTINCT patientName) AS names, min(serviceDate) AS first_visit, max(serviceDate) AS last_visit,
       list_sort(list_distinct(list(code))) AS codes
FROM enriched WHERE NOT training AND patientPhone IS NOT NULL AND patientPhone <> '' GROUP BY patientPhone"""
DISTRICT_MONTHS_SQL = ENRICHED_CTE + """
SELECT chw_district, CAST(date_trunc('month', serviceDate) AS DATE) AS month, count(*) AS reports,
       count(DISTINCT paymentPhone) AS workers, count(DISTINCT patientPhone) AS patients,
       count(*) FILTER (WHERE invalid) AS invalid
FROM enriched WHERE NOT training GROUP BY 1, 2"""
CALL_OUTCOMES_SQL = ENRICHED_CTE + """
SELECT paymentPhone, CAST(date_trunc('month', serviceDate) AS DATE) AS month, count(*) AS reports,
       count(*) FILTER (WHERE called) AS called, count(*) FILTER (WHERE attempted AND NOT called) AS attempted_only,
       count(*) FILTER (WHERE noConsent) AS no_consent,
       count(*) FILTER (WHERE NOT called AND NOT attempted AND NOT noConsent) AS never_tried,
       CAST(count(*) FILTER (WHERE called) AS DOUBLE) / count(*) AS call_share
FROM enriched WHERE NOT training GROUP BY 1, 2"""
REPORT_LAGS_SQL = ENRICHED_CTE + """
SELECT CAST(date_trunc('month', serviceDate) AS DATE) AS month, count(*) AS reports,
       count(*) FILTER (WHERE "timestamp" < CAST(serviceDate AS TIMESTAMP) + INTERVAL 1 DAY) AS same_day,
       count(*) FILTER (WHERE "timestamp" >= CAST(serviceDate AS TIMESTAMP) + INTERVAL 1 DAY
                          AND "timestamp" < CAST(serviceDate AS TIMESTAMP) + INTERVAL 8 DAY) AS week,
       count(*) FILTER (WHERE "timestamp" >= CAST(serviceDate AS TIMESTAMP) + INTERVAL 8 DAY
                          AND "timestamp" <= CAST(serviceDate AS TIMESTAMP) + INTERVAL 42 DAY) AS six_weeks,
       count(*) FILTER (WHERE "timestamp" > CAST(serviceDate AS TIMESTAMP) + INTERVAL 42 DAY) AS over
FROM enriched GROUP BY 1"""
SUPERVISOR_TEAMS_SQL = ENRICHED_CTE + """
SELECT phone_ps, CAST(date_trunc('month', serviceDate) AS DATE) AS month, count(DISTINCT paymentPhone) AS workers,
       count(*) AS reports, count(*) FILTER (WHERE training) AS training, count(*) FILTER (WHERE invalid) AS invalid,
       count(*) FILTER (WHERE called) AS called
FROM enriched WHERE phone_ps IS NOT NULL GROUP BY 1, 2"""
DATE_REPAIRS_SQL = ENRICHED_CTE + """
SELECT paymentPhone, count(*) AS reports, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE status = 'future') AS future,
       count(*) FILTER (WHERE status = 'before_training') AS before_training,
       CAST(count(*) - count(*) FILTER (WHERE status = 'accepted') AS DOUBLE) / count(*) AS fallback_share
FROM enriched GROUP BY 1"""
HIGH_VOLUME_DAYS_SQL = ENRICHED_CTE + """
SELECT paymentPhone, serviceDate, count(*) AS reports, count(DISTINCT patientPhone) AS patients,
       count(*) FILTER (WHERE status <> 'accepted') AS fallback, max(chw_district) AS chw_district
FROM enriched WHERE NOT training GROUP BY 1, 2 HAVING count(*) >= 15"""
WORKER_ACTIVITY_SQL = ENRICHED_CTE + """
, agg AS (
  SELECT paymentPhone, count(*) AS reports, count(*) FILTER (WHERE training) AS training_reports,
         count(*) FILTER (WHERE invalid) AS invalid_reports,
         count(DISTINCT serviceDate) FILTER (WHERE NOT training) AS active_days,
         min(serviceDate) AS first_service, max(serviceDate) AS last_service
  FROM enriched GROUP BY 1)
SELECT r.reporting_number, coalesce(a.reports, 0) AS reports, coalesce(a.training_reports, 0) AS training_reports,
       coalesce(a.invalid_reports, 0) AS invalid_reports, coalesce(a.active_days, 0) AS active_days,
       a.first_service, a.last_service, e.endline
FROM troster r LEFT JOIN agg a ON r.reporting_number = a.paymentPhone
LEFT JOIN tends e ON r.reporting_number = e.reporting_number"""

# Payment views.
OVER_CAP_SQL = ENRICHED_CTE + """
SELECT paymentPhone, payment_due, reports, reports - 30 AS excess, treat, chw_district
FROM period_counts WHERE reports > 30"""
PAYOUT_MONTHS_SQL = ENRICHED_CTE + """
, w AS (SELECT CAST(date_trunc('month', payment_due) AS DATE) AS month, count(*) AS workers_paid,
               sum(payment) AS worker_total, sum(reports) AS reports FROM worker_pay GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', payment_due) AS DATE) AS month, count(*) AS supervisors_paid,
             sum(payment) AS supervisor_total FROM super_pay GROUP BY 1)
SELECT coalesce(w.month, s.month) AS month, CAST(coalesce(workers_paid, 0) AS BIGINT) AS workers_paid,
       CAST(coalesce(worker_total, 0) AS BIGINT) AS worker_total,
       CAST(coalesce(supervisors_paid, 0) AS BIGINT) AS supervisors_paid,
       CAST(coalesce(supervisor_total, 0) AS BIGINT) AS supervisor_total, CAST(coalesce(reports, 0) AS BIGINT) AS reports
FROM w FULL OUTER JOIN s ON w.month = s.month"""
PAYOUTS_BY_ARM_SQL = ENRICHED_CTE + """
SELECT c.treat, CAST(date_trunc('month', c.payment_due) AS DATE) AS month, count(DISTINCT c.paymentPhone) AS workers,
       CAST(sum(c.reports) AS BIGINT) AS reports, CAST(sum(c.counted) AS BIGINT) AS counted,
       CAST(sum(w.payment) AS BIGINT) AS worker_pay,
       CAST(sum(c.counted) AS DOUBLE) / count(DISTINCT c.paymentPhone) AS mean_counted
FROM period_counts c JOIN worker_pay w ON c.paymentPhone = w.number AND c.payment_due = w.payment_due
GROUP BY 1, 2"""
PAYMENT_EXCLUSIONS_SQL = ENRICHED_CTE + """
, e_anchor AS (
  SELECT *, training_date + 1 AS anchor,
         (year(serviceDate) - year(training_date + 1)) * 12 + month(serviceDate) - month(training_date + 1) AS k
  FROM enriched),
e_m AS (SELECT *, CASE WHEN CAST(anchor + to_months(k) AS DATE) > serviceDate THEN k - 1 ELSE k END AS m FROM e_anchor),
e_due AS (
  SELECT *, CASE WHEN m >= 0 AND CAST(anchor + to_months(m + 1) AS DATE) <= DATE '2026-03-01'
                 THEN CAST(anchor + to_months(m + 1) AS DATE) END AS due FROM e_m),
classed AS (
  SELECT paymentPhone, CAST(date_trunc('month', serviceDate) AS DATE) AS month,
         CASE WHEN training THEN 'training' WHEN invalid THEN 'invalid'
              WHEN "timestamp" > CAST(serviceDate AS TIMESTAMP) + INTERVAL 42 DAY THEN 'late'
              WHEN due IS NULL THEN 'no_period' ELSE 'paid' END AS class
  FROM e_due)
SELECT paymentPhone, month, count(*) AS reports, count(*) FILTER (WHERE class = 'training') AS training,
       count(*) FILTER (WHERE class = 'invalid') AS invalid, count(*) FILTER (WHERE class = 'late') AS late,
       count(*) FILTER (WHERE class = 'no_period') AS no_period, count(*) FILTER (WHERE class = 'paid') AS paid
FROM classed GROUP BY 1, 2"""
REPORTS_AFTER_DUE_SQL = ENRICHED_CTE + """
SELECT paymentPhone, payment_due, count(*) AS late_reports, max("timestamp") AS latest
FROM periods WHERE payment_due IS NOT NULL AND "timestamp" >= CAST(payment_due AS TIMESTAMP) GROUP BY 1, 2"""

# Raw-message and event-log audits.
SHARED_IDS_SQL = ENRICHED_CTE + """
SELECT n._id, count(DISTINCT n.senderPhone) AS senders, count(*) AS rows,
       any_value(u.senderPhone) AS credited_sender, min(n."timestamp") AS first_timestamp
FROM norm n JOIN uniq u ON n._id = u._id GROUP BY n._id HAVING count(DISTINCT n.senderPhone) >= 2"""
RESEND_AUDIT_SQL = ENRICHED_CTE + """
, r AS (SELECT Sender_Phone_Number AS senderPhone, count(*) AS rows FROM rawmessages GROUP BY 1),
d AS (SELECT Sender_Phone_Number AS senderPhone, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM rawmessages) GROUP BY 1),
i AS (SELECT senderPhone, count(DISTINCT _id) AS distinct_ids FROM norm GROUP BY 1),
k AS (SELECT senderPhone, count(*) AS kept FROM uniq GROUP BY 1)
SELECT r.senderPhone, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS exact_repeats, i.distinct_ids,
       coalesce(k.kept, 0) AS kept, r.rows - coalesce(k.kept, 0) AS dropped
FROM r JOIN d USING (senderPhone) JOIN i USING (senderPhone) LEFT JOIN k USING (senderPhone)"""
EVENT_LOG_AUDIT_SQL = ENRICHED_CTE + """
, ids AS (SELECT DISTINCT _id FROM norm),
per AS (
  SELECT event, count(*) AS events,
         count(*) FILTER (WHERE record._id NOT IN (SELECT _id FROM ids) OR record._id IS NULL) AS unknown_report,
         count(*) FILTER (WHERE event_time = TIMESTAMP '1970-01-01 00:00:00') AS no_time,
         min(event_time) FILTER (WHERE event_time > TIMESTAMP '1970-01-01 00:00:00') AS first_time,
         max(event_time) FILTER (WHERE event_time > TIMESTAMP '1970-01-01 00:00:00') AS last_time
  FROM call_events GROUP BY event),
dist AS (SELECT event, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM call_events) GROUP BY event)
SELECT per.event, events, per.event IN ('called', 'attempted', 'noConsent') AS known_name, unknown_report,
       events - distinct_rows AS repeated, no_time, first_time, last_time
FROM per JOIN dist ON per.event = dist.event"""
EVENT_FLAGS_SQL = """
SELECT record._id AS _id, bool_or(event = 'called') AS called, bool_or(event = 'noConsent') AS noConsent,
       bool_or(event = 'attempted') AS attempted,
       max(event_time) FILTER (WHERE event IN ('called', 'noConsent', 'attempted')) AS last_event_time
FROM call_events GROUP BY 1"""
SENDER_MONTHS_SQL = ENRICHED_CTE + """
SELECT senderPhone, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS messages,
       count(DISTINCT _id) AS reports
FROM norm GROUP BY 1, 2"""
HOURLY_EVENTS_SQL = """
SELECT date_trunc('hour', event_time) AS hour, event, count(*) AS events, count(DISTINCT record._id) AS reports
FROM call_events WHERE event_time <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY 1, 2"""
ATTEMPT_HISTORY_SQL = ENRICHED_CTE + """
, ev AS (
  SELECT DISTINCT event, event_time, record._id AS _id FROM call_events
  WHERE event IN ('called', 'attempted', 'noConsent') AND event_time > TIMESTAMP '1970-01-01 00:00:00'),
per AS (
  SELECT _id, count(DISTINCT event_time) FILTER (WHERE event = 'attempted') AS attempts,
         min(event_time) FILTER (WHERE event = 'attempted') AS first_attempt,
         min(event_time) FILTER (WHERE event = 'called') AS called_at,
         min(event_time) FILTER (WHERE event = 'noConsent') AS refused_at
  FROM ev GROUP BY 1)
SELECT p._id, attempts, first_attempt, called_at, refused_at,
       (epoch_us(called_at) - epoch_us(u."timestamp")) / 3600000000.0 AS hours_to_call
FROM per p JOIN uniq u ON p._id = u._id"""

# Spreadsheet audits.
END_DATE_CONFLICTS_SQL = ENRICHED_CTE + r"""
, e AS (
  SELECT chw_phone, endline,
         CASE WHEN regexp_full_match(endline, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(endline, '%Y-%m-%d')
              WHEN regexp_full_match(endline, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(endline, '%Y-%m-%d %H:%M:%S') END AS t
  FROM end_dates WHERE file_name = (SELECT file_name FROM newest WHERE source = 'end_dates'))
SELECT chw_phone, count(*) AS rows, count(DISTINCT endline) AS distinct_texts,
       count(*) FILTER (WHERE t IS NULL) AS unparsed, min(t) AS earliest, max(t) AS latest
FROM e GROUP BY chw_phone HAVING count(*) > 1 OR count(*) FILTER (WHERE t IS NULL) > 0"""
CROSSWALK_CONFLICTS_SQL = ENRICHED_CTE + """
, c AS (SELECT old_number, last_number FROM number_changes
        WHERE file_name = (SELECT file_name FROM newest WHERE source = 'number_changes')),
g AS (
  SELECT old_number,
         coalesce(list_sort(list_distinct(list(last_number) FILTER (WHERE last_number IS NOT NULL))),
                  CAST([] AS BIGINT[])) AS targets,
         count(*) FILTER (WHERE last_number IS NULL) > 0 AS blank,
         coalesce(bool_or(last_number IN (SELECT old_number FROM c WHERE old_number IS NOT NULL)), false) AS chained
  FROM c GROUP BY old_number)
SELECT old_number, targets, len(targets) >= 2 AS multiple, blank, chained FROM g
WHERE len(targets) >= 2 OR blank OR chained OR old_number IS NULL"""

# Survey pages, responses and the two matching passes.
SURVEY_CTE = ENRICHED_CTE + r"""
, usable_pages AS (
  SELECT page_id, window_since,
         from_json(body, '{"items": [{"landing_id": "VARCHAR", "token": "VARCHAR", "submitted_at": "VARCHAR",
           "hidden": {"workerphone": "VARCHAR", "patientphone": "VARCHAR", "patient": "VARCHAR", "code": "VARCHAR",
                      "visitdate": "VARCHAR", "messageid": "VARCHAR", "worker": "VARCHAR"},
           "answers": [{"field": {"id": "VARCHAR"}, "boolean": "BOOLEAN"}]}]}') AS parsed
  FROM survey_pages
  WHERE form_id = 'kP2vQ8' AND window_since < TIMESTAMP '2026-03-01 00:00:00' AND status = 200
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'),
items AS (SELECT unnest(parsed.items) AS item FROM usable_pages),
responses AS (
  SELECT DISTINCT item.token AS token, item.landing_id AS landing_id,
         TRY_CAST(regexp_replace(item.submitted_at, 'Z$', '') AS TIMESTAMP) AS submitted_at,
         item.hidden IS NOT NULL AS has_hidden, item.hidden.workerphone AS workerphone,
         item.hidden.patientphone AS patientphone, item.hidden.patient AS patient, item.hidden.code AS code,
         item.hidden.visitdate AS visitdate, item.hidden.messageid AS messageid, item.hidden.worker AS worker,
         list_filter(item.answers, lambda a: a.field.id = 'qC4re9xL')[1].boolean AS care_answer
  FROM items),
answered AS (
  SELECT * FROM responses
  WHERE has_hidden AND care_answer IS NOT NULL AND patientphone IS NOT NULL AND patient IS NOT NULL
    AND code IS NOT NULL AND visitdate IS NOT NULL),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY patientphone, patient, code, visitdate
                               ORDER BY submitted_at NULLS FIRST, token NULLS FIRST) AS rn,
         bool_or(care_answer) OVER (PARTITION BY patientphone, patient, code, visitdate) AS any_care
  FROM answered),
clean AS (
  SELECT token, workerphone, patientphone, upper(patient) AS patient, upper(code) AS code,
         CASE WHEN regexp_full_match(visitdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR regexp_matches(visitdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(substr(visitdate, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(visitdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(visitdate, '%m/%d/%Y') AS DATE) END AS visitdate,
         messageid, worker, true AS called, any_care AS provided_care
  FROM firsts WHERE rn = 1),
recent AS (SELECT * FROM enriched WHERE serviceDate >= DATE '2026-03-01' - INTERVAL 69993 DAY),
pass1 AS (
  SELECT r._id, r.senderPhone, r.paymentPhone, r.patientName, r.patientPhone, r.code, r.serviceDate,
         r.called AS called_app, s.called AS called_typeform, s.provided_care, s.visitdate,
         CASE WHEN s.token IS NOT NULL THEN 1 ELSE 0 END AS match_pass
  FROM recent r LEFT JOIN clean s
    ON r.senderPhone = s.workerphone AND r.patientPhone = s.patientphone AND r.patientName = s.patient
   AND r.code = s.code AND r.serviceDate = s.visitdate),
leftover AS (
  SELECT * FROM clean s WHERE NOT EXISTS (
    SELECT 1 FROM recent r WHERE r.senderPhone = s.workerphone AND r.patientPhone = s.patientphone
      AND r.patientName = s.patient AND r.code = s.code AND r.serviceDate = s.visitdate)),
pass2 AS (
  SELECT r._id, r.senderPhone, r.paymentPhone, r.patientName, r.patientPhone, r.code, r.serviceDate,
         r.called AS called_app, s.called AS called_typeform, s.provided_care, s.visitdate, 2 AS match_pass
  FROM recent r JOIN leftover s
    ON r.senderPhone = s.workerphone AND r.patientPhone = s.patientphone AND r.patientName = s.patient
   AND r.code = s.code),
matched AS (SELECT * FROM pass1 UNION ALL SELECT * FROM pass2)
"""
SURVEY_RESPONSES_SQL = SURVEY_CTE + "SELECT * FROM responses"
CLEAN_SURVEY_SQL = SURVEY_CTE + "SELECT * FROM clean"
RECONCILED_SURVEY_SQL = SURVEY_CTE + "SELECT * FROM matched"
SURVEY_ORPHANS_SQL = SURVEY_CTE + """
SELECT * FROM clean s WHERE NOT EXISTS (
  SELECT 1 FROM recent r WHERE r.senderPhone = s.workerphone AND r.patientPhone = s.patientphone
    AND r.patientName = s.patient AND r.code = s.code)"""
CONFLICTING_ANSWERS_SQL = SURVEY_CTE + r"""
, visit_keys AS (
  SELECT patientphone, upper(patient) AS patient, upper(code) AS code,
         CASE WHEN regexp_full_match(visitdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR regexp_matches(visitdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(substr(visitdate, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(visitdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(visitdate, '%m/%d/%Y') AS DATE) END AS visitdate,
         care_answer, submitted_at
  FROM responses WHERE has_hidden AND care_answer IS NOT NULL)
SELECT patientphone, patient, code, visitdate, count(*) AS responses, count(*) FILTER (WHERE care_answer) AS yes,
       count(*) FILTER (WHERE NOT care_answer) AS no, min(submitted_at) AS first_submitted,
       max(submitted_at) AS last_submitted
FROM visit_keys WHERE patientphone IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL AND visitdate IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE care_answer) > 0 AND count(*) FILTER (WHERE NOT care_answer) > 0"""
SURVEY_MATCH_RATES_SQL = SURVEY_CTE + """
, per_report AS (
  SELECT paymentPhone, _id, bool_or(match_pass = 1) AS p1, bool_or(match_pass = 2) AS p2,
         coalesce(bool_or(provided_care = false), false) AS denied
  FROM matched GROUP BY 1, 2)
SELECT paymentPhone, count(*) AS reports, count(*) FILTER (WHERE p1) AS pass1,
       count(*) FILTER (WHERE p2 AND NOT p1) AS pass2_only, count(*) FILTER (WHERE denied) AS care_denied,
       CASE WHEN count(*) FILTER (WHERE p1) + count(*) FILTER (WHERE p2 AND NOT p1) > 0
            THEN CAST(count(*) FILTER (WHERE denied) AS DOUBLE)
                 / (count(*) FILTER (WHERE p1) + count(*) FILTER (WHERE p2 AND NOT p1)) END AS denial_share
FROM per_report GROUP BY 1"""

# Fetch health of the verification form's pages.
FORM_PAGES_CTE = r"""
WITH form_pages AS (
  SELECT page_id, form_id, window_since, window_until, status, body,
         CASE WHEN status <> 200 THEN 'status'
              WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'not_json'
              WHEN json_type(body, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS reason
  FROM survey_pages WHERE form_id = 'kP2vQ8')
"""
FAILED_PAGES_SQL = FORM_PAGES_CTE + """
SELECT page_id, form_id, window_since, window_until, status, reason FROM form_pages
WHERE reason IS NOT NULL AND window_since < TIMESTAMP '2026-03-01 00:00:00'"""
WINDOW_COVERAGE_SQL = FORM_PAGES_CTE + """
, windows AS (
  SELECT unnest(range(TIMESTAMP '2025-02-03 00:00:00', TIMESTAMP '2026-03-01 00:00:00', INTERVAL 7 DAY)) AS since),
tokens AS (
  SELECT window_since, unnest(from_json(json_extract(body, '$.items'), '[{"token": "VARCHAR"}]')).token AS token
  FROM form_pages WHERE reason IS NULL),
per_window AS (
  SELECT window_since, count(*) AS pages, count(*) FILTER (WHERE reason IS NOT NULL) AS failed
  FROM form_pages GROUP BY 1),
per_tokens AS (SELECT window_since, count(DISTINCT token) AS responses FROM tokens GROUP BY 1)
SELECT w.since, w.since + INTERVAL 7 DAY AS until, coalesce(p.pages, 0) AS pages, coalesce(p.failed, 0) AS failed,
       coalesce(t.responses, 0) AS responses, coalesce(p.pages, 0) > coalesce(p.failed, 0) AS covered
FROM windows w LEFT JOIN per_window p ON w.since = p.window_since LEFT JOIN per_tokens t ON w.since = t.window_since"""

# Graph walks over the newest number-change file, written as recursive CTEs.
NUMBER_CHAINS_SQL = """
WITH RECURSIVE
newest AS (
  SELECT file_name FROM number_changes GROUP BY file_name ORDER BY max(uploaded_at) DESC, file_name DESC LIMIT 1),
cw AS (
  SELECT CAST(old_number AS VARCHAR) AS old_number, max(CAST(last_number AS VARCHAR)) AS new_number
  FROM number_changes
  WHERE file_name = (SELECT file_name FROM newest) AND old_number IS NOT NULL AND last_number IS NOT NULL
  GROUP BY 1),
walk(start, cur, hops, seen) AS (
  SELECT old_number, new_number, 1, [old_number] FROM cw
  UNION ALL
  SELECT w.start, c.new_number, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN cw c ON w.cur = c.old_number
  WHERE NOT list_contains(w.seen, w.cur)),
last_step AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start)
SELECT start AS old_number,
       CASE WHEN cur IN (SELECT old_number FROM cw) THEN NULL ELSE cur END AS final_number,
       CAST(CASE WHEN cur IN (SELECT old_number FROM cw) THEN NULL ELSE hops END AS INTEGER) AS hops,
       cur IN (SELECT old_number FROM cw) AS cyclic
FROM last_step"""
IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
roster_file AS (
  SELECT file_name FROM chw_roster GROUP BY file_name ORDER BY max(uploaded_at) DESC, file_name DESC LIMIT 1),
change_file AS (
  SELECT file_name FROM number_changes GROUP BY file_name ORDER BY max(uploaded_at) DESC, file_name DESC LIMIT 1),
rostered AS (
  SELECT DISTINCT z08_2 AS node FROM chw_roster
  WHERE file_name = (SELECT file_name FROM roster_file) AND z08_2 IS NOT NULL),
changes AS (SELECT old_number, last_number FROM number_changes WHERE file_name = (SELECT file_name FROM change_file)),
nodes AS (
  SELECT node FROM rostered
  UNION SELECT old_number FROM changes WHERE old_number IS NOT NULL
  UNION SELECT last_number FROM changes WHERE last_number IS NOT NULL),
edges AS (
  SELECT old_number AS a, last_number AS b FROM changes WHERE old_number IS NOT NULL AND last_number IS NOT NULL
  UNION SELECT last_number, old_number FROM changes WHERE old_number IS NOT NULL AND last_number IS NOT NULL),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a),
groups AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT CAST(g.node AS VARCHAR) AS number, CAST(g.group_id AS VARCHAR) AS group_id,
       count(*) OVER (PARTITION BY g.group_id) AS group_size, g.node IN (SELECT node FROM rostered) AS rostered
FROM groups g"""

# Roster history across every uploaded file.
ROSTER_FILES_CTE = """
WITH files AS (
  SELECT file_name, max(uploaded_at) AS uploaded_at,
         row_number() OVER (ORDER BY max(uploaded_at), file_name) AS file_no
  FROM chw_roster GROUP BY file_name),
per_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT file_name, z08_2, chw_name, training_date, contact_number, phone_ps, treat, chw_district,
           row_number() OVER (PARTITION BY file_name, z08_2
                              ORDER BY chw_name DESC NULLS LAST, training_date DESC NULLS LAST,
                                       contact_number DESC NULLS LAST, phone_ps DESC NULLS LAST,
                                       treat DESC NULLS LAST, chw_district DESC NULLS LAST) AS rn
    FROM chw_roster WHERE z08_2 IS NOT NULL) WHERE rn = 1),
numbered AS (SELECT p.*, f.file_no, f.uploaded_at FROM per_file p JOIN files f USING (file_name))
"""
ROSTER_HISTORY_SQL = ROSTER_FILES_CTE + """
, marked AS (
  SELECT *, CASE WHEN lag(file_no) OVER w IS NULL OR lag(file_no) OVER w <> file_no - 1
                   OR lag(chw_name) OVER w IS DISTINCT FROM chw_name
                   OR lag(training_date) OVER w IS DISTINCT FROM training_date
                   OR lag(contact_number) OVER w IS DISTINCT FROM contact_number
                   OR lag(phone_ps) OVER w IS DISTINCT FROM phone_ps
                   OR lag(treat) OVER w IS DISTINCT FROM treat
                   OR lag(chw_district) OVER w IS DISTINCT FROM chw_district THEN 1 ELSE 0 END AS starts
  FROM numbered WINDOW w AS (PARTITION BY z08_2 ORDER BY file_no)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY z08_2 ORDER BY file_no ROWS UNBOUNDED PRECEDING) AS run FROM marked),
grouped AS (
  SELECT z08_2, run, chw_name, training_date, contact_number, phone_ps, treat, chw_district,
         min(uploaded_at) AS valid_from, max(file_no) AS last_no
  FROM runs GROUP BY ALL)
SELECT CAST(g.z08_2 AS VARCHAR) AS reporting_number, chw_name, training_date, contact_number, phone_ps, treat,
       chw_district, valid_from, f.uploaded_at AS valid_to
FROM grouped g LEFT JOIN files f ON f.file_no = g.last_no + 1"""
ROSTER_FILE_CHANGES_SQL = ROSTER_FILES_CTE + """
, pairs AS (
  SELECT c.file_name, c.file_no, p.file_name AS previous_file, p.file_no AS prev_no
  FROM files c JOIN files p ON p.file_no = c.file_no - 1),
cur AS (SELECT pr.file_name, pr.previous_file, n.* EXCLUDE (file_name, file_no, uploaded_at)
        FROM pairs pr JOIN numbered n ON n.file_no = pr.file_no),
prev AS (SELECT pr.file_name, pr.previous_file, n.* EXCLUDE (file_name, file_no, uploaded_at)
         FROM pairs pr JOIN numbered n ON n.file_no = pr.prev_no),
both_sides AS (
  SELECT coalesce(c.file_name, p.file_name) AS file_name, coalesce(c.previous_file, p.previous_file) AS previous_file,
         coalesce(c.z08_2, p.z08_2) AS z08_2, c.z08_2 IS NOT NULL AS in_cur, p.z08_2 IS NOT NULL AS in_prev,
         list_filter([
           CASE WHEN c.chw_name IS DISTINCT FROM p.chw_name THEN 'chw_name' END,
           CASE WHEN c.training_date IS DISTINCT FROM p.training_date THEN 'training_date' END,
           CASE WHEN c.contact_number IS DISTINCT FROM p.contact_number THEN 'contact_number' END,
           CASE WHEN c.phone_ps IS DISTINCT FROM p.phone_ps THEN 'phone_ps' END,
           CASE WHEN c.treat IS DISTINCT FROM p.treat THEN 'treat' END,
           CASE WHEN c.chw_district IS DISTINCT FROM p.chw_district THEN 'chw_district' END],
           lambda x: x IS NOT NULL) AS diff
  FROM cur c FULL OUTER JOIN prev p ON c.file_name = p.file_name AND c.z08_2 = p.z08_2)
SELECT file_name, previous_file, CAST(z08_2 AS VARCHAR) AS reporting_number,
       CASE WHEN NOT in_prev THEN 'added' WHEN NOT in_cur THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_prev AND in_cur THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM both_sides WHERE NOT in_prev OR NOT in_cur OR len(diff) > 0"""

# Newest-file roster rows whose training date is present but unreadable.
ROSTER_QUARANTINE_SQL = ENRICHED_CTE + r"""
SELECT * FROM chw_roster
WHERE file_name = (SELECT file_name FROM newest WHERE source = 'chw_roster') AND z08_2 IS NOT NULL
  AND training_date IS NOT NULL
  AND NOT (regexp_full_match(training_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}')
           AND try_strptime(training_date, '%d.%m.%y') IS NOT NULL)"""

POLICY_COMPARISON_SQL = ENRICHED_CTE + """
, capped AS (
  SELECT s.number, s.payment_due, s.payment,
         CAST(10000 + least(g.counted, 30) * CASE g.treat WHEN 1 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS BIGINT) AS new
  FROM super_pay s JOIN super_groups g ON s.number = CAST(g.phone_ps AS VARCHAR) AND s.payment_due = g.payment_due)
SELECT 'worker' AS payee, number, payment_due, payment AS current, payment AS proposed, 0 AS difference FROM worker_pay
UNION ALL SELECT 'supervisor', number, payment_due, payment, new, new - payment FROM capped"""
RECOUNTED_VISITS_SQL = ENRICHED_CTE + r"""
, typed AS (
  SELECT paymentPhone, serviceDate, regexp_replace(patientPhone, '[^0-9]', '', 'g') AS patientPhone,
         regexp_replace(patientName, '[\s\x{0B}\x{85}\p{Z}]', '', 'g') AS patientName,
         regexp_replace(code, '[\s\x{0B}\x{85}\p{Z}]', '', 'g') AS code, payment_due, _id
  FROM periods WHERE payment_due IS NOT NULL)
SELECT paymentPhone, serviceDate, patientPhone, patientName, code, min(payment_due) AS payment_due,
       count(*) AS reports, list(_id ORDER BY _id) AS ids
FROM typed WHERE patientPhone <> '' AND patientName <> '' AND code <> ''
GROUP BY paymentPhone, serviceDate, patientPhone, patientName, code HAVING count(*) > 1"""
CORRECTED_CODES_SQL = ENRICHED_CTE + """
, corrections AS (
  SELECT record._id AS _id, updates.code AS code,
         row_number() OVER (PARTITION BY record._id ORDER BY event_time DESC, updates.code DESC) AS n
  FROM call_events WHERE event = 'called' AND updates.code IS NOT NULL)
SELECT u._id, u.code AS old_code, coalesce(c.code, u.code) AS code,
       coalesce(c.code, u.code) IS DISTINCT FROM u.code AS corrected
FROM uniq u LEFT JOIN corrections c ON u._id = c._id AND c.n = 1"""
NEW_LEGACY_REPORTS_SQL = """
SELECT unnest(originalEntry) FROM legacy_messages EXCEPT SELECT * FROM rawmessages"""
DENIED_PAID_REPORTS_SQL = SURVEY_CTE + """
SELECT p._id, p.paymentPhone, p.serviceDate, p.payment_due, count(*) FILTER (WHERE NOT m.provided_care) AS denials,
       count(*) FILTER (WHERE NOT m.provided_care AND m.match_pass = 1) AS dated_denials,
       count(*) FILTER (WHERE m.provided_care) AS confirmations
FROM periods p JOIN matched m ON p._id = m._id AND m.match_pass > 0
WHERE p.payment_due IS NOT NULL GROUP BY ALL HAVING denials > 0"""
ORPHAN_SUGGESTIONS_SQL = SURVEY_CTE + """
, lost AS (
  SELECT * FROM clean s WHERE NOT EXISTS (
    SELECT 1 FROM recent r WHERE r.senderPhone = s.workerphone AND r.patientPhone = s.patientphone
      AND r.patientName = s.patient AND r.code = s.code)),
compared AS (
  SELECT s.token, r._id, abs(date_diff('day', r.serviceDate, s.visitdate)) AS days,
         coalesce(r.senderPhone = s.workerphone, false) AS w, coalesce(r.patientPhone = s.patientphone, false) AS p,
         coalesce(r.patientName = s.patient, false) AS n, coalesce(r.code = s.code, false) AS c
  FROM lost s, recent r),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY token) AS candidates,
         row_number() OVER (PARTITION BY token ORDER BY days NULLS FIRST, _id) AS place
  FROM compared WHERE CAST(w AS INT) + CAST(p AS INT) + CAST(n AS INT) + CAST(c AS INT) = 3)
SELECT s.token, coalesce(b.candidates, 0) AS candidates, b._id, b.days AS days_apart,
       CASE WHEN NOT b.w THEN 'worker' WHEN NOT b.p THEN 'phone' WHEN NOT b.n THEN 'name' WHEN NOT b.c THEN 'code' END
         AS differs
FROM lost s LEFT JOIN ranked b ON s.token = b.token AND b.place = 1"""
QUEUE_OUTCOMES_SQL = """
WITH shown AS (SELECT DISTINCT chw_district, position, queued_at, snapshot_at FROM queue_snapshots),
last AS (SELECT chw_district, position, queued_at, max(snapshot_at) AS last FROM shown GROUP BY ALL),
next AS (SELECT l.*, (SELECT min(snapshot_at) FROM shown s WHERE s.snapshot_at > l.last) AS after FROM last l),
reloaded AS (
  SELECT DISTINCT n.chw_district, n.last
  FROM next n JOIN shown a ON a.chw_district = n.chw_district AND a.snapshot_at = n.after
  WHERE NOT EXISTS (SELECT 1 FROM shown b WHERE b.snapshot_at = n.last AND b.chw_district = a.chw_district
                      AND b.position = a.position AND b.queued_at = a.queued_at))
SELECT n.chw_district, count(*) AS entries, count(*) FILTER (WHERE after IS NOT NULL AND r.last IS NULL) AS consumed,
       count(*) FILTER (WHERE after IS NOT NULL AND r.last IS NOT NULL) AS replaced,
       count(*) FILTER (WHERE after IS NULL) AS waiting
FROM next n LEFT JOIN reloaded r ON n.chw_district = r.chw_district AND n.last = r.last GROUP BY n.chw_district"""
