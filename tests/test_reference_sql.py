"""Spark results against the DuckDB reference SQL on the stored tables."""

import os

import pytest

from fieldledger.plans import (analytics, calls, dimensions, migration, payments, reference_sql, reports, streams,
                               surveys)
from sql_compare import data_dir, mismatch

CASES = [
    (reports.normalize_reports, reference_sql.NORMALIZED_REPORTS_SQL),
    (reports.dedupe_reports, reference_sql.UNIQUE_REPORTS_SQL),
    (reports.latest_snapshot_files, reference_sql.NEWEST_SNAPSHOT_FILES_SQL),
    (reports.load_roster, reference_sql.NEWEST_ROSTER_SQL),
    (reports.load_end_dates, reference_sql.NEWEST_END_DATES_SQL),
    (reports.load_crosswalk, reference_sql.NEWEST_CROSSWALK_SQL),
    (reports.translate_sender_numbers, reference_sql.SENDER_PAYMENT_NUMBERS_SQL),
    (reports.translated_roster, reference_sql.REKEYED_ROSTER_SQL),
    (reports.latest_end_dates, reference_sql.REKEYED_END_DATES_SQL),
    (reports.repair_service_date, reference_sql.REPAIRED_SERVICE_DATES_SQL),
    (reports.apply_event_flags, reference_sql.REPORT_CALL_FLAGS_SQL),
    (reports.unknown_sender_reports, reference_sql.UNKNOWN_SENDERS_SQL),
    (reports.enrich_reports, reference_sql.ENRICHED_REPORTS_SQL),
    (reports.enrich_stored_history, reference_sql.ENRICHED_REPORTS_SQL),
    (payments.report_pay_periods, reference_sql.REPORT_PAY_PERIODS_SQL),
    (payments.pay_calendar, reference_sql.PAY_CALENDAR_SQL),
    (payments.worker_period_counts, reference_sql.WORKER_PERIOD_COUNTS_SQL),
    (payments.with_bonus, reference_sql.PERIOD_BONUSES_SQL),
    (payments.worker_payouts, reference_sql.WORKER_PAYOUTS_SQL),
    (payments.supervisor_payouts, reference_sql.SUPERVISOR_PAYOUTS_SQL),
    (payments.payments_job, reference_sql.ALL_PAYOUTS_SQL),
    (calls.call_counts, reference_sql.CALL_COUNTS_SQL),
    (calls.call_quotas, reference_sql.CALL_QUOTAS_SQL),
    (analytics.daily_message_volume, reference_sql.DAILY_VOLUME_SQL),
    (analytics.recent_daily_volume, reference_sql.RECENT_DAILY_VOLUME_SQL),
    (migration.legacy_event_candidates, reference_sql.LEGACY_EVENT_CANDIDATES_SQL),
    (migration.migrate_events_job, reference_sql.NEW_LEGACY_EVENTS_SQL),
    (migration.backfill_dates_job, reference_sql.BACKFILLED_DATES_SQL),
    (migration.parse_date_or_keep, reference_sql.STRICT_STORED_DATES_SQL),
    (analytics.patient_visit_history, reference_sql.PATIENT_VISITS_SQL),
    (analytics.district_monthly_volume, reference_sql.DISTRICT_MONTHS_SQL),
    (analytics.call_outcomes_by_worker, reference_sql.CALL_OUTCOMES_SQL),
    (analytics.report_lag_distribution, reference_sql.REPORT_LAGS_SQL),
    (analytics.supervisor_team_summary, reference_sql.SUPERVISOR_TEAMS_SQL),
    (analytics.date_repair_summary, reference_sql.DATE_REPAIRS_SQL),
    (analytics.high_volume_days, reference_sql.HIGH_VOLUME_DAYS_SQL),
    (analytics.worker_activity_summary, reference_sql.WORKER_ACTIVITY_SQL),
    (analytics.over_cap_periods, reference_sql.OVER_CAP_SQL),
    (analytics.payout_totals_by_month, reference_sql.PAYOUT_MONTHS_SQL),
    (analytics.payout_by_arm, reference_sql.PAYOUTS_BY_ARM_SQL),
    (analytics.payment_exclusions, reference_sql.PAYMENT_EXCLUSIONS_SQL),
    (analytics.reports_after_due, reference_sql.REPORTS_AFTER_DUE_SQL),
    (analytics.shared_content_ids, reference_sql.SHARED_IDS_SQL),
    (analytics.resend_audit, reference_sql.RESEND_AUDIT_SQL),
    (analytics.event_log_integrity, reference_sql.EVENT_LOG_AUDIT_SQL),
    (analytics.call_attempt_history, reference_sql.ATTEMPT_HISTORY_SQL),
    (dimensions.end_date_conflicts, reference_sql.END_DATE_CONFLICTS_SQL),
    (dimensions.crosswalk_conflicts, reference_sql.CROSSWALK_CONFLICTS_SQL),
    (streams.stream_daily_volume, reference_sql.NONZERO_DAILY_VOLUME_SQL),
    (streams.stream_event_flags, reference_sql.EVENT_FLAGS_SQL),
    (streams.stream_worker_month_counts, reference_sql.SENDER_MONTHS_SQL),
    (streams.stream_call_event_counts, reference_sql.HOURLY_EVENTS_SQL),
    (streams.stream_dedupe_reports, reference_sql.UNIQUE_REPORTS_SQL),
    (streams.stream_enrich_reports, reference_sql.ENRICHED_REPORTS_SQL),
    (surveys.ingest_survey_pages, reference_sql.SURVEY_RESPONSES_SQL),
    (surveys.clean_survey, reference_sql.CLEAN_SURVEY_SQL),
    (surveys.reconcile_survey, reference_sql.RECONCILED_SURVEY_SQL),
    (surveys.survey_orphans, reference_sql.SURVEY_ORPHANS_SQL),
    (surveys.conflicting_survey_answers, reference_sql.CONFLICTING_ANSWERS_SQL),
    (surveys.survey_match_rates, reference_sql.SURVEY_MATCH_RATES_SQL),
    (surveys.failed_survey_pages, reference_sql.FAILED_PAGES_SQL),
    (surveys.survey_window_coverage, reference_sql.WINDOW_COVERAGE_SQL),
    (dimensions.number_change_chains, reference_sql.NUMBER_CHAINS_SQL),
    (dimensions.worker_identity_groups, reference_sql.IDENTITY_GROUPS_SQL),
    (dimensions.roster_history, reference_sql.ROSTER_HISTORY_SQL),
    (dimensions.roster_file_changes, reference_sql.ROSTER_FILE_CHANGES_SQL),
    (reports.roster_quarantine, reference_sql.ROSTER_QUARANTINE_SQL),
    (payments.payout_policy_comparison, reference_sql.POLICY_COMPARISON_SQL),
    (payments.recounted_visits, reference_sql.RECOUNTED_VISITS_SQL),
    (migration.code_corrections_job, reference_sql.CORRECTED_CODES_SQL),
    (migration.import_legacy_reports_job, reference_sql.NEW_LEGACY_REPORTS_SQL),
    (surveys.denied_paid_reports, reference_sql.DENIED_PAID_REPORTS_SQL),
    (surveys.survey_orphan_suggestions, reference_sql.ORPHAN_SUGGESTIONS_SQL),
    (calls.queue_consumption_audit, reference_sql.QUEUE_OUTCOMES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_matches_reference(spark, scale, query, sql):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    problem = mismatch(query(spark, folder), folder, sql)
    assert problem is None, problem
