"""Every job with reference SQL returns exactly the rows the SQL states.

Runs on the small tables and on the odd copy (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows
from payoutwatch.plans import all_rules, backfill, history, network, quality, reports, reports_sql, review, rule, rule_sql, sweep

CASES = {
    "daily_monitoring_run": (rule.daily_monitoring_run, rule_sql.DAILY_MONITORING_RUN_SQL),
    "ledger_file_ingest": (rule.ledger_file_ingest, rule_sql.LEDGER_FILE_INGEST_SQL),
    "case_store_append": (rule.case_store_append, rule_sql.CASE_STORE_APPEND_SQL),
    "load_window_scan": (rule.load_window_scan, rule_sql.LOAD_WINDOW_SCAN_SQL),
    "case_dimension": (rule.case_dimension, rule_sql.CASE_DIMENSION_SQL),
    "case_attribute_dimension": (rule.case_attribute_dimension, rule_sql.CASE_ATTRIBUTE_DIMENSION_SQL),
    "case_creation_fact": (rule.case_creation_fact, rule_sql.CASE_CREATION_FACT_SQL),
    "case_detail_fact": (rule.case_detail_fact, rule_sql.CASE_DETAIL_FACT_SQL),
    "review_window_filter": (rule.review_window_filter, rule_sql.REVIEW_WINDOW_FILTER_SQL),
    "ticket_redemptions": (rule.ticket_redemptions, rule_sql.TICKET_REDEMPTIONS_SQL),
    "cancel_credit_redemptions": (rule.cancel_credit_redemptions, rule_sql.CANCEL_CREDIT_REDEMPTIONS_SQL),
    "jackpot_redemptions": (rule.jackpot_redemptions, rule_sql.JACKPOT_REDEMPTIONS_SQL),
    "amount_floor_filter": (rule.amount_floor_filter, rule_sql.AMOUNT_FLOOR_FILTER_SQL),
    "window_bounds": (rule.window_bounds, rule_sql.WINDOW_BOUNDS_SQL),
    "threshold_alert_filter": (rule.threshold_alert_filter, rule_sql.THRESHOLD_ALERT_FILTER_SQL),
    "alert_recency_filter": (rule.alert_recency_filter, rule_sql.ALERT_RECENCY_FILTER_SQL),
    "case_projection": (rule.case_projection, rule_sql.CASE_PROJECTION_SQL),
    "metric_union": (rule.metric_union, rule_sql.METRIC_UNION_SQL),
    "rolling_count": (rule.rolling_count, rule_sql.ROLLING_COUNT_SQL),
    "rolling_sum": (rule.rolling_sum, rule_sql.ROLLING_SUM_SQL),
    "latest_alert_window": (rule.latest_alert_window, rule_sql.LATEST_ALERT_WINDOW_SQL),
    "evidence_range_join": (rule.evidence_range_join, rule_sql.EVIDENCE_RANGE_JOIN_SQL),
    "case_transaction_ids": (rule.case_transaction_ids, rule_sql.CASE_TRANSACTION_IDS_SQL),
    "patron_name_join": (rule.patron_name_join, rule_sql.PATRON_NAME_JOIN_SQL),
    "case_row_dedup": (rule.case_row_dedup, rule_sql.CASE_ROW_DEDUP_SQL),
    "transaction_type_join": (rule.transaction_type_join, rule_sql.TRANSACTION_TYPE_JOIN_SQL),
    "new_case_anti_join": (rule.new_case_anti_join, rule_sql.NEW_CASE_ANTI_JOIN_SQL),
    "rolling_window_transactions": (rule.rolling_window_transactions, rule_sql.ROLLING_WINDOW_TRANSACTIONS_SQL),
    "rule_case_transactions": (rule.rule_case_transactions, rule_sql.RULE_CASE_TRANSACTIONS_SQL),
    "lookback_backfill": (backfill.lookback_backfill, rule_sql.LOOKBACK_BACKFILL_SQL),
    "case_hash_collisions": (backfill.case_hash_collisions, rule_sql.CASE_HASH_COLLISIONS_SQL),
    "case_overlap_across_runs": (backfill.case_overlap_across_runs, rule_sql.CASE_OVERLAP_ACROSS_RUNS_SQL),
    "rule_threshold_sweep": (sweep.rule_threshold_sweep, rule_sql.RULE_THRESHOLD_SWEEP_SQL),
    "rule_run_summary": (backfill.rule_run_summary, rule_sql.RULE_RUN_SUMMARY_SQL),
    "all_rules_monitoring_run": (all_rules.all_rules_monitoring_run, rule_sql.ALL_RULES_MONITORING_RUN_SQL),
    "case_supersession": (review.case_supersession, rule_sql.CASE_SUPERSESSION_SQL),
    "case_review_file": (review.case_review_file, rule_sql.CASE_REVIEW_FILE_SQL),
    "ticket_lifecycle": (history.ticket_lifecycle, rule_sql.TICKET_LIFECYCLE_SQL),
    "late_version_impact": (backfill.late_version_impact, rule_sql.LATE_VERSION_IMPACT_SQL),
    "alert_branch_breakdown": (reports.alert_branch_breakdown, reports_sql.ALERT_BRANCH_BREAKDOWN_SQL),
    "recency_dropped_patrons": (reports.recency_dropped_patrons, reports_sql.RECENCY_DROPPED_PATRONS_SQL),
    "patron_daily_payouts": (reports.patron_daily_payouts, reports_sql.PATRON_DAILY_PAYOUTS_SQL),
    "property_daily_payout_summary": (
        reports.property_daily_payout_summary,
        reports_sql.PROPERTY_DAILY_PAYOUT_SUMMARY_SQL,
    ),
    "top_patrons_by_payout": (reports.top_patrons_by_payout, reports_sql.TOP_PATRONS_BY_PAYOUT_SQL),
    "patron_daily_window_spine": (reports.patron_daily_window_spine, reports_sql.PATRON_DAILY_WINDOW_SPINE_SQL),
    "uncarded_payouts": (reports.uncarded_payouts, reports_sql.UNCARDED_PAYOUTS_SQL),
    "typed_source_scan": (rule.typed_source_scan, reports_sql.TYPED_SOURCE_SCAN_SQL),
    "latest_by_primary_key": (rule.latest_by_primary_key, reports_sql.LATEST_BY_PRIMARY_KEY_SQL),
    "reference_table_scan": (rule.reference_table_scan, reports_sql.REFERENCE_TABLE_SCAN_SQL),
    "patron_directory_scan": (rule.patron_directory_scan, reports_sql.PATRON_DIRECTORY_SCAN_SQL),
    "rule_parameter_lookup": (rule.rule_parameter_lookup, reports_sql.RULE_PARAMETER_LOOKUP_SQL),
    "rule_dimension": (rule.rule_dimension, reports_sql.RULE_DIMENSION_SQL),
    "ledger_quarantine_rows": (quality.ledger_quarantine_rows, reports_sql.LEDGER_QUARANTINE_ROWS_SQL),
    "duplicate_ledger_rows": (quality.duplicate_ledger_rows, reports_sql.DUPLICATE_LEDGER_ROWS_SQL),
    "version_change_audit": (quality.version_change_audit, reports_sql.VERSION_CHANGE_AUDIT_SQL),
    "late_arrival_report": (quality.late_arrival_report, reports_sql.LATE_ARRIVAL_REPORT_SQL),
    "unknown_type_rows": (quality.unknown_type_rows, reports_sql.UNKNOWN_TYPE_ROWS_SQL),
    "orphan_patron_rows": (quality.orphan_patron_rows, reports_sql.ORPHAN_PATRON_ROWS_SQL),
    "directory_name_conflicts": (quality.directory_name_conflicts, reports_sql.DIRECTORY_NAME_CONFLICTS_SQL),
    "type_name_changes": (quality.type_name_changes, reports_sql.TYPE_NAME_CHANGES_SQL),
    "load_completeness": (quality.load_completeness, reports_sql.LOAD_COMPLETENESS_SQL),
    "shared_ticket_redemptions": (network.shared_ticket_redemptions, reports_sql.SHARED_TICKET_REDEMPTIONS_SQL),
    "patron_ticket_link_components": (
        network.patron_ticket_link_components,
        reports_sql.PATRON_TICKET_LINK_COMPONENTS_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    tables = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, tables), tables, sql)
