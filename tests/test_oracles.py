"""Jobs against their reference SQL, run by DuckDB over the same tables.

Run on the `odd` copy (NULLs, repeated rows, repeated keys) and on sf0.01.
"""

from __future__ import annotations

import os

import pytest

from riskpulse.plans import fraud, history, investigation, models, streams, timeline, vitals
from tests.conftest import assert_same_rows, duck

CASES = [
    (fraud.transactions_amount_p98, fraud.AMOUNT_P98_SQL),
    (fraud.build_fraud_mart, fraud.FRAUD_MART_SQL),
    (fraud.high_value_transactions, fraud.HIGH_VALUE_SQL),
    (fraud.build_features_mart, fraud.FEATURES_MART_SQL),
    (fraud.score_transactions_table, fraud.SCORED_TABLE_SQL),
    (fraud.transaction_count_per_account, fraud.ACCOUNT_COUNTS_SQL),
    (fraud.account_risk_profile, fraud.ACCOUNT_RISK_PROFILE_SQL),
    (fraud.top_risky_merchants, fraud.TOP_RISKY_MERCHANTS_SQL),
    (fraud.fraud_summary_by_channel, fraud.SUMMARY_BY_CHANNEL_SQL),
    (fraud.fraud_summary_by_location, fraud.SUMMARY_BY_LOCATION_SQL),
    (fraud.fraud_summary_by_merchant, fraud.SUMMARY_BY_MERCHANT_SQL),
    (fraud.fraud_summary_by_type, fraud.SUMMARY_BY_TYPE_SQL),
    (fraud.fraud_summary_by_day, fraud.SUMMARY_BY_DAY_SQL),
    (fraud.fraud_summary_by_hour, fraud.SUMMARY_BY_HOUR_SQL),
    (fraud.burst_activity_flags, fraud.BURST_SQL),
    (fraud.off_hours_weekend_flags, fraud.OFF_HOURS_SQL),
    (fraud.extended_fraud_score, fraud.EXTENDED_SCORE_SQL),
    (fraud.deduplicate_transactions, fraud.DEDUPLICATED_SQL),
    (fraud.repeated_transaction_ids, fraud.REPEATED_IDS_SQL),
    (fraud.transaction_quality_report, fraud.QUALITY_SQL),
    (fraud.scale_numeric, fraud.SCALED_SQL),
    (fraud.classifier_training_rows, fraud.TRAINING_ROWS_SQL),
    (vitals.decode_vitals_messages, vitals.DECODED_VITALS_SQL),
    (vitals.decode_threshold_messages, vitals.DECODED_THRESHOLDS_SQL),
    (vitals.quarantine_bad_messages, vitals.QUARANTINE_SQL),
    (vitals.dedupe_vitals_messages, vitals.DEDUPED_MESSAGES_SQL),
    (vitals.latest_reading_per_patient, vitals.LATEST_READING_SQL),
    (vitals.latest_threshold_per_patient, vitals.LATEST_THRESHOLD_SQL),
    (vitals.rate_readings_latest_threshold, vitals.RATED_READINGS_SQL),
    (vitals.unchecked_patients, vitals.UNCHECKED_PATIENTS_SQL),
    (vitals.critical_readings_per_patient_day, vitals.CRITICAL_PER_DAY_SQL),
    (vitals.alert_status_changes, vitals.STATUS_CHANGES_SQL),
    (vitals.late_readings, vitals.LATE_READINGS_SQL),
    (vitals.upsert_alert_store, vitals.UPSERTED_STORE_SQL),
    (streams.materialize_thresholds, streams.MATERIALIZED_THRESHOLDS_SQL),
    (streams.land_vitals_stream, streams.LANDED_VITALS_SQL),
    (streams.stream_vitals_alerts, streams.ALERT_STORE_SQL),
    (streams.stream_alert_rows_all_versions, streams.ALERT_ROWS_ALL_VERSIONS_SQL),
    (streams.stream_patient_status, streams.PATIENT_STATUS_SQL),
    (models.rule_vs_review_confusion, models.RULE_VS_REVIEW_CONFUSION_SQL),
    (models.rule_vs_review_report, models.RULE_VS_REVIEW_REPORT_SQL),
    (models.rule_score_roc, models.RULE_SCORE_ROC_SQL),
    (fraud.shared_device_accounts, fraud.SHARED_DEVICES_SQL),
    (fraud.shared_ip_accounts, fraud.SHARED_IPS_SQL),
    (fraud.dormant_account_reactivations, fraud.DORMANT_REACTIVATIONS_SQL),
    (fraud.merchant_burst_exposure, fraud.MERCHANT_BURST_EXPOSURE_SQL),
    (models.review_disagreements, models.REVIEW_DISAGREEMENTS_SQL),
    (vitals.vitals_reading_quality, vitals.READING_QUALITY_SQL),
    (models.review_lag, models.REVIEW_LAG_SQL),
    (vitals.threshold_change_impact, vitals.THRESHOLD_CHANGE_IMPACT_SQL),
    (investigation.fraud_rings, investigation.FRAUD_RINGS_SQL),
    (investigation.compromised_merchants, investigation.COMPROMISED_MERCHANTS_SQL),
    (timeline.patient_alert_timeline, timeline.PATIENT_ALERT_TIMELINE_SQL),
    (history.account_history_features, history.ACCOUNT_HISTORY_SQL),
    (streams.stream_alerts_to_document_store, streams.ALERT_DOCUMENTS_SQL),
    (streams.stream_critical_notifications, streams.CRITICAL_NOTIFICATIONS_SQL),
    (streams.stream_silent_patients, streams.SILENT_PATIENTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    result = job(spark, data_dir)
    expected = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert result.columns == expected_cols
    assert_same_rows(result.collect(), expected_rows)


ZONE_FREE = [
    (fraud.burst_activity_flags, fraud.BURST_SQL),
    (fraud.off_hours_weekend_flags, fraud.OFF_HOURS_SQL),
    (fraud.fraud_summary_by_day, fraud.SUMMARY_BY_DAY_SQL),
    (fraud.build_features_mart, fraud.FEATURES_MART_SQL),
    (models.review_lag, models.REVIEW_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_FREE, ids=[c[0].__name__ for c in ZONE_FREE])
def test_wall_clock_jobs_ignore_the_session_time_zone(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = job(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(got, duck(data_dir).execute(sql).fetchall())
