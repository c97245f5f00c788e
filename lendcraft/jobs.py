"""Catalog of every job, by name, as a function ``(spark, tables_root) -> DataFrame``."""

from __future__ import annotations

from lendcraft.plans import credit_risk, fraud, lake, reports, sentiment, servicing
from lendcraft.streaming import fraud as fraud_streams
from lendcraft.streaming import risk as risk_streams
from lendcraft.streaming import servicing as servicing_streams

BATCH_JOBS = {
    "credit_risk_scoring": credit_risk.credit_risk_scoring,
    "risk_model_fit": credit_risk.risk_model_fit,
    "risk_model_evaluation": credit_risk.risk_model_evaluation,
    "risk_scoring_stored_model": credit_risk.risk_scoring_stored_model,
    "train_test_assignment": credit_risk.train_test_assignment,
    "risk_model_with_repayment_features": credit_risk.risk_model_with_repayment_features,
    "batch_risk_scoring_full_book": credit_risk.batch_risk_scoring_full_book,
    "risk_calibration_report": credit_risk.risk_calibration_report,
    "calibrated_risk_scores": credit_risk.calibrated_risk_scores,
    "risk_distribution_by_segment": credit_risk.risk_distribution_by_segment,
    "model_scores_jdbc_publish": credit_risk.model_scores_jdbc_publish,
    "manual_review_queue": credit_risk.manual_review_queue,
    "customer_sentiment_labeling": sentiment.customer_sentiment_labeling,
    "curated_customer_sentiment": sentiment.curated_customer_sentiment,
    "sentiment_trends": sentiment.sentiment_trends,
    "feedback_themes": sentiment.feedback_themes,
    "sentiment_by_loan_status": sentiment.sentiment_by_loan_status,
    "feedback_term_counts": sentiment.feedback_term_counts,
    "application_event_encoding": fraud.application_event_encoding,
    "curated_fraud_features": fraud.curated_fraud_features,
    "fraud_rule_counts": fraud.fraud_rule_counts,
    "top_fraud_alerts": fraud.top_fraud_alerts,
    "fraud_rate_by_property_area": fraud.fraud_rate_by_property_area,
    "message_parse_audit": fraud.message_parse_audit,
    "raw_zone_ingest": lake.raw_zone_ingest,
    "raw_zone_rejects": lake.raw_zone_rejects,
    "curated_loan_features": lake.curated_loan_features,
    "repayment_features": lake.curated_repayment_features,
    "intake_duplicate_lines": lake.intake_duplicate_lines,
    "repayment_ledger_merge": lake.repayment_ledger_merge,
    "processed_zone_upsert": lake.processed_zone_upsert,
    "loan_csv_scan": lake.loan_csv_scan,
    "nightly_lake_refresh": lake.nightly_lake_refresh,
    "approval_rollup": reports.approval_rollup,
    "monthly_portfolio_summary": reports.monthly_portfolio_summary,
    "approval_rate_by_score_band": reports.approval_rate_by_score_band,
    "score_population_stability": reports.score_population_stability,
    "borrower_exposure": reports.borrower_exposure,
    "borrower_profile_360": reports.borrower_profile_360,
    "loan_id_conflicts": reports.loan_id_conflicts,
    "loan_data_quality_profile": reports.loan_data_quality_profile,
    "feature_zscore": reports.feature_zscore,
    "feature_minmax": reports.feature_minmax,
    "approx_amount_quantiles_by_purpose": reports.approx_amount_quantiles_by_purpose,
    "stratified_review_sample": reports.stratified_review_sample,
    "income_outliers_by_purpose": reports.income_outliers_by_purpose,
    "application_velocity": reports.application_velocity,
    "rolling_activity_summary": reports.rolling_activity_summary,
    "delinquency_buckets": reports.delinquency_buckets,
    "vintage_missed_curve": reports.vintage_missed_curve,
    "time_to_first_missed_payment": reports.time_to_first_missed_payment,
    "repayment_roll_rates": reports.repayment_roll_rates,
    "collections_cure_rates": reports.collections_cure_rates,
    "collections_forecast": reports.collections_forecast,
    "borrower_segment_drift": reports.borrower_segment_drift,
    "score_drift_by_channel": credit_risk.score_drift_by_channel,
    "application_credit_history": credit_risk.application_credit_history,
    "repayment_default_risk": credit_risk.repayment_default_risk,
    "risk_model_tuning": credit_risk.risk_model_tuning,
    "risk_model_backtest": credit_risk.risk_model_backtest,
    "expected_credit_loss": credit_risk.expected_credit_loss,
    "portfolio_loss_distribution": credit_risk.portfolio_loss_distribution,
    "rejection_reasons": credit_risk.rejection_reasons,
    "branch_intake_scoring": credit_risk.branch_intake_scoring,
    "channel_fraud_velocity": fraud.channel_fraud_velocity,
    "fraud_patterns": fraud.fraud_patterns,
    "linked_borrower_rings": fraud.linked_borrower_rings,
    "loan_version_history": lake.loan_version_history,
    "borrower_master_ids": lake.borrower_master_ids,
    "application_profile": lake.application_profile,
    "late_event_report": servicing.late_event_report,
    "interaction_sessions": servicing.interaction_sessions,
    "repeat_complainers": servicing.repeat_complainers,
    "servicing_payload_validation": servicing.servicing_payload_validation,
    "interaction_topic_sentiment": servicing.interaction_topic_sentiment,
    "heavy_hitter_borrowers": servicing.heavy_hitter_borrowers,
    "approx_distinct_borrowers_daily": servicing.approx_distinct_borrowers_daily,
    "repayment_event_reconciliation": servicing.repayment_event_reconciliation,
}

STREAMING_JOBS = {
    "fraud_alert_stream": fraud_streams.fraud_alert_stream,
    "loan_book_replay_screening": fraud_streams.loan_book_replay_screening,
    "latest_fraud_verdict_upsert": fraud_streams.latest_fraud_verdict_upsert,
    "application_stream_dedup": fraud_streams.application_stream_dedup,
    "fraud_alerts_per_window": fraud_streams.fraud_alerts_per_window,
    "reapplications_after_fraud_verdict": fraud_streams.reapplications_after_fraud_verdict,
    "live_risk_scoring": risk_streams.live_risk_scoring,
    "stream_anomaly_scores": fraud_streams.stream_anomaly_scores,
    "unusual_application_combinations": fraud_streams.unusual_application_combinations,
    "servicing_event_routing": servicing_streams.servicing_event_routing,
    "interaction_sentiment_stream": servicing_streams.interaction_sentiment_stream,
    "orphan_application_events": servicing_streams.orphan_application_events,
    "servicing_events_hourly": servicing_streams.servicing_events_hourly,
    "borrower_activity_counts": servicing_streams.borrower_activity_counts,
    "missed_payment_contacts": servicing_streams.missed_payment_contacts,
    "repayment_status_upsert": servicing_streams.repayment_status_upsert,
}

JOBS = {**BATCH_JOBS, **STREAMING_JOBS}
