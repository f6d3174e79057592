"""Tests that each exact query matches its DuckDB reference on sample, edge-case and empty data."""

import pytest

from flowguard.queries import (
    detection,
    detection_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    live,
    live_sql,
    screening,
    screening_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    ingest.load_connection_table: ingest_sql.CONNECTION_TABLE,
    ingest.quarantine_bad_lines: ingest_sql.BAD_LINES,
    ingest.audit_capture_files: ingest_sql.FILE_AUDIT,
    ingest.audit_feed_by_sensor: ingest_sql.SENSOR_AUDIT,
    labels.derive_attack_labels: labels_sql.ATTACK_LABELS,
    labels.index_label_classes: labels_sql.CLASS_SIZES,
    labels.apply_label_indexes: labels_sql.INDEXED_TEST_LABELS,
    labels.label_coverage_report: labels_sql.LABEL_COVERAGE,
    labels.custom_stage_reload: labels_sql.LABELS_WITH_TOTAL_BYTES,
    features.feature_profile: features_sql.FEATURE_PROFILE,
    features.feature_range_violations: features_sql.RANGE_VIOLATIONS,
    features.attack_rate_by_signature: features_sql.SIGNATURE_ATTACK_RATES,
    features.feature_drift_report: features_sql.FEATURE_DRIFT,
    features.category_vocabulary: features_sql.VOCABULARY,
    features.one_hot_encode_heldout: features_sql.ACTIVE_SLOTS,
    features.unseen_category_report: features_sql.EXCLUSIVE_CATEGORIES,
    features.one_hot_indicator_table: features_sql.INDICATOR_TOTALS,
    features.assemble_training_examples: features_sql.TRAINING_EXAMPLES,
    features.assemble_ordinal_examples: features_sql.ORDINAL_EXAMPLES,
    screening.chi_square_screening_job: screening_sql.ATTACK_CHI_SQUARE,
    screening.chi_square_by_family: screening_sql.FAMILY_CHI_SQUARE,
    screening.chi_square_top_indicators: screening_sql.TOP_INDICATORS,
    screening.feature_auc_screening: screening_sql.FEATURE_AUCS,
    screening.best_split_per_feature: screening_sql.BEST_SPLITS,
    evaluation.heldout_metrics: evaluation_sql.VERSION_METRICS,
    evaluation.family_f1_report: evaluation_sql.FAMILY_SCORES,
    evaluation.family_confusion_matrix: evaluation_sql.FAMILY_CONFUSION,
    evaluation.roc_curve_points: evaluation_sql.ROC_POINTS,
    evaluation.detection_rate_by_attack: evaluation_sql.DETECTION_RATES,
    evaluation.alert_precision_by_signature: evaluation_sql.NOISY_SIGNATURES,
    evaluation.compare_model_versions: evaluation_sql.VERSION_CHANGES,
    evaluation.saved_forest_feature_importance: evaluation_sql.FEATURE_IMPORTANCE,
    evaluation.threshold_for_false_alarm_budget: evaluation_sql.BUDGET_THRESHOLDS,
    detection.detect_batch_job: detection_sql.CAPTURE_ALERTS,
    detection.detect_trial_run: detection_sql.PREVIEW_PREDICTIONS,
    detection.score_with_saved_forest: detection_sql.FOREST_PREDICTIONS,
    detection.score_with_saved_svm: detection_sql.LINEAR_PREDICTIONS,
    detection.calibrate_saved_svm: detection_sql.CALIBRATED_MARGINS,
    detection.rescore_alerts_merge: detection_sql.RESCORED_ALERTS,
    live.detect_stream_job: live_sql.DELIVERY_ALERTS,
    live.deliver_alerts_job: live_sql.DELIVERY_LOG,
    live.alert_store_upkeep_job: live_sql.ALERT_STORE,
    live.stream_load_feed: live_sql.TYPED_MESSAGES,
    live.stream_family_alerts: live_sql.FAMILY_ALERTS,
    live.stream_model_rollover: live_sql.ROLLOVER_ALERTS,
    live.stream_alert_counts: live_sql.HOURLY_COUNTS,
    live.stream_alert_bursts: live_sql.INCIDENTS,
    live.stream_latest_alert_upsert: live_sql.CURRENT_THREATS,
    live.stream_live_accuracy: live_sql.DAILY_ACCURACY,
    live.stream_unseen_categories: live_sql.UNSEEN_CATEGORIES,
}


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
