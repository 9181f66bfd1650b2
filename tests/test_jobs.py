"""Every job runs on the smallest tables and returns its documented columns."""

import pytest

from riskspark.plans import exports, ingest, modeling, reports
from riskspark.streaming import feed

JOBS = {
    reports.label_summary: "run_id n n_pos n_neg default_rate n_excluded",
    reports.roc_curve: "run_id point threshold fpr tpr",
    reports.pr_curve: "run_id threshold precision recall",
    reports.threshold_metrics: "run_id threshold tp fp accuracy precision recall",
    reports.calibration_curve: "run_id bin n mean_pd observed_rate",
    reports.metrics_report: "run_id n default_rate roc_auc avg_precision brier roc_curve confusion_at_thresholds",
    reports.approx_roc_auc: "run_id n roc_auc_approx",
    reports.segment_model_quality: "run_id branch_code n default_rate mean_pd roc_auc",
    reports.decode_categories: "application_id feature code display",
    reports.label_features: "feature role label help n_null",
    reports.approx_numeric_profile: "feature q n value",
    reports.typical_applicant: None,
    reports.segment_default_rates: "feature level n n_defaults default_rate share",
    reports.score_applications: "model_id application_id pd_default",
    reports.decide: "low high decision n",
    reports.pd_histogram: "bin lo hi n",
    reports.portfolio_preview: "application_id purpose credit_amount duration_months pd_default decision",
    reports.compare_scorecards: "model_id n default_rate roc_auc avg_precision brier",
    modeling.stratified_split: "application_id default split",
    modeling.stratified_folds: "application_id default fold",
    modeling.impute_median: "application_id feature filled",
    modeling.impute_mode: "application_id feature filled",
    modeling.standardize: "feature mean sd scale",
    modeling.one_hot: "application_id indicator",
    modeling.feature_names: "position name",
    modeling.assemble_features: "application_id default features",
    modeling.fit_preprocessing: "kind feature level fill_value center scale",
    modeling.fit_logistic_l1: "term coef",
    exports.predictions_csv_roundtrip: "run_id application_id y_true pd_default",
    exports.coefficients_csv_roundtrip: "model_id feature coef abs_coef",
    exports.metrics_json_roundtrip: "run_id n default_rate roc_auc avg_precision brier n_thresholds first_threshold",
    exports.model_roundtrip: "model_id n_terms n_scored n_differ",
    exports.score_book: "application_id branch_code target_raw pd_default decision",
    exports.sweep_grid: "feature step value",
    exports.what_if: "application_id feature step value pd_default",
    exports.parse_application_lines: None,
    exports.bad_application_lines: "line_id file_name line_no n_fields reason",
    exports.validate_applications: "application_id feature number code reason",
    exports.model_card: "run_id n default_rate roc_auc avg_precision brier n_roc_points n_calibration_bins",
    exports.portfolio_report: "n default_rate mean_pd",
    ingest.ingest_applications: None,
    ingest.upsert_application_book: None,
    feed.score_stream: "application_id version received_at pd_default decision",
    feed.stream_scored_book: "application_id version pd_default decision",
    feed.stream_upsert_applications: None,
    feed.stream_decision_counts: "day decision n",
}


@pytest.mark.parametrize("job", list(JOBS), ids=[j.__name__ for j in JOBS])
def test_job_runs_on_smallest_tables(spark, small, job):
    df = job(spark, small)
    assert df.count() >= 0
    if JOBS[job]:
        assert df.columns == JOBS[job].split()


def test_model_roundtrip_finds_no_difference(spark, small):
    rows = exports.model_roundtrip(spark, small).collect()
    assert rows and all(r["n_differ"] == 0 and r["n_scored"] > 0 for r in rows)


def test_stream_results_equal_batch(spark, small):
    stream = feed.stream_scored_book(spark, small).select("application_id", "version", "pd_default", "decision")
    batch = exports.score_book(spark, small)
    assert stream.count() == batch.count()
    joined = stream.join(batch, "application_id")
    assert joined.where((stream["pd_default"] != batch["pd_default"]) | (stream["decision"] != batch["decision"])).count() == 0


def test_scorecards_are_compared_on_scores_made_once(spark, small):
    read = reports.compare_scorecards(spark, small).inputFiles()
    assert read and not any("credit_applications" in path for path in read)
