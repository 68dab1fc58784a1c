"""Every job with an exact result equals its SQL, on the sample tables and on awkward ones."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casewright.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    inspection,
    inspection_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
    views,
    views_sql,
    workflow,
    workflow_sql,
)
from casewright.streaming import jobs as streaming
from casewright.streaming import jobs_sql as streaming_sql
from tests.helpers import assert_matches_sql

EXPECTED_SQL = {
    workflow.rerun_after_stop: workflow_sql.REPORT_TABLE_SIZES,
    loading.load_labelled_files: loading_sql.LOADED_LABELLED,
    loading.load_unlabelled_files: loading_sql.LOADED_UNLABELLED,
    loading.load_and_profile_unlabelled: loading_sql.UNLABELLED_PROFILE,
    loading.csv_rejected_records: loading_sql.REJECTED_RECORDS,
    loading.csv_load_report: loading_sql.LOAD_REPORT,
    loading.append_delivery_refresh_stats: loading_sql.TABLE_STATISTICS_AFTER_APPEND,
    loading.csv_export_round_trip: loading_sql.ALL_PASSENGERS,
    loading.describe_table_columns: loading_sql.COLUMN_DESCRIPTIONS,
    loading.preview_rows: loading_sql.FIRST_FIVE_PASSENGERS,
    loading.sort_cases_to_table: loading_sql.SORTED_CASES,
    profiling.profile_labelled_table: profiling_sql.LABELLED_PROFILE,
    profiling.null_report_labelled: profiling_sql.LABELLED_NULLS,
    profiling.reprofile_prepared_view: profiling_sql.PREPARED_VIEW_PROFILE,
    profiling.profile_numeric_any_table: profiling_sql.LINEITEM_NUMERIC_PROFILE,
    profiling.profile_text_any_table: profiling_sql.DOCUMENTS_TEXT_PROFILE,
    profiling.null_report_many_tables: profiling_sql.MONITORED_TABLE_NULLS,
    profiling.compare_labelled_and_new_profiles: profiling_sql.PROFILE_COMPARISON,
    profiling.fill_effect_on_profile: profiling_sql.PROFILES_BEFORE_AND_AFTER_IMPUTATION,
    profiling.case_id_check: profiling_sql.DUPLICATE_IDS,
    profiling.unseen_categories: profiling_sql.UNSEEN_CATEGORIES,
    exploration.impute_age_and_port: exploration_sql.IMPUTED_PASSENGERS,
    exploration.impute_audit: exploration_sql.OLD_AND_NEW_VALUES,
    exploration.list_filled_values: exploration_sql.IMPUTED_VALUES,
    exploration.prepare_exploration_view: exploration_sql.EXPLORATION_VIEW,
    exploration.outcome_by_age_band: exploration_sql.OUTCOMES_BY_AGE_BAND,
    exploration.explore_outcome_crosstabs: exploration_sql.OUTCOMES_BY_FEATURE,
    exploration.outcome_by_fare_quartile: exploration_sql.OUTCOMES_BY_FARE_QUARTILE,
    exploration.outcome_by_missing_value: exploration_sql.OUTCOMES_BY_MISSING_VALUE,
    exploration.outcome_by_ticket: exploration_sql.OUTCOMES_BY_TICKET,
    exploration.outcome_rates_with_subtotals: exploration_sql.OUTCOME_RATES,
    preparation.split_build_holdout: preparation_sql.SPLIT_CASES,
    preparation.split_balance_report: preparation_sql.SPLIT_BALANCE,
    preparation.fit_numeric_fills: preparation_sql.NUMERIC_FILL_VALUES,
    preparation.fit_categorical_fills: preparation_sql.TEXT_FILL_VALUES,
    preparation.apply_stored_fills: preparation_sql.IMPUTED_NEW_CASES,
    preparation.auto_prepare_for_trees: preparation_sql.INDEXED_NEW_CASES,
    preparation.auto_prepare_for_linear: preparation_sql.SCALED_NEW_CASES,
    preparation.auto_prepare_for_bayes: preparation_sql.BINNED_NEW_CASES,
    training.validate_model_settings: training_sql.SETTINGS_VALIDATION_RESULTS,
    training.model_catalog_replace_and_drop: training_sql.MAINTAINED_CATALOG,
    inspection.naive_bayes_likelihoods: inspection_sql.BAYES_LIKELIHOODS,
    scoring.naive_bayes_class_probabilities: scoring_sql.BAYES_PROBABILITIES,
    scoring.most_likely_class: scoring_sql.TOP_PREDICTIONS,
    scoring.threshold_and_export_scores: scoring_sql.PREDICTIONS_ABOVE_THRESHOLD,
    scoring.unscored_cases: scoring_sql.UNSCORED_CASES,
    scoring.apply_result_check: scoring_sql.INVALID_SCORES,
    evaluation.evaluate_models_to_ledger: evaluation_sql.LEDGER_ENTRIES,
    evaluation.confusion_matrix_per_model: evaluation_sql.CONFUSION_MATRICES,
    evaluation.confusion_report_with_totals: evaluation_sql.CONFUSION_REPORTS,
    evaluation.accuracy_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.accuracy_by_segment: evaluation_sql.SEGMENT_ACCURACY,
    evaluation.class_precision_recall: evaluation_sql.PRECISION_AND_RECALL,
    evaluation.model_agreement_pairs: evaluation_sql.MODEL_AGREEMENT,
    evaluation.threshold_coverage_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.probability_calibration: evaluation_sql.CALIBRATION,
    evaluation.roc_curve_per_model: evaluation_sql.ROC_CURVES,
    profiling.profile_tables_by_name: profiling_sql.NAMED_TABLE_PROFILES,
    views.query_views_in_new_session: views_sql.VIEW_COUNTS_AFTER_APPEND,
    streaming.stream_load_labelled: streaming_sql.LOADED_LABELLED,
    streaming.stream_daily_load_report: streaming_sql.DAILY_LOAD_LOG,
    streaming.stream_numeric_profile: streaming_sql.NEW_CASE_PROFILE,
    streaming.stream_outcome_crosstab: streaming_sql.OUTCOMES_BY_CLASS_AND_SEX,
    streaming.stream_confusion_matrix: streaming_sql.CONFUSION_MATRICES,
}
# A tree cannot be grown from no rows.
JOBS_REQUIRING_ROWS = {training.model_catalog_replace_and_drop}


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, odd_dir, hollow_dir, empty_dir):
    """A session per set of tables, so that a job can run on all at once without sharing views."""
    return {
        folder: spark.newSession()
        for folder in (sample_dir, odd_dir, hollow_dir, empty_dir)
    }


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_its_sql(sessions, empty_dir, job):
    def check(data_dir):
        if data_dir == empty_dir and job in JOBS_REQUIRING_ROWS:
            with pytest.raises(ValueError, match="no row has survived"):
                job(sessions[data_dir], data_dir)
        else:
            assert_matches_sql(
                job(sessions[data_dir], data_dir), EXPECTED_SQL[job], data_dir
            )

    with ThreadPoolExecutor(len(sessions)) as pool:
        runs = {data_dir: pool.submit(check, data_dir) for data_dir in sessions}
    for data_dir, run in runs.items():
        if error := run.exception():
            error.add_note(f"on the tables in {data_dir}")
            raise error
