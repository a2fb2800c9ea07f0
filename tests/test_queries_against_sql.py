"""Test each deterministic query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from paygauge.queries import (
    monitoring,
    monitoring_sql,
    postings,
    postings_sql,
    preparation,
    preparation_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    preparation.ingest_snapshot: preparation_sql.RAW_ROWS,
    preparation.preprocess_vacancies: preparation_sql.CLEAN_ROWS,
    preparation.validate_splits: preparation_sql.SPLIT_VALIDATION_RESULTS,
    preparation.validate_rows: preparation_sql.ROW_ERRORS,
    preparation.normalize_text: preparation_sql.NORMALIZED_TEXTS,
    preparation.parse_salary: preparation_sql.PARSED_SALARIES,
    preparation.encode_categories: preparation_sql.ENCODED_CATEGORIES,
    preparation.csv_round_trip: preparation_sql.POSTINGS_AFTER_CSV,
    preparation.advance_snapshot_cutoff: preparation_sql.INCREMENTAL_SNAPSHOT,
    preparation.refresh_clean_rows: preparation_sql.REFRESHED_CLEAN_ROWS,
    postings.vocabulary_coverage: postings_sql.VOCABULARY_COVERAGE,
    postings.stage_counts: postings_sql.STAGE_COUNTS,
    postings.rejected_vacancies: postings_sql.REJECTED_POSTINGS,
    postings.text_cleaning_effects: postings_sql.CLEANING_EFFECTS,
    postings.text_cleaning_trace: postings_sql.CLEANING_TRACE,
    postings.role_link_audit: postings_sql.ROLE_LINK_AUDIT,
    postings.salary_deciles: postings_sql.SALARY_DECILES,
    postings.salary_by_role_experience: postings_sql.SALARY_BY_ROLE_EXPERIENCE,
    postings.currency_profile: postings_sql.CURRENCY_PROFILE,
    postings.word_salary_signal: postings_sql.WORD_SALARY_SIGNAL,
    postings.cutoff_comparison: postings_sql.CUTOFF_COMPARISON,
    sampling.split_balance: sampling_sql.SPLIT_BALANCE,
    sampling.split_shared_vacancies: sampling_sql.SPLIT_LEAKAGE,
    sampling.validation_batches: sampling_sql.VALIDATION_BATCHES,
    scoring.tokenize_text: scoring_sql.TOKENS,
    scoring.build_examples: scoring_sql.EXAMPLES,
    scoring.token_length_profile: scoring_sql.TOKEN_LENGTH_PROFILE,
    scoring.embed_text: scoring_sql.EMBEDDINGS,
    scoring.score_examples: scoring_sql.SCORED_EXAMPLES,
    scoring.validation_curve: scoring_sql.VALIDATION_CURVE,
    scoring.estimate_missing_salaries: scoring_sql.MISSING_SALARY_ESTIMATES,
    scoring.offer_versus_estimate: scoring_sql.OFFERS_VERSUS_ESTIMATES,
    monitoring.evaluation_metrics: monitoring_sql.EVALUATION_METRICS,
    monitoring.error_by_category: monitoring_sql.ERROR_BY_CATEGORY,
    monitoring.error_by_salary_decile: monitoring_sql.ERROR_BY_SALARY_DECILE,
    monitoring.worst_predictions: monitoring_sql.WORST_PREDICTIONS,
    monitoring.compare_runs: monitoring_sql.RUN_COMPARISON,
    monitoring.best_epoch: monitoring_sql.BEST_EPOCHS,
    monitoring.learning_curves: monitoring_sql.LEARNING_CURVES,
    monitoring.run_leaderboard: monitoring_sql.RUN_LEADERBOARD,
    monitoring.parameter_effects: monitoring_sql.PARAMETER_EFFECTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


def test_checkpoint_evaluation_matches_sql(spark, data_dir):
    metrics_df = scoring.evaluate_checkpoint(spark, data_dir).drop("test_loss")
    assert_matches_sql(metrics_df, scoring_sql.TEST_METRICS, data_dir)
