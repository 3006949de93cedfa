"""Tests that every deterministic query matches an independent SQL reference implementation."""

import pytest

from starsift.queries import (
    bias,
    bias_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    similarity,
    similarity_sql,
    splits,
    splits_sql,
)
from tests.support import assert_same_rows, parametrize_data_dirs, run_sql

REFERENCE_SQL = {
    ingest.read_ratings: ingest_sql.READ_RATINGS,
    ingest.read_movies: ingest_sql.READ_MOVIES,
    ingest.ingest_archive: ingest_sql.INGEST_ARCHIVE,
    ingest.convert_rating_files: ingest_sql.CONVERT_RATING_FILES,
    ingest.audit_rating_files: ingest_sql.AUDIT_RATING_FILES,
    ingest.audit_ratings: ingest_sql.AUDIT_RATINGS,
    ingest.enrich_ratings: ingest_sql.ENRICH_RATINGS,
    ingest.preview_ratings: ingest_sql.PREVIEW_RATINGS,
    ingest.distinct_titles: ingest_sql.DISTINCT_TITLES,
    ingest.title_counts: ingest_sql.TITLE_COUNTS,
    splits.rating_strata: splits_sql.RATING_STRATA,
    splits.warm_rows: splits_sql.WARM_ROWS,
    splits.cold_rows: splits_sql.COLD_ROWS,
    splits.holdout_balance: splits_sql.HOLDOUT_BALANCE,
    profiles.explore_ratings: profiles_sql.HEADLINE_FIGURES,
    profiles.rating_profiles: profiles_sql.RATING_PROFILES,
    profiles.rating_spread: profiles_sql.RATING_SPREAD,
    profiles.rating_distribution: profiles_sql.RATING_DISTRIBUTION,
    profiles.most_active: profiles_sql.MOST_ACTIVE,
    profiles.activity_histogram: profiles_sql.ACTIVITY_HISTOGRAM,
    profiles.activity_concentration: profiles_sql.ACTIVITY_CONCENTRATION,
    profiles.spread_density: profiles_sql.SPREAD_DENSITY,
    profiles.binned_spread_density: profiles_sql.BINNED_SPREAD_DENSITY,
    profiles.genre_profiles: profiles_sql.GENRE_PROFILES,
    similarity.dense_core: similarity_sql.DENSE_CORE,
    similarity.rating_matrix: similarity_sql.RATING_MATRIX,
    similarity.user_distances: similarity_sql.USER_DISTANCES,
    similarity.distance_heatmap: similarity_sql.DISTANCE_HEATMAP,
    similarity.close_user_pairs: similarity_sql.CLOSE_USER_PAIRS,
    similarity.nearest_top_user: similarity_sql.NEAREST_TOP_USER,
    similarity.similar_movies: similarity_sql.SIMILAR_MOVIES,
    bias.raw_effects: bias_sql.RAW_EFFECTS,
    bias.bias_histogram: bias_sql.BIAS_HISTOGRAM,
    bias.regularized_effects: bias_sql.REGULARIZED_EFFECTS,
    bias.predict_raw_bias: bias_sql.PREDICT_RAW_BIAS,
    bias.predict_regularized: bias_sql.PREDICT_REGULARIZED,
    bias.predict_genre_taste: bias_sql.PREDICT_GENRE_TASTE,
    bias.prediction_rmse: bias_sql.PREDICTION_RMSE,
    bias.lambda_sweep: bias_sql.LAMBDA_SWEEP,
    bias.lambda_pair_sweep: bias_sql.LAMBDA_PAIR_SWEEP,
    bias.bias_scoreboard: bias_sql.BIAS_SCOREBOARD,
    bias.error_by_activity: bias_sql.ERROR_BY_ACTIVITY,
    bias.yearly_backtest: bias_sql.YEARLY_BACKTEST,
    bias.top_movies_raw: bias_sql.TOP_MOVIES_RAW,
    bias.top_movies_regularized: bias_sql.TOP_MOVIES_REGULARIZED,
    bias.top_movies_tuned: bias_sql.TOP_MOVIES_TUNED,
    bias.recommend_by_bias: bias_sql.RECOMMEND_BY_BIAS,
    bias.stored_user_scorecards: bias_sql.USER_SCORECARDS,
    bias.stored_feed_scorecards: bias_sql.FEED_SCORECARDS,
    bias.stored_lambda_sweep: bias_sql.LAMBDA_SWEEP,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_data_dirs("sample", "odd", "empty")
@parametrize_queries(*REFERENCE_SQL)
def test_query_matches_reference_sql(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_same_rows(result_df, run_sql(data_dir, REFERENCE_SQL[query]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in plan


@parametrize_queries(
    splits.rating_strata,
    profiles.rating_spread,
    profiles.activity_histogram,
    profiles.spread_density,
    profiles.binned_spread_density,
    similarity.rating_matrix,
    similarity.distance_heatmap,
    similarity.nearest_top_user,
    bias.bias_histogram,
    bias.lambda_sweep,
    bias.lambda_pair_sweep,
    bias.top_movies_regularized,
    bias.recommend_by_bias,
)
def test_query_handles_ties_and_zero_variance(spark, query, uniform_dir):
    assert_same_rows(
        query(spark, uniform_dir), run_sql(uniform_dir, REFERENCE_SQL[query])
    )
