"""Evaluate the bias and factor models' top-k recommendations against a popularity baseline."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.models.als import fit_factors
from starsift.models.bias import fit_regularized
from starsift.models.factors import FactorModel
from starsift.models.list_metrics import select_relevant_pairs, compute_ranking_metrics
from starsift.models.rankings import recommend_by_bias, recommend_by_popularity
from starsift.models.retrieval import recommend_by_factors
from starsift.plans.concurrency import run_concurrently
from starsift.sources.output import OutputFolder


def evaluate_top_k_recommendations(
    ratings: DataFrame, holdout_df: DataFrame, output: OutputFolder, k: int = 10
) -> DataFrame:
    """Write the factor `model` and top-k `lists`; return holdout ranking metrics per `method`."""
    output.claim("top-lists", ratings=ratings, k=k)
    load_or_fit_model = partial(
        output.model, "model", FactorModel, lambda: fit_factors(ratings)
    )
    recommenders = {
        "popular": lambda: recommend_by_popularity(ratings, k),
        "bias": lambda: recommend_by_bias(fit_regularized(ratings), ratings, k),
        "factors": lambda: recommend_by_factors(load_or_fit_model(), ratings, k),
    }
    top_k_dfs, relevant_df = run_concurrently(
        output.spark,
        lambda: (output / "lists").tables(**recommenders),
        lambda: select_relevant_pairs(ratings, holdout_df),
    )
    n_movies = load_or_fit_model().movies.count()
    metrics_dfs = (
        compute_ranking_metrics(top_k_df, relevant_df, n_movies, k).select(
            lit(method).alias("method"), "*"
        )
        for method, top_k_df in zip(recommenders, top_k_dfs, strict=True)
    )
    return reduce(DataFrame.union, metrics_dfs)
