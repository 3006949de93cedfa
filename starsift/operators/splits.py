"""Holdout splits and cross-validation folds that account for cold-start users and movies.

A held-out rating is *warm* if its user and its movie both occur in training, and otherwise *cold*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starsift.functions.ratings import RATING_COLUMNS
from starsift.operators.entities import aggregate_by_entity, split_entities
from starsift.operators.sampling import (
    is_sampled,
    with_copy_number,
    plan_strata,
    prepare_stratified_sample,
    ticket,
)
from starsift.plans.joins import lookup_users_and_movies
from starsift.plans.scratch import materialize
from starsift.plans.sizing import is_small

# Defaults for the holdout fraction, the three sampling seeds and the number of folds.
HOLDOUT_FRACTION = 0.1
VALIDATION_SEED = 1
TEST_SEED = 5
FOLD_SEED = 1987
N_FOLDS = 5


def split_warm_holdout(
    ratings: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = VALIDATION_SEED,
    split_names: tuple[str, str] = ("dev", "validation"),
) -> DataFrame:
    """Return every rating with a `drawn` flag and a `split` label from `split_names`.

    A stratified sample of `fraction` is marked as `drawn`. Warm sampled rows form the second split
    (the holdout); cold sampled rows stay in the first.
    """
    train_name, holdout_name = split_names
    population_df, strata = prepare_stratified_sample(ratings, fraction)
    df = population_df.withColumn("drawn", is_sampled(population_df, strata, seed))
    df = _mark_warm(df, *_find_cold_ids(df, "bool_and(drawn)"))
    split = when(expr("drawn AND warm"), holdout_name).otherwise(train_name)
    return df.select(*RATING_COLUMNS, "drawn", split.alias("split"))


def nested_split(
    ratings: DataFrame,
    validation_fraction: float = HOLDOUT_FRACTION,
    test_fraction: float = HOLDOUT_FRACTION,
    seeds: tuple[int, int] = (VALIDATION_SEED, TEST_SEED),
) -> DataFrame:
    """Hold out `validation`, then split the remaining ratings into `test` and `train`.

    Models are tuned on `test`, so that `validation` stays unseen until the final evaluation.
    `drawn_first` and `drawn_second` flag the two independent samples.
    """
    population_df, strata = prepare_stratified_sample(ratings, validation_fraction)
    df = population_df.withColumn(
        "drawn_first", is_sampled(population_df, strata, seeds[0])
    )
    cold_id_dfs = _find_cold_ids(df, "bool_and(drawn_first)")
    df = _mark_warm(df, *cold_id_dfs).selectExpr(
        *df.columns, "drawn_first AND warm AS validation"
    )
    if not all(map(is_small, cold_id_dfs)):
        # Materialize to avoid repeating the shuffle join in each of the next four passes.
        df = materialize(df)

    dev_df = df.filter("NOT validation")
    in_test_sample = is_sampled(
        dev_df, plan_strata(dev_df, test_fraction), seeds[1], "inner sample"
    )
    df = df.withColumn("drawn_second", ~col("validation") & in_test_sample)
    df = _mark_warm(df, *_find_cold_ids(df, "bool_and(validation OR drawn_second)"))
    split_sql = (
        "if(validation, 'validation', if(drawn_second AND warm, 'test', 'train'))"
    )
    return df.selectExpr(
        *RATING_COLUMNS, "drawn_first", "drawn_second", f"{split_sql} AS split"
    )


def assign_folds(
    ratings: DataFrame, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Return every rating with a random `fold` from 0 to `n_folds` - 1."""
    fold_sql = f"int(pmod({ticket(seed, 'fold')}, {n_folds})) AS fold"
    return with_copy_number(ratings).selectExpr(*RATING_COLUMNS, fold_sql)


def mark_warm_in_folds(folds_df: DataFrame) -> DataFrame:
    """Add a `warm` flag that is true if the row's user and movie both occur outside its fold."""
    return _mark_warm(folds_df, *_find_cold_ids(folds_df, "min(fold) = max(fold)"))


def mark_unseen(holdout_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `new_user` and `new_movie` flags for users and movies missing from `train_df`."""
    users, movies = split_entities(
        aggregate_by_entity(train_df, expr("false AS is_new"))
    )
    users = users.withColumnRenamed("is_new", "new_user")
    joined_df = lookup_users_and_movies(
        holdout_df, users, movies.withColumnRenamed("is_new", "new_movie")
    )
    return joined_df.fillna(True, ["new_user", "new_movie"])


def filter_warm_rows(holdout_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the holdout rows whose user and movie both occur in `train_df`."""
    flagged_df = mark_unseen(holdout_df, train_df)
    return flagged_df.filter("NOT (new_user OR new_movie)").drop(
        "new_user", "new_movie"
    )


def filter_cold_rows(holdout_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the rows that `filter_warm_rows` drops, with `new_user` and `new_movie` flags."""
    return mark_unseen(holdout_df, train_df).filter("new_user OR new_movie")


def holdout_balance(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Compare the rating distribution of `train_df` with that of the warm holdout rows."""
    combined_df = train_df.selectExpr("rating", "true AS in_train").unionByName(
        filter_warm_rows(holdout_df, train_df).selectExpr("rating", "false AS in_train")
    )
    counts = materialize(
        combined_df.groupBy("rating").agg(
            expr("count_if(in_train) AS n_train"),
            expr("count_if(NOT in_train) AS n_holdout"),
        )
    )
    n_train, n_holdout = counts.selectExpr("sum(n_train)", "sum(n_holdout)").first()
    return counts.selectExpr(
        "*",
        f"try_divide(n_train, {n_train or 0}) AS train_share",
        f"try_divide(n_holdout, {n_holdout or 0}) AS holdout_share",
    )


def _find_cold_ids(df: DataFrame, cold_condition: str) -> tuple[DataFrame, DataFrame]:
    """Materialize the users and the movies for which the SQL aggregate `cold_condition` is true.

    There are far fewer cold ids than warm ones, so they can usually be broadcast.
    """
    return split_entities(
        aggregate_by_entity(df, expr(f"{cold_condition} AS cold")).filter("cold")
    )


def _mark_warm(
    df: DataFrame, cold_users: DataFrame, cold_movies: DataFrame
) -> DataFrame:
    cold_users = cold_users.withColumnRenamed("cold", "cold_user")
    joined_df = lookup_users_and_movies(
        df, cold_users, cold_movies.withColumnRenamed("cold", "cold_movie")
    )
    return joined_df.selectExpr(
        *df.columns, "cold_user IS NULL AND cold_movie IS NULL AS warm"
    )
