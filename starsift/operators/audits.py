"""Data quality checks for a ratings table and its source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from starsift.functions.ratings import RATING_COLUMNS, STAR_VALUES, has_finite_rating
from starsift.operators.parsing import accepted_ratings, parse_rating_lines
from starsift.plans.joins import lookup_join


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per `defect` type, with the count (`n_rows`) and `share` of affected rows.

    A single scan is aggregated in stages, by distinct row, then user-movie pair, then movie, so
    that the catalogue is joined to only one row per movie.
    """

    def count_rows_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    is_finite = has_finite_rating()
    pair_metrics = {
        "null_time": count_rows_where(isnull("rated_at")),
        "missing_rating": count_rows_where(~is_finite),
        "off_scale": count_rows_where(is_finite & ~col("rating").isin(*STAR_VALUES)),
        "repeated_row": F.expr("sum(count - 1)"),
        "n_all": F.sum("count"),
    }
    movie_metrics = {
        "null_user": "if(user_id IS NULL, n_all, 0)",
        "null_movie": "if(movie_id IS NULL, n_all, 0)",
        "repeated_pair": "if(user_id IS NULL OR movie_id IS NULL, 0, n_all - 1)",
        **{name: name for name in pair_metrics},
    }
    table_metrics = {
        "unknown_movie": "if(movie_id IS NULL OR listed, 0, n_all)",
        **{name: name for name in movie_metrics},
    }
    counts_by_movie = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy("user_id", "movie_id")
        .agg(*(expr.alias(name) for name, expr in pair_metrics.items()))
        .groupBy("movie_id")
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in movie_metrics.items())
        )
    )
    return (
        lookup_join(
            counts_by_movie, movies.selectExpr("movie_id", "true AS listed"), "movie_id"
        )
        .selectExpr(
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in table_metrics.items()
            )
        )
        .unpivot("n_all", None, "defect", "n_rows")
        .selectExpr("defect", "n_rows", "try_divide(n_rows, n_all) AS share")
    )


def audit_rating_files(lines: DataFrame) -> DataFrame:
    """Reconcile total, accepted, rejected and duplicate line counts for each `file_name`.

    A duplicate has the same values as an accepted line with a smaller `line_id`. The duplicate
    count is derived from each file's count of first occurrences, a plain aggregation that a heavily
    duplicated line cannot skew.
    """
    totals = (
        parse_rating_lines(lines)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(rated_at) AS n_accepted"),
            F.expr("min(rated_at) AS first_rated_at"),
            F.expr("max(rated_at) AS last_rated_at"),
        )
    )
    first_occurrences = (
        accepted_ratings(lines)
        .groupBy(*RATING_COLUMNS)
        .agg(F.expr("min_by(file_name, line_id) AS file_name"))
        .groupBy("file_name")
        .agg(F.expr("count(*) AS n_first"))
    )
    return totals.join(first_occurrences, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        "n_accepted",
        "n_lines - n_accepted AS n_rejected",
        "n_accepted - coalesce(n_first, 0) AS n_repeats",
        "first_rated_at",
        "last_rated_at",
    )
