"""Rating distances to and among a small set of users or movies.

A cell is a user's mean rating of a movie. The distance between two vectors of cells is
`sqrt(S * M / C)`, where S is the sum of squared differences over the C cells present in both, out
of M possible cells.

The selected ids are pivoted into one array per matrix row, so a distance is an ordinary aggregation
regardless of the number of rows. This avoids a self-join of the ratings.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from starsift.functions.literals import format_in_list
from starsift.functions.metrics import TIE_DECIMALS
from starsift.operators.entities import aggregate_rating_cells
from starsift.operators.profiles import TOP_SIZE, entity_stats, most_active
from starsift.plans.concurrency import run_concurrently
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.skew import repartition_with_hot_key_salting
from starsift.sources.tables import create_small_dataframe

# Capped because each id adds a few aggregate columns and the list is collected to the driver.
MAX_LIST_SIZE = 500
MAX_NAME_LENGTH = 60


class TopIds(NamedTuple):
    """The most active users and the most rated movies, each in descending order of rating count."""

    users: list[int]
    movies: list[int]


def check_list_size(size: int) -> int:
    if not 1 <= size <= MAX_LIST_SIZE:
        raise ValueError(f"a top list holds 1 to {MAX_LIST_SIZE} ids, not {size}")
    return size


def top_ids(
    ratings: DataFrame,
    n_users: int = TOP_SIZE,
    n_movies: int = TOP_SIZE,
    stats: DataFrame | None = None,
) -> TopIds:
    """Return the ids of the most active users and the most rated movies.

    Pass precomputed `entity_stats` as `stats` to avoid a scan of `ratings`.
    """
    max_size = max(check_list_size(n_users), check_list_size(n_movies))
    top_rows = sorted(
        most_active(
            entity_stats(ratings) if stats is None else stats, max_size
        ).collect()
    )
    return TopIds(
        [row.entity_id for row in top_rows if row.entity == "user"][:n_users],
        [row.entity_id for row in top_rows if row.entity == "movie"][:n_movies],
    )


def top_ratings_subset(ratings: DataFrame, movies: DataFrame, top: TopIds) -> DataFrame:
    """Return the top users' ratings of the top movies, with titles.

    A top user with no such ratings gets one row with nulls in the other columns.
    """
    top_ratings = _filter_to_top_ids(ratings, top)
    users = create_small_dataframe(
        ratings.sparkSession, zip(top.users), "user_id bigint"
    )
    unmatched_users = users.join(
        broadcast(top_ratings.select("user_id").distinct()), "user_id", "left_anti"
    )
    top_titles = movies.filter(f"movie_id IN ({format_in_list(top.movies)})").select(
        "movie_id", "title"
    )
    return (
        top_ratings.join(broadcast(top_titles), "movie_id", "left")
        .select("user_id", "movie_id", "title", "rating")
        .unionByName(unmatched_users, allowMissingColumns=True)
    )


def rating_matrix(
    ratings: DataFrame, top: TopIds, n_columns: int = TOP_SIZE
) -> DataFrame:
    """Pivot ratings to one row per top user, with the top movies in columns `m01`, `m02`, etc."""
    users = create_small_dataframe(
        ratings.sparkSession, zip(top.users), "user_id bigint"
    )
    padded = _filter_to_top_ids(ratings, top).unionByName(
        users, allowMissingColumns=True
    )
    columns = (f"double(get(cells, {i})) AS m{i + 1:02d}" for i in range(n_columns))
    matrix = padded.groupBy("user_id").agg(_pivot_cells("movie_id", top.movies))
    return matrix.selectExpr("user_id", *columns)


def titled_matrix(ratings: DataFrame, movies: DataFrame, top: TopIds) -> DataFrame:
    """Return `rating_matrix` with one column per top movie, uniquely named after its title.

    Titles are NFC-normalized, trimmed and truncated. Whitespace, control characters, and the dots
    and backticks that would need quoting become single spaces. A missing title becomes 'Untitled'.
    On a case-insensitive name collision, the movie with fewer ratings gets its id appended in
    brackets.
    """
    top_movies = movies.filter(f"movie_id IN ({format_in_list(top.movies)})")
    titles = dict(top_movies.groupBy("movie_id").agg(F.min("title")).collect())
    column_names = {"user_id": "user_id"}
    for movie_id in top.movies:
        title = unicodedata.normalize("NFC", titles.get(movie_id) or "")
        name = (
            re.sub(r"[\s.`\x00-\x1f\x7f]+", " ", title)
            .strip()[:MAX_NAME_LENGTH]
            .strip()
        )
        name = name or "Untitled"
        while name.upper().casefold() in column_names:
            name += f" [{movie_id}]"
        column_names[name.upper().casefold()] = name
    return rating_matrix(ratings, top, len(top.movies)).toDF(*column_names.values())


def cell_arrays(
    ratings: DataFrame, key: str, id_col: str, ids: Sequence[int]
) -> DataFrame:
    """Filter `id_col` to `ids` and pivot to one `cells` array per `key`, in the order of `ids`."""
    return (
        ratings.filter(f"{id_col} IN ({format_in_list(ids)})")
        .groupBy(key)
        .agg(_pivot_cells(id_col, ids))
    )


def distance_table(
    ratings: DataFrame,
    id_col: str,
    ids: Sequence[int],
    feature_col: str,
    n_features: int,
) -> DataFrame:
    """Return `n_shared` and `distance` for each ordered pair `a`, `b` of `ids`.

    Ratings are compared along `feature_col`, which has `n_features` possible values. The distance
    is 0 from an id to itself, and otherwise null if the pair shares no cells.
    """
    spark = ratings.sparkSession
    if not ids:
        return create_small_dataframe(
            spark, [], "a bigint, b bigint, n_shared bigint, distance double"
        )
    non_null_cells = (
        cell_arrays(ratings, feature_col, id_col, ids)
        .selectExpr("cells", "posexplode(cells) AS (place, rating)")
        .filter("rating IS NOT NULL")
    )
    all_positions = create_small_dataframe(spark, zip(range(len(ids))), "place int")
    return (
        non_null_cells.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("place")
        .agg(_distances_to(ids, n_features))
        .selectExpr(f"array({format_in_list(ids)})[place] AS a", "inline(distances)")
        .selectExpr("a", "id AS b", "n_shared", "if(a = id, 0D, distance) AS distance")
    )


def top_user_table(
    ratings: DataFrame, top: TopIds, include_id: bool = False
) -> DataFrame:
    """Return the `distance_table` of the top users over the top movies.

    With `include_id`, the user id is treated as an extra feature. It then dominates the distance,
    so use this only to reproduce analyses that left the id column in their matrix.
    """
    top_ratings = _filter_to_top_ids(ratings, top)
    if include_id:
        id_cells = [(user_id, None, float(user_id)) for user_id in top.users]
        schema = "user_id bigint, movie_id bigint, rating double"
        top_ratings = top_ratings.unionByName(
            create_small_dataframe(ratings.sparkSession, id_cells, schema)
        )
    return distance_table(
        top_ratings, "user_id", top.users, "movie_id", len(top.movies) + include_id
    )


def top_movie_table(ratings: DataFrame, k: int = TOP_SIZE) -> DataFrame:
    """Return the `distance_table` of the `k` most rated movies over all users."""
    movie_ids, n_users = _top_ids_and_distinct_count(ratings, "movie_id", k, "user_id")
    return distance_table(ratings, "movie_id", movie_ids, "user_id", n_users)


def user_distances(distances: DataFrame) -> DataFrame:
    """Return one row per unordered pair of distinct users in a `top_user_table`."""
    return distances.filter("a < b").selectExpr(
        "a AS user_a", "b AS user_b", "int(n_shared) AS n_shared", "distance"
    )


def distance_heatmap(distances: DataFrame) -> DataFrame:
    """Return the distances of a `top_user_table` with their `z_score` within each `user_a`."""
    window = "OVER (PARTITION BY a)"
    z_score = (
        f"try_divide(distance - avg(distance) {window}, stddev_samp(distance) {window})"
    )
    return distances.selectExpr(
        "a AS user_a", "b AS user_b", "distance", f"{z_score} AS z_score"
    )


def nearest_top_user(ratings: DataFrame, k: int = TOP_SIZE) -> DataFrame:
    """Match every user to the nearest of the `k` most active users, compared over all movies.

    Ties are broken by most shared movies, then by smallest id. Users who share no movies with any
    other top user get a null match.
    """
    user_ids, n_movies = _top_ids_and_distinct_count(ratings, "user_id", k, "movie_id")
    if not user_ids:
        schema = "user_id bigint, nearest_user_id bigint, n_shared int, distance double"
        return create_small_dataframe(ratings.sparkSession, [], schema)
    top_cells = materialize(cell_arrays(ratings, "movie_id", "user_id", user_ids))
    candidates = "filter(distances, c -> c.n_shared > 0 AND c.id != user_id)"
    sort_key = f"struct(round(c.distance, {TIE_DECIMALS}), -c.n_shared, c AS match)"
    return (
        lookup_join(
            repartition_with_hot_key_salting(
                aggregate_rating_cells(ratings), "user_id", source=ratings
            ),
            top_cells,
            "movie_id",
        )
        .groupBy("user_id")
        .agg(_distances_to(user_ids, n_movies))
        .withColumn(
            "best", expr(f"array_min(transform({candidates}, c -> {sort_key})).match")
        )
        .selectExpr(
            "user_id",
            "best.id AS nearest_user_id",
            "int(coalesce(best.n_shared, 0)) AS n_shared",
            "best.distance AS distance",
        )
    )


def _filter_to_top_ids(ratings: DataFrame, top: TopIds) -> DataFrame:
    predicate = f"user_id IN ({format_in_list(top.users)}) AND movie_id IN ({format_in_list(top.movies)})"
    return ratings.filter(predicate).select("user_id", "movie_id", "rating")


def _top_ids_and_distinct_count(
    ratings: DataFrame, key: str, k: int, count_col: str
) -> tuple[list[int], int]:
    """Return the `k` most frequent values of `key` and the distinct count of `count_col`."""
    ranked = (
        ratings.groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(check_list_size(k))
    )
    top_rows, n_distinct = run_concurrently(
        ratings.sparkSession, ranked.collect, ratings.select(count_col).distinct().count
    )
    return [row[key] for row in top_rows], n_distinct


def _pivot_cells(id_col: str, ids: Sequence[int]) -> Column:
    mean_exprs = ", ".join(
        f"avg(if({id_col} = {entity_id}L, rating, NULL))" for entity_id in ids
    )
    return expr(f"array({mean_exprs}) AS cells")


def _distances_to(ids: Sequence[int], n_features: int) -> Column:
    """Build an aggregate that compares `rating` with `cells`, giving one distance struct per id."""
    structs = []
    for i, entity_id in enumerate(ids):
        squared_diff = f"(rating - cells[{i}]) * (rating - cells[{i}])"
        n_shared = f"count(cells[{i}])"
        distance = f"sqrt(try_divide(sum({squared_diff}) * {n_features}, {n_shared}))"
        structs.append(
            f"struct({entity_id}L AS id, {n_shared} AS n_shared, {distance} AS distance)"
        )
    return expr(f"array({', '.join(structs)}) AS distances")
