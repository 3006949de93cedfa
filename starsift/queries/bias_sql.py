"""DuckDB reference SQL for the deterministic queries in `starsift.queries.bias`."""

from starsift.queries.profiles_sql import MOVIE_GENRES_CTE
from starsift.queries.shared_sql import (
    ENTITY_STATS_CTE,
    EVENTS_CTE,
    PROBES_CTE,
    USABLE_RATINGS_CTE,
    build_bias_fit_ctes,
    build_histogram_sql,
    build_prediction_subquery,
)

_RMSE = "sqrt(avg(pow(rating - prediction, 2)))"

RAW_EFFECTS = f"""
WITH {ENTITY_STATS_CTE}
SELECT entity, entity_id, n_ratings, mu, mean_rating - mu AS effect
FROM stats, (SELECT avg(rating) AS mu FROM used)
"""

BIAS_HISTOGRAM = "WITH " + build_histogram_sql(
    f"SELECT entity, effect AS x, 30 AS bins FROM ({RAW_EFFECTS})"
)

REGULARIZED_EFFECTS = (
    f"WITH {USABLE_RATINGS_CTE}, {build_bias_fit_ctes()} SELECT * FROM fit_effects"
)

PREDICT_RAW_BIAS = f"""
WITH {USABLE_RATINGS_CTE},
by_movie AS (SELECT movie_id, avg(rating) AS movie_mean FROM used GROUP BY movie_id),
by_user AS (SELECT user_id, avg(rating) AS user_mean FROM used GROUP BY user_id)
SELECT probe_id, user_id, movie_id, mu AS pred_mean, movie_mean AS pred_movie,
       movie_mean + user_mean - mu AS pred_movie_user
FROM probe_ratings LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id),
     (SELECT avg(rating) AS mu FROM used)
"""

PREDICT_REGULARIZED = f"""
WITH {USABLE_RATINGS_CTE}, {build_bias_fit_ctes()}
SELECT probe_id, user_id, movie_id, movie_effect, user_effect,
       fit_movies.mu + movie_effect + user_effect AS prediction,
       if(isfinite(rating), rating - prediction, NULL) AS residual,
       residual * residual AS squared_error
FROM probe_ratings LEFT JOIN fit_movies USING (movie_id) LEFT JOIN fit_users USING (user_id)
"""

PREDICT_GENRE_TASTE = f"""
WITH {USABLE_RATINGS_CTE}, {build_bias_fit_ctes()}, {MOVIE_GENRES_CTE},
likings AS (
    SELECT user_id, genre, sum(rating - prediction) / (count(*) + 5) AS liking
    FROM {build_prediction_subquery("used")} JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
),
predicted AS (
    SELECT probe_id, prediction AS base_prediction, avg(coalesce(liking, 0)) AS liking
    FROM {build_prediction_subquery("probe_ratings")} JOIN movie_genres USING (movie_id)
    LEFT JOIN likings USING (user_id, genre) GROUP BY probe_id, prediction
)
SELECT probe_id, base_prediction, base_prediction + liking AS prediction
FROM probe_ratings LEFT JOIN predicted USING (probe_id)
"""

PREDICTION_RMSE = f"""
WITH {USABLE_RATINGS_CTE}, {PROBES_CTE}, {build_bias_fit_ctes()},
warm AS (SELECT count(*) AS n, {_RMSE} AS error FROM {build_prediction_subquery("probes")})
SELECT 'train' AS scope, count(*) AS n_rows, 0::BIGINT AS n_missing, {_RMSE} AS rmse
FROM {build_prediction_subquery("used")}
UNION ALL SELECT 'warm_probes', n, 0, error FROM warm
UNION ALL SELECT 'all_probes', total, total - n, if(total = n, error, NULL)
FROM warm, (SELECT count(*) AS total FROM probes)
"""


def _build_penalty_sweep_sql(penalties: str) -> str:
    return f"""
WITH {USABLE_RATINGS_CTE}, {PROBES_CTE}, {build_bias_fit_ctes(penalties=penalties)},
errors AS (
    SELECT movie_penalty, user_penalty, count(prediction) AS n_scored, {_RMSE} AS rmse
    FROM fit_grid LEFT JOIN {build_prediction_subquery("probes")} USING (movie_penalty, user_penalty) GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 12), movie_penalty, user_penalty) = 1 AS is_best
FROM errors"""


LAMBDA_SWEEP = f"""
SELECT movie_penalty AS penalty, n_scored, rmse, is_best
FROM ({_build_penalty_sweep_sql("SELECT range / 4, range / 4 FROM range(41)")})
"""

LAMBDA_PAIR_SWEEP = f"""
SELECT * EXCLUDE (n_scored)
FROM ({_build_penalty_sweep_sql("SELECT a.range::DOUBLE, b.range::DOUBLE FROM range(11) a, range(11) b")})
"""

BIAS_SCOREBOARD = f"""
WITH {PROBES_CTE},
warm AS (
    SELECT * FROM ({PREDICT_RAW_BIAS}) JOIN probes USING (probe_id)
    WHERE pred_movie_user IS NOT NULL
)
SELECT 'Regularization + Movie + User bias' AS method, penalty, n_scored, rmse
FROM ({LAMBDA_SWEEP}) WHERE is_best
UNION ALL SELECT 'Project Goal', NULL, count(*), 0.8649 FROM warm
UNION ALL SELECT 'Baseline', NULL, count(*), sqrt(avg(pow(rating - pred_mean, 2))) FROM warm
UNION ALL SELECT 'With Movie Bias', NULL, count(*), sqrt(avg(pow(rating - pred_movie, 2))) FROM warm
UNION ALL SELECT 'With Movie and User bias', NULL, count(*),
                 sqrt(avg(pow(rating - pred_movie_user, 2))) FROM warm
"""

ERROR_BY_ACTIVITY = f"""
WITH {USABLE_RATINGS_CTE}, {PROBES_CTE}, {build_bias_fit_ctes(penalties="VALUES (0, 0), (5, 5)")}
SELECT pow(10, length(n_user::VARCHAR) - 1)::BIGINT AS user_band,
       pow(10, length(n_movie::VARCHAR) - 1)::BIGINT AS movie_band,
       count(*) // 2 AS n_scored,
       sqrt(avg(pow(rating - prediction, 2)) FILTER (user_penalty = 0)) AS rmse_unshrunk,
       sqrt(avg(pow(rating - prediction, 2)) FILTER (user_penalty = 5)) AS rmse_shrunk
FROM {build_prediction_subquery("probes")} GROUP BY ALL
"""

YEARLY_BACKTEST = f"""
WITH {USABLE_RATINGS_CTE},
dated AS (SELECT *, year(rated_at)::INTEGER AS rating_year FROM used WHERE rated_at IS NOT NULL),
earlier AS (
    SELECT years.rating_year, user_id, movie_id, rating
    FROM (SELECT DISTINCT rating_year FROM dated) years
    JOIN dated ON dated.rating_year < years.rating_year
),
means AS (SELECT rating_year, count(*) AS n, avg(rating) AS mu FROM earlier GROUP BY ALL),
by_movie AS (
    SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 5) AS movie_effect
    FROM earlier JOIN means USING (rating_year) GROUP BY ALL
),
by_user AS (
    SELECT rating_year, user_id, sum(rating - mu - movie_effect) / (count(*) + 5) AS user_effect
    FROM earlier JOIN means USING (rating_year) JOIN by_movie USING (rating_year, movie_id)
    GROUP BY ALL
),
predicted AS (
    SELECT rating_year, n, rating, mu, mu + movie_effect + user_effect AS prediction
    FROM dated LEFT JOIN means USING (rating_year)
    LEFT JOIN by_movie USING (rating_year, movie_id) LEFT JOIN by_user USING (rating_year, user_id)
)
SELECT rating_year, coalesce(n, 0) AS n_fit, count(*) AS n_ratings, count(prediction) AS n_scored,
       {_RMSE} AS rmse,
       sqrt(avg(pow(rating - mu, 2)) FILTER (prediction IS NOT NULL)) AS baseline_rmse
FROM predicted GROUP BY ALL
"""

TOP_MOVIES_RAW = f"""
WITH {USABLE_RATINGS_CTE}, {build_bias_fit_ctes(penalties="SELECT 0, 0")}
SELECT (row_number() OVER (ORDER BY round(movie_effect, 9) DESC, movie_id))::INTEGER AS rank_no,
       movie_id, title, n_movie AS n_ratings, movie_effect AS effect
FROM fit_movies LEFT JOIN movies USING (movie_id) QUALIFY rank_no <= 10
"""

TOP_MOVIES_REGULARIZED = f"""
WITH {USABLE_RATINGS_CTE}, {build_bias_fit_ctes()},
raw_places AS (
    SELECT movie_id,
           row_number() OVER (ORDER BY round(avg(rating), 9) DESC, movie_id) AS raw_rank_no
    FROM used GROUP BY movie_id
)
SELECT (row_number() OVER (ORDER BY round(movie_effect, 9) DESC, movie_id))::INTEGER AS rank_no,
       movie_id, title, n_movie AS n_ratings, movie_effect AS effect, raw_rank_no
FROM fit_movies JOIN raw_places USING (movie_id) LEFT JOIN movies USING (movie_id)
QUALIFY rank_no <= 10
"""

TOP_MOVIES_TUNED = f"""
WITH {USABLE_RATINGS_CTE}, {build_bias_fit_ctes(penalties=f"SELECT penalty, penalty FROM ({LAMBDA_SWEEP}) WHERE is_best")}
SELECT (row_number() OVER (ORDER BY round(movie_effect, 9) DESC, movie_id))::INTEGER AS rank_no,
       movie_id, title, n_movie AS n_ratings, movie_effect AS effect, movie_penalty AS penalty
FROM fit_movies LEFT JOIN movies USING (movie_id) QUALIFY rank_no <= 10
"""

RECOMMEND_BY_BIAS = f"""
WITH {USABLE_RATINGS_CTE}, {build_bias_fit_ctes()}
SELECT user_id, (row_number() OVER best_first)::INTEGER AS rank_no, movie_id,
       mu + movie_effect + user_effect AS prediction
FROM fit_users JOIN fit_movies USING (mu) ANTI JOIN used USING (user_id, movie_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY round(movie_effect, 9) DESC, movie_id)
QUALIFY rank_no <= 10
"""

_SCORECARDS = f"""{build_bias_fit_ctes()},
trained AS (
    SELECT user_id, count(*) AS n_ratings, any_value(user_effect) AS user_effect,
           {_RMSE} AS train_rmse
    FROM {build_prediction_subquery("used")} GROUP BY user_id
),
asked AS (SELECT user_id, count(*) AS n_probes FROM probes GROUP BY user_id),
tested AS (
    SELECT user_id, count(*) AS n_scored, {_RMSE} AS probe_rmse
    FROM {build_prediction_subquery("probes")} GROUP BY user_id
)
SELECT user_id, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_probes, 0) AS n_probes,
       coalesce(n_scored, 0) AS n_scored, user_effect, train_rmse, probe_rmse
FROM trained FULL JOIN asked USING (user_id) LEFT JOIN tested USING (user_id)
"""

USER_SCORECARDS = f"WITH {USABLE_RATINGS_CTE}, {PROBES_CTE}, {_SCORECARDS}"

FEED_SCORECARDS = f"""
SELECT user_id, n_ratings, n_probes AS n_events, n_scored, user_effect, train_rmse,
       probe_rmse AS feed_rmse
FROM (WITH {USABLE_RATINGS_CTE}, {EVENTS_CTE}, probes AS (SELECT * FROM feed), {_SCORECARDS})
"""
