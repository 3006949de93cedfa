"""DuckDB reference SQL for the final results of `starsift.queries.updates`, as batch queries."""

from starsift.queries.shared_sql import (
    EVENTS_CTE,
    PARSED_RATING_LINES_CTE,
    USABLE_RATINGS_CTE,
    build_bias_fit_ctes,
    build_prediction_subquery,
)
from starsift.queries.splits_sql import COLD_ROWS

_COMBINED_RATINGS_CTE = f"""{USABLE_RATINGS_CTE}, {EVENTS_CTE},
combined AS (SELECT * FROM used UNION ALL BY NAME SELECT * FROM feed)"""

TRAINING_WITH_COLD_ROWS = f"""
WITH {USABLE_RATINGS_CTE}
SELECT *, 'train' AS origin FROM used
UNION ALL SELECT user_id, movie_id, rating, rated_at, 'returned' FROM ({COLD_ROWS})
"""

CURRENT_RATINGS = f"""
WITH {_COMBINED_RATINGS_CTE}
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN event_id IS NULL THEN 'kept'
            WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM combined
QUALIFY 1 = row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC)
"""

EFFECT_CHANGES = f"""
WITH {_COMBINED_RATINGS_CTE}, {build_bias_fit_ctes(name="old")}, {build_bias_fit_ctes("combined", name="new")}
SELECT entity, entity_id, coalesce(o.n_ratings, 0) AS n_before, o.effect AS effect_before,
       n.n_ratings AS n_after, n.effect AS effect_after
FROM new_effects n LEFT JOIN old_effects o USING (entity, entity_id)
"""

ARCHIVE_USER_PROFILES = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, max(rated_at) AS last_rated_at
FROM parsed WHERE problem IS NULL GROUP BY user_id
"""

LATEST_RATINGS = f"""
WITH {EVENTS_CTE}
SELECT user_id, movie_id, event_id, rating, rated_at,
       count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM feed
QUALIFY 1 = row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC)
"""

MOVIE_EFFECTS = f"""
WITH {_COMBINED_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(event_id) AS n_new, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM combined)) / (count(*) + 5) AS effect
FROM combined GROUP BY movie_id
"""

DAILY_ERROR = f"""
WITH {USABLE_RATINGS_CTE}, {EVENTS_CTE}, {build_bias_fit_ctes()}
SELECT logged_at::DATE AS log_date, count(*) AS n_events, count(prediction) AS n_scored,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse, rmse < 0.8649 AS meets_goal
FROM feed LEFT JOIN (SELECT event_id, prediction FROM {build_prediction_subquery("feed")}) USING (event_id)
GROUP BY log_date
"""

WEEKLY_MOST_RATED = f"""
WITH {EVENTS_CTE},
weekly AS (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, movie_id, count(*) AS n_ratings,
           avg(rating) AS mean_rating
    FROM feed WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT week_start, (row_number() OVER busiest_first)::INTEGER AS rank_no, movie_id, n_ratings,
       mean_rating
FROM weekly WINDOW busiest_first AS (PARTITION BY week_start ORDER BY n_ratings DESC, movie_id)
QUALIFY rank_no <= 20
"""
