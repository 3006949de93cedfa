"""DuckDB reference SQL for the exact queries in `starsift.queries.profiles`."""

from string import ascii_lowercase, ascii_uppercase

from starsift.queries.shared_sql import (
    ENTITY_STATS_CTE,
    USABLE_RATINGS_CTE,
    build_histogram_sql,
)

HEADLINE_FIGURES = f"""
WITH {USABLE_RATINGS_CTE},
counts AS (
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs,
           avg(rating) AS mean_rating
    FROM used
)
SELECT *, n_ratings / nullif(n_users, 0) AS mean_per_user,
       n_ratings / nullif(n_movies, 0) AS mean_per_movie,
       n_pairs / nullif(n_users * n_movies, 0) AS density
FROM counts
"""

RATING_PROFILES = f"""
WITH {ENTITY_STATS_CTE}
SELECT * EXCLUDE (sd_rating), log10(n_ratings) AS log10_n, sqrt(n_ratings) AS sqrt_n FROM stats
"""

RATING_SPREAD = f"""
WITH {ENTITY_STATS_CTE}
SELECT * EXCLUDE (mean_rating), avg(n_ratings) OVER (PARTITION BY entity) AS mean_n,
       if(n_ratings <= mean_n, 'low', 'high') AS activity_group
FROM stats
"""

RATING_DISTRIBUTION = f"""
WITH {USABLE_RATINGS_CTE}
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM used) AS share,
       (SELECT avg(rating) FROM used) AS mean_rating
FROM used GROUP BY rating
"""

MOST_ACTIVE = f"""
WITH {ENTITY_STATS_CTE}
SELECT entity, (row_number() OVER busiest_first)::INTEGER AS rank_no, entity_id, n_ratings
FROM stats WINDOW busiest_first AS (PARTITION BY entity ORDER BY n_ratings DESC, entity_id)
QUALIFY rank_no <= 20
"""

_LOG_COUNTS = "SELECT entity, log10(n_ratings) AS x, if(entity = 'user', 30, 15) AS bins FROM stats"

ACTIVITY_HISTOGRAM = f"WITH {ENTITY_STATS_CTE}, {build_histogram_sql(_LOG_COUNTS)}"

ACTIVITY_CONCENTRATION = f"""
WITH {ENTITY_STATS_CTE},
running AS (
    SELECT entity, n_ratings AS min_ratings, row_number() OVER busiest_first AS n_ids,
           (sum(n_ratings) OVER busiest_first)::BIGINT AS held,
           count(*) OVER (PARTITION BY entity) AS all_ids
    FROM stats WINDOW busiest_first AS (PARTITION BY entity ORDER BY n_ratings DESC, entity_id)
)
SELECT entity, p::INTEGER AS top_percent, n_ids, held AS n_ratings,
       held / (SELECT count(*) FROM used) AS share, min_ratings
FROM running JOIN range(1, 101) percents (p) ON n_ids = (p * all_ids + 99) // 100
"""


def _build_density_sql(weighted_values_sql: str) -> str:
    """Build a Gaussian KDE query over `weighted_values_sql`, which provides `v` and `weight`."""
    return f"""
WITH kept AS (
    SELECT entity, activity_group, sd_rating AS v FROM ({RATING_SPREAD}) WHERE n_ratings > 1
    QUALIFY count(*) OVER (PARTITION BY entity, activity_group) > 1
),
spreads AS (
    SELECT entity, activity_group, count(*) AS n, stddev_samp(v) AS sd, min(v) AS common,
           least(sd, (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34) AS robust
    FROM kept GROUP BY entity, activity_group
),
bandwidths AS (
    SELECT entity, activity_group, 0.9 * pow(n, -0.2) * CASE WHEN robust > 1e-12 THEN robust
           WHEN sd > 1e-12 THEN sd WHEN common > 1e-12 THEN common ELSE 1 END AS bandwidth
    FROM spreads
),
grid AS (
    SELECT entity, p::INTEGER AS point_no, min(v) + (max(v) - min(v)) * p / 511 AS x
    FROM kept, range(512) points (p) GROUP BY entity, p
),
curves AS (
    SELECT entity, activity_group, point_no, x, bandwidth,
           sum(weight * exp(-pow((x - v) / bandwidth, 2) / 2)) / sum(weight)
           / bandwidth / sqrt(2 * pi()) AS density
    FROM ({weighted_values_sql}) JOIN bandwidths USING (entity, activity_group) JOIN grid USING (entity)
    GROUP BY entity, activity_group, point_no, x, bandwidth
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
"""


SPREAD_DENSITY = _build_density_sql("SELECT *, 1 AS weight FROM kept")

BINNED_SPREAD_DENSITY = _build_density_sql("""
    SELECT entity, activity_group, lowest + bin * width AS v, 1 - abs(place - bin) AS weight
    FROM (SELECT *, min(v) OVER (PARTITION BY entity) AS lowest, bandwidth / 16 AS width,
                 (v - lowest) / width AS place, floor(place) + side AS bin
          FROM kept JOIN bandwidths USING (entity, activity_group), range(2) sides (side))
""")

MOVIE_GENRES_CTE = f"""
named AS (
    SELECT DISTINCT movie_id,
           translate(regexp_replace(name, '^ +| +$', '', 'g'),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies)
),
movie_genres AS (
    SELECT movie_id, coalesce(genre, '') AS genre
    FROM (SELECT DISTINCT movie_id FROM used)
    LEFT JOIN (SELECT * FROM named WHERE genre <> '') USING (movie_id)
)"""

GENRE_PROFILES = f"""
WITH {USABLE_RATINGS_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating
FROM used JOIN movie_genres USING (movie_id) GROUP BY genre
"""
