"""DuckDB common table expressions (CTEs) and SQL builders shared by the `*_sql` modules."""

USABLE_PREDICATE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"

USABLE_RATINGS_CTE = f"used AS (SELECT * FROM ratings WHERE {USABLE_PREDICATE})"

PROBES_CTE = f"probes AS (SELECT * FROM probe_ratings WHERE {USABLE_PREDICATE})"

EVENTS_CTE = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {USABLE_PREDICATE})"

WARM_PROBES_CTE = f"""{PROBES_CTE},
warm AS (
    SELECT * FROM probes
    WHERE user_id IN (SELECT user_id FROM used) AND movie_id IN (SELECT movie_id FROM used)
)"""

ENTITY_STATS_CTE = f"""{USABLE_RATINGS_CTE},
stats AS (
    SELECT entity, entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating
    FROM (SELECT 'user' AS entity, user_id AS entity_id, rating FROM used
          UNION ALL SELECT 'movie', movie_id, rating FROM used)
    GROUP BY ALL
)"""

PARSED_RATING_LINES_CTE = """
fields AS (
    SELECT *, list_transform(string_split(line, '::'), lambda field: trim(field, ' ')) AS f
    FROM rating_lines
),
judged AS (
    SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank'
                   WHEN len(f) <> 4 THEN 'field_count'
                   WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
                   WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
                   WHEN NOT regexp_full_match(f[3], '[0-9]{1,2}([.][0-9]+)?') THEN 'rating'
                   WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'time' END AS problem
    FROM fields
),
parsed AS (
    SELECT line_id, file_name, problem, sound[1]::BIGINT AS user_id, sound[2]::BIGINT AS movie_id,
           sound[3]::DOUBLE AS rating, make_timestamp(sound[4]::BIGINT * 1000000) AS rated_at
    FROM (SELECT *, CASE WHEN problem IS NULL THEN f END AS sound FROM judged)
)"""


def build_bias_fit_ctes(
    source: str = "used", penalties: str = "SELECT 5, 5", name: str = "fit"
) -> str:
    """Build CTEs that fit `<name>_movies` and `<name>_users` biases on `source` per penalty pair."""
    return f"""
{name}_grid (movie_penalty, user_penalty) AS ({penalties}),
{name}_movies AS (
    SELECT movie_penalty, user_penalty, movie_id, mu, count(*) AS n_movie,
           (sum(rating) - count(*) * mu) / (count(*) + movie_penalty) AS movie_effect
    FROM {source}, {name}_grid, (SELECT avg(rating) AS mu FROM {source})
    GROUP BY movie_penalty, user_penalty, movie_id, mu
),
{name}_users AS (
    SELECT movie_penalty, user_penalty, user_id, mu, count(*) AS n_user,
           sum(rating - mu - movie_effect) / (count(*) + user_penalty) AS user_effect
    FROM {source} JOIN {name}_movies USING (movie_id)
    GROUP BY movie_penalty, user_penalty, user_id, mu
),
{name}_effects AS (
    SELECT 'user' AS entity, user_id AS entity_id, n_user AS n_ratings, mu, user_effect AS effect
    FROM {name}_users
    UNION ALL SELECT 'movie', movie_id, n_movie, mu, movie_effect FROM {name}_movies
)"""


def build_prediction_subquery(source: str) -> str:
    """Build a subquery of the rows `build_bias_fit_ctes` can score, with a `prediction` column."""
    return f"""(
    SELECT *, mu + movie_effect + user_effect AS prediction
    FROM {source} JOIN fit_movies USING (movie_id)
    JOIN fit_users USING (movie_penalty, user_penalty, mu, user_id)
)"""


def build_histogram_sql(values_sql: str) -> str:
    """Build the CTEs and final SELECT that bin `values_sql` (`entity`, `x`, bin count `bins`)."""
    return f"""
scaled AS (
    SELECT entity, x, min(x) OVER e AS lowest, (max(x) OVER e - min(x) OVER e) / (bins - 1) AS width
    FROM ({values_sql}) WINDOW e AS (PARTITION BY entity)
),
binned AS (SELECT *, if(width = 0, 0, ceil(x / width - 0.5))::BIGINT AS bin_no FROM scaled),
all_bins AS (
    SELECT entity, lowest, width, unnest(generate_series(min(bin_no), max(bin_no))) AS bin_no
    FROM binned GROUP BY entity, lowest, width
)
SELECT entity, bin_no, if(width = 0, lowest, bin_no * width) AS center, width, count(x) AS n_ids
FROM all_bins LEFT JOIN binned USING (entity, lowest, width, bin_no)
GROUP BY ALL"""
