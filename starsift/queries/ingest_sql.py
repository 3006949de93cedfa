"""DuckDB reference SQL for the queries in `starsift.queries.ingest`."""

from starsift.queries.shared_sql import PARSED_RATING_LINES_CTE, USABLE_RATINGS_CTE

READ_RATINGS = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT line_id, user_id, movie_id, rating, rated_at, problem FROM parsed
"""

READ_MOVIES = """
SELECT line_id,
       if(regexp_full_match(f[1], ' *[0-9]{1,18} *'), trim(f[1]), NULL)::BIGINT AS movie_id,
       coalesce(f[2], '') AS title,
       coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines)
"""

INGEST_ARCHIVE = f"""
WITH {PARSED_RATING_LINES_CTE},
catalogue AS (
    SELECT * FROM ({READ_MOVIES})
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1
)
SELECT user_id, movie_id, rating, rated_at, title, genres
FROM parsed LEFT JOIN catalogue USING (movie_id)
WHERE problem IS NULL
"""

CONVERT_RATING_FILES = """
SELECT line_id, file_name, replace(line, '::', chr(9)) AS tsv_line,
       (len(string_split(line, '::')) - 1)::INTEGER AS n_replaced
FROM rating_lines
"""

AUDIT_RATING_FILES = f"""
WITH {PARSED_RATING_LINES_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id, rating, rated_at ORDER BY line_id) AS delivery
    FROM parsed
)
SELECT file_name, count(*) AS n_lines, count(*) - count(problem) AS n_accepted,
       count(problem) AS n_rejected,
       count(*) FILTER (problem IS NULL AND delivery > 1) AS n_repeats,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM numbered GROUP BY file_name
"""

AUDIT_RATINGS = """
WITH defects (defect, n_rows) AS (
    SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'missing_rating', count(*) FROM ratings WHERE isfinite(rating) IS NOT TRUE
    UNION ALL SELECT 'off_scale', count(*) FROM ratings
        WHERE isfinite(rating) AND rating NOT IN (SELECT range / 2 FROM range(1, 11))
    UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row',
        count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT defect, n_rows, n_rows / nullif((SELECT count(*) FROM ratings), 0) AS share FROM defects
"""

ENRICH_RATINGS = """
SELECT user_id, movie_id, rating, rated_at, title, genres
FROM ratings LEFT JOIN movies USING (movie_id)
"""

PREVIEW_RATINGS = f"""
SELECT (row_number() OVER (ORDER BY user_id NULLS LAST, movie_id NULLS LAST,
                           rating NULLS LAST, rated_at NULLS LAST))::INTEGER AS row_no, *
FROM ({ENRICH_RATINGS}) QUALIFY row_no <= 6
"""

DISTINCT_TITLES = f"""
WITH {USABLE_RATINGS_CTE}
SELECT DISTINCT movie_id, title FROM used LEFT JOIN movies USING (movie_id)
"""

TITLE_COUNTS = f"""
SELECT (row_number() OVER (ORDER BY title NULLS LAST))::INTEGER AS rank_no, title,
       count(*) AS n_movies
FROM ({DISTINCT_TITLES}) GROUP BY title QUALIFY rank_no <= 10
"""
