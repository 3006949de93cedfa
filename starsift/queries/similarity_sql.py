"""DuckDB reference SQL for the exact results of `starsift.queries.similarity`."""

from starsift.queries.shared_sql import USABLE_RATINGS_CTE


def _build_top_entities_ctes(n_users: int, n_movies: int) -> str:
    return f"""{USABLE_RATINGS_CTE},
cells AS (SELECT user_id, movie_id, avg(rating) AS cell FROM used GROUP BY ALL),
top_users AS (
    SELECT user_id FROM used GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT {n_users}
),
top_movies AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM used GROUP BY movie_id QUALIFY place <= {n_movies}
),
core AS (SELECT * FROM cells JOIN top_users USING (user_id) JOIN top_movies USING (movie_id))"""


_TOP_ENTITIES_CTE = _build_top_entities_ctes(20, 20)

_TOP_USER_PAIRS_CTE = f"""{_TOP_ENTITIES_CTE},
shared AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
           sqrt(avg(pow(a.cell - b.cell, 2)) * (SELECT count(*) FROM top_movies)) AS distance
    FROM core a JOIN core b USING (movie_id) GROUP BY user_a, user_b
),
pairs AS (
    SELECT user_a, user_b, coalesce(n_shared, 0)::INTEGER AS n_shared,
           if(user_a = user_b, 0, distance) AS distance
    FROM (SELECT a.user_id AS user_a, b.user_id AS user_b FROM top_users a, top_users b)
    LEFT JOIN shared USING (user_a, user_b)
)"""

DENSE_CORE = f"""
WITH {_TOP_ENTITIES_CTE}
SELECT user_id, movie_id, title, rating
FROM top_users LEFT JOIN (SELECT * FROM used JOIN top_movies USING (movie_id)) USING (user_id)
LEFT JOIN movies USING (movie_id)
"""

_MATRIX_COLUMNS = ", ".join(
    f"max(cell) FILTER (place = {n}) AS m{n:02d}" for n in range(1, 21)
)

RATING_MATRIX = f"""
WITH {_TOP_ENTITIES_CTE}
SELECT user_id, {_MATRIX_COLUMNS} FROM top_users LEFT JOIN core USING (user_id) GROUP BY user_id
"""

USER_DISTANCES = f"WITH {_TOP_USER_PAIRS_CTE} SELECT * FROM pairs WHERE user_a < user_b"

CLOSE_USER_PAIRS = f"""
WITH {_build_top_entities_ctes(2000, 500)},
listed AS (SELECT count(*) AS n_movies FROM top_movies)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*)::INTEGER AS n_shared,
       sqrt(avg(pow(a.cell - b.cell, 2)) * n_movies) AS distance
FROM core a JOIN core b USING (movie_id), listed
WHERE a.user_id < b.user_id GROUP BY user_a, user_b, n_movies
HAVING n_shared >= 10 AND round(distance, 9) <= round(0.5 * sqrt(n_movies), 9)
"""

DISTANCE_HEATMAP = f"""
WITH {_TOP_USER_PAIRS_CTE}
SELECT user_a, user_b, distance,
       (distance - avg(distance) OVER line) / nullif(stddev_samp(distance) OVER line, 0) AS z_score
FROM pairs WINDOW line AS (PARTITION BY user_a)
"""

NEAREST_TOP_USER = f"""
WITH {_TOP_ENTITIES_CTE},
candidates AS (
    SELECT a.user_id, b.user_id AS nearest_user_id, count(*) AS n_shared,
           sqrt(avg(pow(a.cell - b.cell, 2)) * (SELECT count(DISTINCT movie_id) FROM used))
               AS distance
    FROM cells a JOIN (SELECT * FROM cells JOIN top_users USING (user_id)) b USING (movie_id)
    WHERE a.user_id <> b.user_id GROUP BY a.user_id, b.user_id
),
nearest AS (
    SELECT * FROM candidates QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY round(distance, 9), n_shared DESC, nearest_user_id)
)
SELECT user_id, nearest_user_id, coalesce(n_shared, 0)::INTEGER AS n_shared, distance
FROM (SELECT DISTINCT user_id FROM used) LEFT JOIN nearest USING (user_id)
"""

SIMILAR_MOVIES = f"""
WITH {_TOP_ENTITIES_CTE},
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_shared,
           sqrt(avg(pow(a.cell - b.cell, 2)) * (SELECT count(DISTINCT user_id) FROM used))
               AS distance
    FROM cells a JOIN cells b USING (user_id)
    WHERE a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 20
)
SELECT movie_id, (row_number() OVER nearest)::INTEGER AS rank_no, neighbour_id, n_shared, distance
FROM pairs
WINDOW nearest AS (PARTITION BY movie_id ORDER BY round(distance, 9), n_shared DESC, neighbour_id)
QUALIFY rank_no <= 10
"""
