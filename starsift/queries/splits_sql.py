"""DuckDB reference SQL for the deterministic results of `starsift.queries.splits`."""

from starsift.queries.shared_sql import PROBES_CTE, USABLE_RATINGS_CTE, WARM_PROBES_CTE

RATING_STRATA = f"""
WITH {USABLE_RATINGS_CTE},
edges AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM used),
strata AS (
    SELECT (row_number() OVER up - 1)::INTEGER AS stratum, edge AS lower_edge,
           coalesce(lead(edge) OVER up, edge) AS upper_edge
    FROM edges WINDOW up AS (ORDER BY edge)
    QUALIFY stratum = 0 OR upper_edge > lower_edge
)
SELECT stratum, lower_edge, upper_edge, count(rating) AS n_ratings,
       (count(rating) + 9) // 10 AS quota
FROM strata LEFT JOIN used ON rating <= upper_edge AND (rating > lower_edge OR stratum = 0)
GROUP BY ALL
"""

WARM_ROWS = f"WITH {USABLE_RATINGS_CTE}, {WARM_PROBES_CTE} SELECT * FROM warm"

COLD_ROWS = f"""
WITH {USABLE_RATINGS_CTE}, {PROBES_CTE},
marked AS (
    SELECT probes.*, title, genres,
           user_id NOT IN (SELECT user_id FROM used) AS new_user,
           movie_id NOT IN (SELECT movie_id FROM used) AS new_movie
    FROM probes LEFT JOIN movies USING (movie_id)
)
SELECT * FROM marked WHERE new_user OR new_movie
"""

HOLDOUT_BALANCE = f"""
WITH {USABLE_RATINGS_CTE}, {WARM_PROBES_CTE},
counts AS (
    SELECT rating, count(*) - count(probe_id) AS n_train, count(probe_id) AS n_holdout
    FROM (SELECT * FROM used UNION ALL BY NAME SELECT * FROM warm) GROUP BY rating
)
SELECT *, n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
       n_holdout / nullif(sum(n_holdout) OVER (), 0) AS holdout_share
FROM counts
"""
