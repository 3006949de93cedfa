"""Brute-force reference implementations of some of the corpus queries, in DuckDB SQL."""

_WORDS = r"""
words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS},
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
    FROM words
),
starts AS (
    SELECT *, run IS NOT NULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
           AS repeats
    FROM places
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM words LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_COPIES = f"""
WITH RECURSIVE {_WORDS},
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, min(member) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, keep_id = doc_id AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def _kmeans_iteration_sql(number: int) -> str:
    """Build CTEs that assign subvectors to the centroids in `entries<number>` and update them."""
    return f"""
assigned{number} AS (
    SELECT vec_id, part, entry, sum((c.x - e.x) * (c.x - e.x)) AS error
    FROM components c JOIN entries{number} e USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
),
entries{number + 1} AS (
    SELECT part, entry, place, coalesce(floor(sum(c.x) / count(c.x))::BIGINT, e.x) AS x
    FROM entries{number} e LEFT JOIN assigned{number} USING (part, entry)
    LEFT JOIN components c USING (vec_id, part, place)
    GROUP BY part, entry, place, e.x
)"""


EMBEDDING_CODES = f"""
WITH vectors AS (
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
components AS (
    SELECT vec_id, place // width AS part, place, floor(256 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT vec_id, len(embedding) // 16 AS width, unnest(range(len(embedding))) AS place,
                 unnest(embedding) AS x FROM vectors)
),
entries0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x
    FROM components QUALIFY entry < 64
),
{",".join(map(_kmeans_iteration_sql, range(3)))},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(error)::BIGINT AS error
    FROM assigned2 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(x, ',' ORDER BY part, entry, place)) FROM entries2)
       AS codebooks_sha256
FROM coded JOIN vectors USING (vec_id)
"""
