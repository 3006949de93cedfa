"""Export ratings for external matrix factorization solvers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.indexing import dense_index, from_triples, to_triples
from starsift.sources.output import OutputFolder


def export_triples(ratings: DataFrame, output: OutputFolder) -> DataFrame:
    """Write `triples` and the `users` and `movies` lookup tables; return the triples with IDs."""
    output.claim("export", ratings=ratings)
    users, movies = output.tables(
        users=lambda: dense_index(ratings, "user_id", "user_index"),
        movies=lambda: dense_index(ratings, "movie_id", "movie_index"),
    )
    triples = output.table("triples", lambda: to_triples(ratings, users, movies))
    return from_triples(triples, users, movies)
