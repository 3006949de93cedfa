"""Ingest a text archive into a typed ratings table enriched with movie metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.functions.ratings import RATING_COLUMNS
from starsift.operators.catalogue import build_catalogue, with_movie_metadata
from starsift.operators.parsing import (
    accepted_ratings,
    parse_movie_lines,
    rejected_rating_lines,
)
from starsift.sources.archive import read_lines
from starsift.sources.output import OutputFolder


def ingest_archive(input_dir: str, output: OutputFolder) -> DataFrame:
    """Write `catalogue`, `ratings` and `quarantine`, and return the enriched `ratings`.

    Every rating line is either accepted or quarantined. The quarantine table stores the raw text
    and rejection reason for each malformed line from either input.
    """
    spark = output.spark
    rating_lines = read_lines(spark, input_dir, "ratings")
    movie_lines = parse_movie_lines(read_lines(spark, input_dir, "movies"))
    output.claim("ingest", rating_lines=rating_lines, movie_lines=movie_lines)

    def enrich_ratings() -> DataFrame:
        catalogue = output.table("catalogue", build_catalogue(movie_lines))
        return with_movie_metadata(
            accepted_ratings(rating_lines).select(*RATING_COLUMNS), catalogue
        )

    bad_ratings = rejected_rating_lines(rating_lines).selectExpr(
        "'ratings' AS input", "source_file", "line", "problem"
    )
    bad_movies = movie_lines.filter("movie_id IS NULL").selectExpr(
        "'movies' AS input",
        "source_file",
        "line",
        "if(trim(line) = '', 'blank', 'movie_id') AS problem",
    )
    ratings, _ = output.tables(
        ratings=enrich_ratings, quarantine=bad_ratings.unionByName(bad_movies)
    )
    return ratings
