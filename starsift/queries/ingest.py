"""Queries that read, validate and convert the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import export, ingest
from starsift.operators import audits, catalogue, parsing
from starsift.queries.folders import claim_output_folder, unpack_archive
from starsift.sources.archive import write_lines_in_order
from starsift.sources.tables import read_table, read_usable_ratings


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating lines into typed columns, recording the error for each malformed line."""
    lines = read_table(spark, data_dir, "rating_lines")
    return parsing.parse_rating_lines(lines).drop("file_name", "line")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse movie lines into id, title and genres, tolerating incomplete or malformed lines."""
    return parsing.parse_movie_lines(read_table(spark, data_dir, "movie_lines")).drop(
        "line"
    )


def ingest_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the text archive into a ratings table with titles, quarantining malformed lines."""
    output = claim_output_folder(
        spark, "ingest_archive", data_dir, out_dir, "rating_lines", "movie_lines"
    )
    return ingest.ingest_archive(unpack_archive(data_dir, output), output)


def convert_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the rating files to TSV for tools that require a single-character delimiter."""
    converted = parsing.to_tab_separated(
        read_table(spark, data_dir, "rating_lines")
    ).drop("line")
    output = claim_output_folder(
        spark, "convert_rating_files", data_dir, out_dir, "rating_lines"
    )
    output.publish(
        "tab_separated", lambda path: write_lines_in_order(converted, path, "tsv_line")
    )
    return converted


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and duplicate lines per source file."""
    return audits.audit_rating_files(read_table(spark, data_dir, "rating_lines"))


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid ratings, unknown movies and duplicates in the ratings table."""
    ratings = read_table(spark, data_dir, "ratings")
    return audits.audit_ratings(ratings, read_table(spark, data_dir, "movies"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join movie titles and genres onto the ratings, keeping ratings of unknown movies."""
    ratings = read_table(spark, data_dir, "ratings")
    return catalogue.with_movie_metadata(ratings, read_table(spark, data_dir, "movies"))


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings with movie metadata, in deterministic order."""
    ratings = read_table(spark, data_dir, "ratings")
    return catalogue.preview(ratings, read_table(spark, data_dir, "movies"))


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and title of each rated movie."""
    movies = read_table(spark, data_dir, "movies")
    return catalogue.rated_titles(read_usable_ratings(spark, data_dir), movies)


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated movie ids per title for the first 10 titles in sort order."""
    movies = read_table(spark, data_dir, "movies")
    return catalogue.title_counts(read_usable_ratings(spark, data_dir), movies)


def rating_triples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratings with dense 32-bit indexes, plus index-to-id lookup tables."""
    output = claim_output_folder(spark, "rating_triples", data_dir, out_dir)
    return export.export_triples(read_usable_ratings(spark, data_dir), output)
