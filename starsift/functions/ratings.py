"""Rating columns, validation filters and genre parsing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

# Star ratings range from 0.5 to 5 in steps of 0.5.
STAR_VALUES = tuple(half_stars / 2 for half_stars in range(1, 11))


def has_finite_rating() -> Column:
    """True unless `rating` is null, NaN or infinite. Spark orders NaN above infinity."""
    return expr(
        "rating IS NOT NULL AND rating > double('-inf') AND rating < double('inf')"
    )


def is_valid_rating() -> Column:
    """True for rows with non-null IDs and a finite rating. Supports Parquet predicate pushdown."""
    return expr("user_id IS NOT NULL AND movie_id IS NOT NULL") & has_finite_rating()


def parse_genres(genres: str = "genres") -> Column:
    """Split a pipe-delimited string into distinct, non-empty, trimmed, ASCII-lowercased names."""
    lowercased = f"translate({genres}, '{ascii_uppercase}', '{ascii_lowercase}')"
    names = f"transform(split({lowercased}, '[|]'), name -> trim(name))"
    return expr(f"array_distinct(array_remove({names}, ''))")
