"""Tests for numbering duplicate ratings when their hashes exceed the broadcast threshold."""

import pyarrow.dataset as ds

from starsift.operators.sampling import with_copy_number, number_duplicate_rows
from tests.support import to_multiset, session_settings, list_intermediate_tables


def test_many_duplicates_do_not_materialize_all_rows(spark):
    ratings = spark.range(21_000).selectExpr(
        "id % 20000 AS user_id",
        "id % 50 AS movie_id",
        "3D AS rating",
        "CAST(NULL AS timestamp_ntz) AS rated_at",
    )
    existing_tables = list_intermediate_tables(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        numbered_rows = to_multiset(with_copy_number(ratings))
    row_counts = [
        ds.dataset(table.parent).count_rows()
        for table in list_intermediate_tables(spark) - existing_tables
    ]
    assert max(row_counts) < 2_000
    assert numbered_rows == to_multiset(number_duplicate_rows(ratings))
