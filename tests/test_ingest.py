"""Tests for parsing, loading and exporting. All lines below, even malformed ones, are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from starsift.jobs.ingest import ingest_archive
from starsift.queries import ingest
from tests.support import (
    to_multiset,
    to_sorted_pandas,
    parametrize_data_dirs,
    run_sql,
    session_settings,
    read_usable_as_pandas,
)


def test_plain_text_archive_ingestion_is_idempotent(tmp_path, output):
    (tmp_path / "ratings.dat").write_bytes(
        b"1::10::4.5::0\r\n1::10::4.5::0\noops\n2::11::3::60"
    )
    (tmp_path / "movies.dat").write_text("10::Beta::B\n10::Alpha::A\n\nx::y::z\n")
    first_run = to_multiset(ingest_archive(str(tmp_path), output))
    assert first_run == {
        (1, 10, 4.5, datetime(1970, 1, 1), "Alpha", "A"): 2,
        (2, 11, 3.0, datetime(1970, 1, 1, 0, 1), None, None): 1,
    }
    assert to_multiset(ingest_archive(str(tmp_path), output)) == first_run
    assert sorted(
        (Path(row.source_file).name, row.line, row.problem)
        for row in output.read("quarantine").collect()
    ) == [
        ("movies.dat", "", "blank"),
        ("movies.dat", "x::y::z", "movie_id"),
        ("ratings.dat", "oops", "field_count"),
    ]
    (tmp_path / "ratings-2.dat").write_text("3::10::1::0\n")
    with pytest.raises(ValueError, match="new output folder"):
        ingest_archive(str(tmp_path), output)


def test_every_line_is_accepted_or_quarantined(spark, odd_dir, output):
    n_accepted = ingest.ingest_archive(spark, odd_dir, output.path).count()
    n_rejected = output.read("quarantine").where("input = 'ratings'").count()
    assert n_accepted + n_rejected == len(run_sql(odd_dir, "FROM rating_lines"))


def test_converted_files_preserve_line_order(spark, odd_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines = to_sorted_pandas(
            ingest.convert_rating_files(spark, odd_dir, str(tmp_path)), "line_id"
        )
    lines_by_file = {}
    file_names = dict(spark.read.parquet(f"{tmp_path}/tab_separated/_names").collect())
    part_files = sorted(tmp_path.glob("tab_separated/file_key=*/part-*"))
    for part_file in part_files:
        file_name = file_names[part_file.parent.name.removeprefix("file_key=")]
        lines_by_file.setdefault(file_name, []).extend(
            part_file.read_text("utf-8").split("\n")[:-1]
        )
    assert lines_by_file == lines.groupby("file_name").tsv_line.agg(list).to_dict()
    assert len(part_files) > len(lines_by_file)


@parametrize_data_dirs("odd", "empty")
def test_ratings_round_trip_through_triples_and_lookup_tables(spark, data_dir, output):
    result = to_sorted_pandas(ingest.rating_triples(spark, data_dir, output.path))
    columns = ["user_id", "movie_id", "rating"]
    assert to_multiset(result[columns]) == to_multiset(
        read_usable_as_pandas(data_dir)[columns]
    )
    restored = to_sorted_pandas(output.read("triples"))
    for entity in ("user", "movie"):
        lookup = to_sorted_pandas(output.read(f"{entity}s"))
        assert sorted(lookup[f"{entity}_index"]) == list(
            range(result[f"{entity}_id"].nunique())
        )
        restored = restored.merge(lookup)
    assert to_multiset(restored[result.columns]) == to_multiset(result)
