"""Tests that table and model updates give the same result regardless of batching, crashes or replays."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.jobs import updates
from starsift.models.bias import fit_regularized
from starsift.queries import updates_sql
from starsift.sources import files
from starsift.sources.tables import read_usable_ratings
from starsift.streaming.feed import (
    DailyError,
    LatestRatings,
    MovieEffects,
    WeeklyMostRated,
)
from starsift.streaming.runner import stream_events
from tests.support import assert_same_rows, run_sql


def make_overlapping_batches(spark, data_dir):
    feed_df = read_usable_ratings(spark, data_dir, "rating_feed")
    return [
        feed_df.filter("event_id > -100"),
        feed_df.filter("event_id < 100"),
        feed_df,
    ]


def crash_on_next_write(monkeypatch, after_it: bool):
    """Simulate a crash just before the rename that commits a write, or just after if `after_it` is true."""
    original_rename = files.rename

    def failing_rename(*args):
        if after_it:
            original_rename(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(files, "rename", failing_rename)


def test_current_ratings_merge_is_idempotent_and_independent_of_batching(
    spark, odd_dir, output
):
    file_listings = []
    for batch_df in make_overlapping_batches(spark, odd_dir):
        table = updates.CurrentRatings(output)
        table.start_from(read_usable_ratings(spark, odd_dir))
        table.merge(batch_df)
        file_listings.append(set(Path(output.path).rglob("*")))
    assert file_listings[0] < file_listings[1] == file_listings[2]
    assert_same_rows(table.read(), run_sql(odd_dir, updates_sql.CURRENT_RATINGS))


def test_refresh_recovers_from_crash_and_ignores_replays(
    spark, odd_dir, output, monkeypatch
):
    stored_model = updates.RefreshableBiasModel(output)
    initial_model = stored_model.start_from(read_usable_ratings(spark, odd_dir))
    first_batch, second_batch, replay_batch = make_overlapping_batches(spark, odd_dir)
    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        crash_on_next_write(patcher, after_it=True)
        stored_model.refresh(first_batch)
    stored_model.refresh(second_batch)
    versions = (output / "versions").names()
    refreshed_model = stored_model.refresh(replay_batch)
    assert (output / "versions").names() == versions
    expected = run_sql(odd_dir, updates_sql.EFFECT_CHANGES)
    assert_same_rows(updates.compare_effects(initial_model, refreshed_model), expected)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (LatestRatings, updates_sql.LATEST_RATINGS),
        (MovieEffects, updates_sql.MOVIE_EFFECTS),
        (DailyError, updates_sql.DAILY_ERROR),
        (WeeklyMostRated, updates_sql.WEEKLY_MOST_RATED),
    ],
    ids=["latest", "effects", "error", "weekly"],
)
def test_feed_jobs_process_events_exactly_once_across_crashes(
    spark, odd_dir, output, tmp_path, monkeypatch, kind, sql
):
    ratings_df = read_usable_ratings(spark, odd_dir)
    start_args = [ratings_df] if kind is MovieEffects else []
    start_args += [fit_regularized(ratings_df)] if kind is DailyError else []
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    feed = run_sql(odd_dir, "FROM rating_feed")

    def write_files_and_run(*file_ids):
        for n in file_ids:
            pq.write_table(
                feed.take(list(range(n, len(feed), 4))), input_dir / f"{n}.parquet"
            )
        events_df = stream_events(spark, str(input_dir), max_batch_bytes=1)
        kind(output).start(*start_args, events_df).awaitTermination()

    write_files_and_run(2)
    for file_ids, crash_after_rename in (((0,), False), ((), True)):
        expect_crash = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patcher, expect_crash:
            crash_on_next_write(patcher, crash_after_rename)
            write_files_and_run(*file_ids)
    write_files_and_run(3, 1)
    assert len(list(Path(output.path, "checkpoint", "commits").glob("[0-9]*"))) == 4
    assert_same_rows(kind(output).read(), run_sql(odd_dir, sql))


def test_movie_effects_retains_only_latest_versions(spark, odd_dir, output, tmp_path):
    input_dir = tmp_path / "inbox"
    feed = run_sql(odd_dir, "FROM rating_feed")
    input_dir.mkdir()
    for n in range(3):
        pq.write_table(
            feed.take(list(range(n, len(feed), 3))), input_dir / f"{n}.parquet"
        )
    job = MovieEffects(output, keep=2)
    events_df = stream_events(spark, str(input_dir), max_batch_bytes=1)
    job.start(read_usable_ratings(spark, odd_dir), events_df).awaitTermination()
    assert (output / "movie_effects").names() == [
        "version-000000002",
        "version-000000003",
    ]
    assert_same_rows(job.read(), run_sql(odd_dir, updates_sql.MOVIE_EFFECTS))


def test_active_stream_is_readable_and_preserves_session_conf(spark, odd_dir, output):
    original_conf = spark.conf.getAll
    job = LatestRatings(output)
    query = job.start(
        stream_events(spark, f"{odd_dir}/rating_feed*"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_same_rows(job.read(), run_sql(odd_dir, updates_sql.LATEST_RATINGS))
        assert spark.conf.getAll == original_conf
    finally:
        query.stop()
