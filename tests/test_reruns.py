"""Tests that reruns into the same output folder never return stale results from earlier input."""

import pytest
from starsift.jobs import report
from starsift.jobs.promotion import ModelRegistry
from starsift.models.factors import FactorSettings
from starsift.queries import bias, factors, ingest, splits
from starsift.sources.output import OutputFolder, compute_fingerprint
from starsift.sources.tables import (
    read_table,
    read_usable_ratings,
    create_small_dataframe,
)
from tests import datasets
from tests.support import to_sorted_pandas


def write_data(folder, rating):
    """Write synthetic tables whose file names and sizes are the same for any `rating`."""
    tables = datasets.make_uniform_tables()
    tables["ratings"] = [
        (user, movie, rating, rated_at)
        for user, movie, _, rated_at in tables["ratings"]
    ]
    tables["rating_lines"] = [(0, "a", f"1::2::{rating}::0")]
    return datasets.write_tables(folder, **tables)


@pytest.mark.parametrize(
    "query",
    [
        splits.warm_holdout,
        splits.nested_split,
        ingest.ingest_archive,
        ingest.convert_rating_files,
        bias.cross_validate_lambda,
        bias.neighbour_predictions,
        factors.tune_factors,
        factors.search_factor_penalties,
        factors.fit_factors,
        factors.factor_training_curve,
        factors.predict_bias_plus_factors,
        factors.cluster_all_users,
        factors.evaluate_top_lists,
    ],
)
def test_rerun_rejects_changed_input(spark, tmp_path, output, query, monkeypatch):
    original_publish = OutputFolder.publish

    def interrupt_on_first_result(folder, name, write):
        if not name.startswith("_settings"):
            raise InterruptedError
        return original_publish(folder, name, write)

    monkeypatch.setattr(OutputFolder, "publish", interrupt_on_first_result)
    with pytest.raises(InterruptedError):
        query(spark, write_data(tmp_path, 3.0), output.path)
    with pytest.raises(ValueError, match="new output folder"):
        query(spark, write_data(tmp_path, 4.0), output.path)


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def fingerprint_rows(*rows, schema="a int, b int"):
        return compute_fingerprint(create_small_dataframe(spark, rows, schema))

    assert fingerprint_rows((1, 2), (3, None)) == fingerprint_rows((3, None), (1, 2))
    distinct_inputs = [
        [],
        [(1, None)],
        [(None, 1)],
        [(1, None)] * 2,
        [(None, 1)] * 2,
        [(1, None)] * 3,
    ]
    assert (
        len(
            {
                fingerprint_rows(schema="a int"),
                *(fingerprint_rows(*rows) for rows in distinct_inputs),
            }
        )
        == 7
    )


def test_different_filters_on_same_table_are_distinct_inputs(spark, odd_dir, output):
    ratings, feed = (
        read_usable_ratings(spark, odd_dir, name) for name in ("ratings", "rating_feed")
    )
    low_ratings = ratings.where("rating < 3")
    high_ratings = ratings.where("rating >= 3")
    output.claim("job", ratings=low_ratings)
    with pytest.raises(ValueError, match="new output folder"):
        output.claim("job", ratings=high_ratings)
    for subset in (low_ratings, high_ratings):
        movies = read_table(spark, odd_dir, "movies")
        report_version = report.Report(output / "editions").publish(
            subset, feed, movies
        )
        decision = ModelRegistry(output).challenge(subset, feed, FactorSettings(2, 1))
        assert (
            to_sorted_pandas(report_version.read("rating_distribution")).n_ratings.sum()
            == subset.count()
        )
        assert decision.where("model = 'current'").first().n_fit == subset.count()
    assert (
        len((output / "editions").names())
        == len((output / "versions").names()) / 2
        == 2
    )
