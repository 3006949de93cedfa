"""Tests for source mixing: water-filling allocation and sampling of document repetitions."""

import random

import pytest

from starsift.llm import queries
from starsift.llm.mixing import (
    cyclic_weights,
    allocate_capped_targets,
    mix_sources,
    named_weights,
)
from starsift.sources.tables import create_small_dataframe
from tests.llm.brute_force import words
from tests.llm.corpora import (
    make_edge_case_documents_df,
    make_documents_df,
    make_edge_case_corpus,
)
from tests.support import to_multiset, to_sorted_pandas

CYCLIC_WEIGHTS = cyclic_weights((1, 2, 3))


def compute_expected_targets(sizes, weights, max_epochs=3):
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in unallocated
        )
        over_cap = [
            s for s in unallocated if level * weights[s] > max_epochs * sizes[s]
        ]
        targets |= {
            s: min(level * weights[s], max_epochs * sizes[s])
            for s in over_cap or unallocated
        }
    return targets


def assert_matches_cyclic_weights(rows):
    sources = sorted(
        {row.source for row in rows}, key=lambda name: (name is None, name)
    )
    rows_by_source = {
        source: [row for row in rows if row.source == source] for source in sources
    }
    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    targets = compute_expected_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        epochs = targets[source] // sizes[source] if sizes[source] else 0
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == row.copies * row.size
            assert epochs <= row.copies <= min(3, epochs + 1)
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert abs_error <= max(row.size for row in source_rows) / 2


@pytest.mark.parametrize(
    ("weights", "share", "expected"),
    [
        ((1, 1, 1), 1, [30, 360, 610]),
        ((1, 12, 87), 0.5, [5, 60, 435]),
        ((1, 1, 0), 1, [30, 360, 0]),
        ((1, 1, 1), 5, [30, 360, 2610]),
    ],
    ids=["clamped in turn", "none clamped", "no weight", "beyond all caps"],
)
def test_targets_match_hand_computed_values(spark, weights, share, expected):
    sources_df = create_small_dataframe(
        spark, zip((10, 120, 870), weights), "source_size bigint, weight double"
    )
    targets_pdf = to_sorted_pandas(
        allocate_capped_targets(sources_df, share, max_epochs=3), "source_size"
    )
    assert targets_pdf.target.tolist() == pytest.approx(expected)


def test_mixing_edge_case_documents_is_order_independent(spark, small_or_large):
    source_names = ["hot", "hot", "hot", None, "", "B", "a", "Ａ", "😀"]
    rows = [
        (*row, None, source_names[n % 9])
        for n, row in enumerate(make_edge_case_corpus())
    ]
    rows += [
        rows[20],
        (700, None, None, "wordless"),
        (701, "just three words", None, "tiny"),
    ]
    mixed_df = mix_sources(make_edge_case_documents_df(spark, rows), CYCLIC_WEIGHTS)
    mixed_rows = mixed_df.collect()
    expected_sizes = sorted((doc_id, len(words(text))) for doc_id, text, *_ in rows)
    assert sorted((row.doc_id, row.size) for row in mixed_rows) == expected_sizes
    assert_matches_cyclic_weights(mixed_rows)
    random.Random(0).shuffle(rows)
    assert to_multiset(
        mix_sources(make_documents_df(spark, rows), CYCLIC_WEIGHTS)
    ) == to_multiset(mixed_df)


def test_seed_controls_fractional_epoch_sampling(spark):
    docs_df = make_documents_df(
        spark, [(n, "two words", None, "ab"[n % 2]) for n in range(200)]
    )
    weight_fn = named_weights({"a": 3}, others=1)
    first_pdf, second_pdf = (
        to_sorted_pandas(mix_sources(docs_df, weight_fn, seed=seed), "doc_id")
        for seed in (0, 1)
    )
    for mixed_pdf in (first_pdf, second_pdf):
        assert mixed_pdf.groupby("source").taken.sum().to_dict() == {"a": 300, "b": 100}
    assert 60 < (first_pdf.copies != second_pdf.copies).sum() < 140


def test_sample_data_mix_is_within_tolerance_of_targets(spark, sample_dir):
    mixed_df = queries.mixed_sources(spark, sample_dir)
    assert_matches_cyclic_weights(mixed_df.collect())
    by_source = to_sorted_pandas(mixed_df).groupby("source")
    assert (by_source.taken.sum() / by_source.target.max()).between(0.95, 1.05).all()


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, []), CYCLIC_WEIGHTS).collect() == []
