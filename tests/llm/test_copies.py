"""Tests for exact deduplication, near-duplicate detection and connected components."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import left, length, lit, spark_partition_id

from starsift.llm import exact_dedup, jaccard_join, queries, queries_sql
from starsift.llm.components import connected_components
from starsift.llm.exact_dedup import find_exact_copies
from starsift.llm.jaccard_join import LshForest, find_near_copies
from starsift.llm.kernels.minhash import intersection_sizes
from starsift.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents_df,
    make_documents_df,
    apply_random_edits,
    make_edge_case_corpus,
    prose,
    run_sql,
)
from tests.support import assert_same_rows, get_final_plan


def compute_expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join(brute_force.words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_exact_duplicates_match_brute_force_on_edge_cases(spark, small_or_large):
    rows = [
        *make_edge_case_corpus(),
        make_edge_case_corpus()[20],
        (700, "a b😀"),
        (701, "ab😀  "),
        (702, " a\nb😀"),
    ]
    result_df = find_exact_copies(make_edge_case_documents_df(spark, rows)).drop(
        "digest"
    )
    assert sorted(result_df.collect()) == compute_expected_duplicates(rows)


def test_runs_merge_in_rounds_without_python_udfs(spark, without_broadcasts):
    rows = [
        (n, "hot" + " " * (n % 5) if n % 3 == 0 else f"text {n % 40}")
        for n in range(300)
    ]
    docs_df = make_documents_df(spark, rows).repartition(16)
    entries_df = docs_df.selectExpr(
        "*", "text AS digest", "0 AS n_bytes", "0 AS witness"
    )
    merged_df = exact_dedup._merge_runs(
        entries_df.withColumn("run", spark_partition_id()), fan_in=2
    )
    plan = get_final_plan(merged_df)
    assert plan.count("hashpartitioning(run") == 4
    assert plan.count("SortAggregate") == 8
    result_df = find_exact_copies(docs_df, fan_in=2).drop("digest")
    assert sorted(result_df.collect()) == compute_expected_duplicates(rows)


def test_digest_collision_does_not_merge_distinct_texts(spark):
    rows = [(1, "abc"), (2, "abd"), (3, "a b c")]
    result_df = find_exact_copies(
        make_documents_df(spark, rows), digest=lambda text: left(text, lit(1))
    )
    assert sorted(result_df.drop("digest").collect()) == compute_expected_duplicates(
        rows
    )


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_IDENTITY", ("digest",))
    with pytest.raises(RuntimeError, match="share all hashes"):
        find_exact_copies(
            make_documents_df(spark, [(1, "abc"), (2, "abd")]), digest=length
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.near_copies, queries_sql.NEAR_COPIES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, sql))


def collect_duplicate_classes(df):
    return {doc_id: (class_id, n_links) for doc_id, class_id, n_links in df.collect()}


def test_near_duplicates_match_brute_force_on_edge_cases(spark):
    assert collect_duplicate_classes(
        find_near_copies(make_edge_case_documents_df(spark, make_edge_case_corpus()))
    ) == brute_force.find_near_duplicates(make_edge_case_corpus())


def test_finds_all_links_in_multi_tile_bucket_and_long_chain(spark, without_broadcasts):
    base, long_text = prose(110, 0), prose(600, 1)
    texts = [apply_random_edits(base, 1 + seed % 2, seed) for seed in range(90)] + [
        base
    ] * 10
    texts += [long_text[start : start + 200] for start in range(0, 400, 20)]
    ids = random.Random(0).sample(range(10**12), len(texts))
    rows = list(zip(ids, map(" ".join, texts), strict=True))
    result_df = find_near_copies(make_documents_df(spark, rows), block_size=20)
    assert collect_duplicate_classes(result_df) == brute_force.find_near_duplicates(
        rows
    )


def test_pages_sharing_a_template_are_compared_only_with_near_duplicates(
    spark, monkeypatch
):
    def make_page_text(n):
        content_words = [f"w{n // 2 if n % 4 < 2 else -n}x{i}" for i in range(50)]
        return " ".join([*prose(100, 0), *content_words, f"end{n}"])

    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    result_df = find_near_copies(
        make_documents_df(spark, [(n, make_page_text(n)) for n in range(8_000)])
    )
    assert collect_duplicate_classes(result_df) == {
        n: (n - n % 2, 1) if n % 4 < 2 else (n, 0) for n in range(8_000)
    }
    assert tile_row_counts[0] < 2 * 8_000


def test_large_bucket_keeps_links_based_only_on_most_frequent_shingles(spark):
    common_words = [f"common{i}" for i in range(84)]
    texts = [common_words + [f"w{n}x{i}" for i in range(n % 22)] for n in range(44)]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_copies(make_documents_df(spark, rows), block_size=5)
    assert collect_duplicate_classes(result_df) == brute_force.find_near_duplicates(
        rows
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(400):
        words = [f"w{pair}x{i}" for i in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    expected = {n: (n - n % 2, 1) if n % 4 < 2 else (n, 0) for n in range(800)}
    assert (
        collect_duplicate_classes(find_near_copies(make_documents_df(spark, rows)))
        == expected
    )


def test_duplicate_rows_are_linked_to_each_other(spark):
    rows = [(5, "too short"), (5, "too short"), (3, "too\nshort"), (8, None), (9, None)]
    assert sorted(find_near_copies(make_documents_df(spark, rows)).collect()) == [
        (3, 3, 2),
        (5, 3, 2),
        (5, 3, 2),
        (8, 8, 0),
        (9, 9, 0),
    ]


def test_lsh_prefix_shortens_with_higher_recall_or_lower_threshold():
    forest = LshForest()
    assert [forest.prefix_for(0.8, recall) for recall in (0.99, 0.999, 0.9999)] == [
        8,
        7,
        6,
    ]
    assert forest.prefix_for(0.5, 0.99) == 2
    with pytest.raises(ValueError, match="can't reach"):
        forest.prefix_for(0.05, 0.99)


@settings(database=None, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 6) | st.integers(0, 60)), min_size=1, max_size=60)
)
def test_intersection_sizes_match_python_sets(sets):
    sets = sets * 2
    actual = intersection_sizes([np.array(list(values), np.int64) for values in sets])
    expected = np.array([[len(a & b) for b in sets] for a in sets])
    assert (actual == expected)[~np.eye(len(sets), dtype=bool)].all()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199)), (7, 7)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    roots = brute_force.find_connected_components(range(300), edges)
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert sorted(result_df.collect()) == [
        (node, root) for node, root in roots.items() if node != root
    ]


@pytest.mark.parametrize("find", [find_exact_copies, find_near_copies])
def test_empty_input_returns_no_duplicates(spark, find):
    assert find(make_documents_df(spark, [])).collect() == []
