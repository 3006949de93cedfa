"""Tests for deduplicating passages, byte strings and line chunks."""

import hashlib
import random
from collections import defaultdict
from itertools import chain, compress
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starsift.llm import line_dedup, queries, queries_sql
from starsift.llm.kernels import recompression, suffixes, windows
from starsift.llm.kernels.text import bytes_of, words_of
from starsift.llm.line_dedup import chunk_lines, remove_repeated_chunks
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import (
    flag_duplicate_units,
    find_true_runs,
    utf8,
    remove_duplicate_chunks,
    words,
)
from tests.llm.corpora import (
    make_edge_case_documents_df,
    make_documents_df,
    make_edge_case_corpus,
    prose,
    run_sql,
    read_texts,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    to_sorted_pandas,
    session_settings,
)

WORD_METHOD = windows.Method(
    20, words_of, recompression.interior_anchors, recompression.equal_word_windows
)
BYTE_METHOD = windows.Method(
    100, bytes_of, suffixes.minimizer_anchors, suffixes.equal_byte_windows
)


@st.composite
def repetitive(draw, alphabet: str) -> str:
    """Generate text with many long repeats by concatenating copies of a few snippets."""
    snippets = draw(
        st.lists(st.text(alphabet, min_size=1, max_size=40), min_size=1, max_size=3)
    )
    runs = draw(
        st.lists(st.tuples(st.sampled_from(snippets), st.integers(1, 30)), min_size=1)
    )
    return "".join(snippet * count for snippet, count in runs)[:900]


def drop_removed_units(units, removal_mask):
    return compress(units, (not flag for flag in removal_mask))


def test_difference_cover_generates_every_residue():
    differences = {
        (a - b) % suffixes.PERIOD
        for a in suffixes.DIFFERENCE_COVER
        for b in suffixes.DIFFERENCE_COVER
    }
    assert differences == set(range(suffixes.PERIOD))


@settings(database=None, deadline=None, max_examples=200)
@given(repetitive("\x00ab"), st.integers(1, 3), st.sampled_from([16, 2**15]))
def test_sorted_buckets_concatenate_to_suffix_array(text, step, bucket_size):
    data = text.encode()
    starts = np.arange(0, len(data), step)
    buckets = suffixes.sorted_buckets(
        np.frombuffer(data, np.uint8), starts, bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        starts, key=lambda start: data[start:]
    )


@pytest.mark.parametrize(
    ("method", "gap"), [(WORD_METHOD, " "), (BYTE_METHOD, "")], ids=["word", "byte"]
)
@settings(database=None, deadline=None, max_examples=200)
@given(repetitive("abcde"), st.sampled_from([1, 2, 7, 20, 50]))
def test_equal_windows_have_equal_anchors_and_ids(method, gap, text, length):
    text = text.ljust(length, "f")
    units = method.units(pa.array([gap.join(text)]))
    starts = np.arange(len(text) - length + 1)
    change_points, anchor_keys = method.anchors(units, length)
    anchors = anchor_keys[np.searchsorted(change_points, starts, "right") - 1]
    window_ids = method.number_windows(units, starts, length)
    contents = [text[start : start + length] for start in starts]
    assert (
        len(set(zip(contents, anchors, window_ids)))
        == len(set(contents))
        == len(set(window_ids))
    )


def test_anchor_density_is_low():
    text = pa.array([" ".join(prose(20_000, 0))])
    for method, max_density in ((WORD_METHOD, 1 / 5), (BYTE_METHOD, 1 / 30)):
        units = method.units(text)
        assert (
            len(method.anchors(units, method.length)[0])
            < max_density * units.bounds[-1]
        )


def simulate_exchange(method, batches, n_routes):
    """Run the exchange kernels in sequence, replacing shuffles with local grouping and sorting."""
    rows = [
        [{"doc_id": i, "text": t, "text_hash": crc32(utf8(t))} for i, t in b]
        for b in batches
    ]
    buckets = defaultdict(list)
    ranges_by_id = defaultdict(list)
    for packed in windows.pack_stretches(
        method, 7, map(pa.RecordBatch.from_pylist, rows)
    ):
        for row in packed.to_pylist():
            buckets[row["bucket"]].append(row)
    for bucket in buckets.values():
        for shared_range in windows.shared_stretches(
            pa.Table.from_pylist(bucket)
        ).to_pylist():
            ranges_by_id[shared_range.pop("doc_id")].append(
                shared_range | {"n_routes": n_routes}
            )
    texts = dict(chain(*batches))
    candidates = [
        {"doc_id": i, "text": texts[i], "stretches": ranges_by_id[i]}
        for i in ranges_by_id
    ]
    if not candidates:
        return []
    segments = windows.cut_segments(method, [pa.RecordBatch.from_pylist(candidates)])
    sorted_batches = pa.Table.from_batches(segments).sort_by("route").to_batches(5)
    return pa.Table.from_batches(
        windows.repeated_spans(method, sorted_batches)
    ).to_pylist()


@pytest.mark.parametrize(
    ("method", "gap"), [(WORD_METHOD, " "), (BYTE_METHOD, "")], ids=["word", "byte"]
)
@pytest.mark.parametrize("seed", range(20))
def test_exchange_finds_all_duplicates_regardless_of_batching(
    method, gap, seed, monkeypatch
):
    monkeypatch.setattr(windows, "_WINDOWS_AT_ONCE", 10 + 20 * seed)
    rng = random.Random(seed)
    method = method._replace(length=20)
    snippets = [
        "".join(rng.choices("abcdefgh", k=rng.randrange(1, 40))) for _ in range(6)
    ]
    texts = ["".join(rng.choices(snippets, k=2)) for _ in range(5)]
    rows = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(9), 9)]
    batches = [
        [(doc_id, gap.join(text)) for doc_id, text in rows[n::3]] for n in range(3)
    ]
    removed_positions = defaultdict(set)
    for span in simulate_exchange(method, batches, n_routes=1 + seed % 3):
        removed_positions[span["doc_id"]].update(range(span["start"], span["end"]))
    expected = flag_duplicate_units(rows, utf8, 20)
    for canonical_id in {
        text: doc_id for doc_id, text in sorted(rows, reverse=True)
    }.values():
        assert removed_positions[canonical_id] == set(
            np.flatnonzero(expected[canonical_id])
        )


def test_route_can_span_multiple_batches():
    segment = " ".join(prose(22, 0)).encode()
    rows = [
        {"route": 1, "doc_id": doc_id, "first": 5, "n_windows": 3, "segment": segment}
        for doc_id in (4, 9, 2, 7)
    ]
    batches = (pa.RecordBatch.from_pylist([row]) for row in rows)
    spans = pa.Table.from_batches(
        windows.repeated_spans(WORD_METHOD, batches)
    ).to_pylist()
    assert {tuple(span.values()) for span in spans} == {
        (4, 5, 27),
        (9, 5, 27),
        (7, 5, 27),
    }


@pytest.fixture(params=[2048, 2], ids=["ordinary", "all hot"])
def route_size(request, spark):
    """Yield a typical route size, or one that forces hot keys, with tiny batches and no broadcasts."""
    stress_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    }
    with session_settings(spark, stress_conf if request.param == 2 else {}):
        yield request.param


def test_removes_repeated_passages_from_edge_case_texts(spark, route_size):
    rows = [*make_edge_case_corpus(), make_edge_case_corpus()[20]]
    expected_flags = flag_duplicate_units(rows, words, 20)
    actual = remove_repeated_passages(
        make_edge_case_documents_df(spark, rows), route_size=route_size
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, n_words, n_removed, spans, text in actual:
        flags = expected_flags[doc_id]
        original = dict(rows)[doc_id]
        assert (n_words, n_removed, spans) == (
            len(flags),
            sum(flags),
            find_true_runs(flags),
        )
        assert words(text) == tuple(drop_removed_units(words(original), flags))
        assert any(flags) or text == (original or "")


def test_removes_repeated_bytes_from_edge_case_texts(spark, route_size):
    rows = [*make_edge_case_corpus(), make_edge_case_corpus()[20], (777, "=" * 10_000)]
    expected_flags = flag_duplicate_units(rows, utf8, 100)
    actual = remove_repeated_bytes(
        make_edge_case_documents_df(spark, rows), route_size=route_size
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, n_bytes, n_removed, spans, remaining_bytes in actual:
        flags = expected_flags[doc_id]
        assert (n_bytes, n_removed, spans) == (
            len(flags),
            sum(flags),
            find_true_runs(flags),
        )
        assert remaining_bytes == bytes(
            drop_removed_units(utf8(dict(rows)[doc_id]), flags)
        )


def test_repeated_passages_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.REPEATED_PASSAGES)
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_repeated_bytes_query_matches_brute_force_and_reuses_shuffle(
    spark, tiny_dir, without_broadcasts
):
    rows = read_texts(tiny_dir)
    expected = []
    for (doc_id, text), flags in zip(
        rows, flag_duplicate_units(rows, utf8, 100).values(), strict=True
    ):
        digest = hashlib.sha256(
            bytes(drop_removed_units(utf8(text), flags))
        ).hexdigest()
        expected.append(
            (doc_id, len(flags), sum(flags), len(find_true_runs(flags)), digest)
        )
    result_df = queries.repeated_bytes(spark, tiny_dir)
    assert sorted(result_df.collect()) == expected
    assert "ReusedExchange" in get_final_plan(result_df)


def make_lines(n_lines, seed):
    return [" ".join(prose(8, 1000 * seed + line_no)) for line_no in range(n_lines)]


def test_removes_duplicate_block_at_any_offset(spark):
    block = make_lines(40, 0)
    rows = [
        (n, "\n".join(make_lines(n, n) + block + make_lines(3, 50 + n)))
        for n in range(1, 9)
    ]
    first_row, *later_rows = sorted(
        remove_repeated_chunks(make_documents_df(spark, rows)).collect()
    )
    assert (first_row.n_removed, first_row.text) == (0, rows[0][1])
    for row in later_rows:
        assert row.n_removed == 40
        unique_lines = [
            line for line in dict(rows)[row.doc_id].split("\n") if line not in block
        ]
        assert [
            line for line in row.text.split("\n") if line not in block
        ] == unique_lines


def test_deduplicates_runs_of_identical_lines_of_any_length(spark):
    rows = [(1, "same line\n" * 100), (2, "same line\n" * 120)]
    result = to_sorted_pandas(
        remove_repeated_chunks(make_documents_df(spark, rows)), "doc_id"
    )
    assert result.text.tolist() == ["same line\n" * 3, ""]


@pytest.mark.parametrize(
    ("period", "window", "radius"), [(1, 2, 1), (1, 1, 3), (2, 3, 2)]
)
def test_chunks_are_short_and_contiguous_across_periodic_runs(
    spark, period, window, radius
):
    lines_by_id = {
        n: make_lines(n, n)
        + make_lines(period, 0) * (60 + n)
        + make_lines(n % 4, 50 + n)
        for n in range(12)
    }
    docs_df = make_documents_df(
        spark, [(n, "\n".join(lines)) for n, lines in lines_by_id.items()]
    )
    chunks = to_sorted_pandas(chunk_lines(docs_df, window, radius)).sort_values("start")
    assert (chunks.end - chunks.start).between(radius + 1, 25).all()
    for n, lines in lines_by_id.items():
        doc_chunks = chunks[chunks.doc_id == n]
        assert [*doc_chunks.start, len(lines)] == [0, *doc_chunks.end]


def make_texts_with_duplicate_blocks(n_blocks, block_length):
    """Build pairs of documents that share a block surrounded by unique lines.

    The first occurrence of each block is in the document with the even ID.
    """
    doc_lines = (
        [f"{n} above {i}" for i in range(3 + n % 5)]
        + [f"{n // 2} of {block_length}: {i}" for i in range(block_length)]
        + [f"{n} below {i}" for i in range(4)]
        for n in range(2 * n_blocks * block_length, 2 * n_blocks * (block_length + 1))
    )
    return list(enumerate(map("\n".join, doc_lines), start=2 * n_blocks * block_length))


def test_recall_exceeds_90_percent_for_blocks_of_ten_or_more_lines(spark):
    rows = [
        row
        for block_length in (10, 20)
        for row in make_texts_with_duplicate_blocks(2_000, block_length)
    ]
    result = to_sorted_pandas(remove_repeated_chunks(make_documents_df(spark, rows)))
    block_length = result.doc_id // 4_000
    removal_rate = (
        (result.n_removed / block_length)
        .groupby([result.doc_id % 2, block_length])
        .mean()
    )
    assert removal_rate[0].tolist() == [0, 0]
    assert 0.9 < removal_rate[1, 10] < 0.995 < removal_rate[1, 20] <= 1


def test_removes_exactly_duplicate_chunks_and_matching_adjacent_lines(
    spark, small_or_large
):
    rng = random.Random(0)
    rows = [
        *make_edge_case_corpus(),
        (600, "a\r\n\r\nb"),
        (601, "\na\r\n\r\nb\n"),
        (602, "a\nb"),
    ]
    rows += [(700 + n, "\n".join(rng.choices("abcdef", k=n))) for n in range(60)]
    rows += make_texts_with_duplicate_blocks(100, 6)
    expected = remove_duplicate_chunks(rows)
    assert (expected[601], expected[602]) == ((2, 2, "\n"), (2, 0, "a\nb"))
    result_df = remove_repeated_chunks(
        make_edge_case_documents_df(spark, [*rows, rows[20], rows[-1]])
    ).drop("spans")
    doc_ids = sorted(doc_id for doc_id, _ in [*rows, rows[20], rows[-1]])
    assert sorted(result_df.collect()) == [
        (doc_id, *expected[doc_id]) for doc_id in doc_ids
    ]


def test_repeated_line_chunks_query_matches_brute_force(spark, sample_dir):
    actual = queries.repeated_line_chunks(spark, sample_dir).drop("n_spans").collect()
    assert {row[0]: row[1:] for row in actual} == remove_duplicate_chunks(
        read_texts(sample_dir)
    )


def test_keeps_distinct_chunks_on_fingerprint_collision(
    spark, small_or_large, monkeypatch
):
    def chunk_lines_with_collisions(*args):
        return chunk_lines(*args).withColumn("fingerprint", lit(0))

    monkeypatch.setattr(line_dedup, "chunk_lines", chunk_lines_with_collisions)
    rows = list(enumerate(["a\nb", "c\nd", "a\nb", "c\nd", "e\nf"]))
    result = to_sorted_pandas(
        remove_repeated_chunks(make_documents_df(spark, rows)), "doc_id"
    )
    assert result.text.tolist() == ["a\nb", "c\nd", "", "", "e\nf"]


@pytest.mark.parametrize(
    "remove", [remove_repeated_passages, remove_repeated_bytes, remove_repeated_chunks]
)
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [
            (0, "\n".join(make_lines(30, 0))),
            (1, "\n".join(make_lines(31, 0))),
            (1, "short"),
        ],
    ],
    ids=["no rows", "only null", "two texts under one id"],
)
def test_preserves_row_count_for_degenerate_inputs(spark, remove, rows):
    assert len(to_sorted_pandas(remove(make_documents_df(spark, rows)))) == len(rows)
