"""Deterministic seeded sampling, independent of row order and partitioning.

Each row gets a sampling key (`ticket`), a seeded hash of its values. A stratified sample takes the
lowest keys in each stratum, so once the cutoffs are known, membership is a plain column expression.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from starsift.functions.literals import double, format_in_list
from starsift.functions.ratings import RATING_COLUMNS
from starsift.operators.quantiles import exact_quantiles
from starsift.plans.concurrency import run_concurrently
from starsift.plans.ordering import explode_range
from starsift.plans.scratch import materialize
from starsift.plans.sizing import get_broadcast_threshold, is_small

QUARTILES = (0, 0.25, 0.5, 0.75, 1)
STRATUM_SCHEMA = (
    "stratum int, lower_edge double, upper_edge double, n_ratings bigint, quota bigint"
)

# Star ratings have few values, so counts are collected to the driver; finer scales sort in Spark.
MAX_COLLECTED_VALUES = 1_000
# Larger groups of duplicate rows are numbered across multiple tasks.
MAX_COPIES_PER_TASK = 10_000
# Search margin around a cutoff's expected sampling key, in standard deviations.
_SEARCH_MARGIN = 10
# Bloom filter sizing: bytes per word including its index, and the load for 4% false positives.
_BYTES_PER_WORD = 16
_HASHES_PER_WORD = 8


class Stratum(NamedTuple):
    """Ratings in the interval (`lower_edge`, `upper_edge`]; stratum 0 also includes the minimum."""

    stratum: int
    lower_edge: float
    upper_edge: float
    n_ratings: int
    quota: int


def plan_strata(ratings: DataFrame, fraction: float = 0.1) -> list[Stratum]:
    """Split ratings into strata at their distinct quartiles, with quotas of ceil(`fraction` * n)."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    value_counts = sorted(
        ratings.groupBy("rating").count().take(MAX_COLLECTED_VALUES + 1)
    )
    if not value_counts:
        return []
    if len(value_counts) <= MAX_COLLECTED_VALUES:
        edges = sorted(set(_quartiles_from_counts(value_counts)))
        sizes = Counter()
        for rating, count in value_counts:
            sizes[bisect_left(edges[1:-1], rating)] += count
    else:
        edges = sorted(set(exact_quantiles(ratings, "rating", QUARTILES)[()]))
        strata = ratings.selectExpr(
            f"{_stratum_expr_from_edges(edges[1:-1])} AS stratum"
        )
        sizes = Counter(dict(strata.groupBy("stratum").count().collect()))
    # Use exact arithmetic: in floating point, 7% of 100 would round up to 8.
    exact_fraction = Fraction(str(fraction))
    bounds = pairwise(edges if len(edges) > 1 else edges * 2)
    return [
        Stratum(i, lower, upper, sizes[i], math.ceil(sizes[i] * exact_fraction))
        for i, (lower, upper) in enumerate(bounds)
    ]


def with_copy_number(ratings: DataFrame) -> DataFrame:
    """Return the four rating columns plus a `copy_no` that distinguishes duplicate rows.

    Duplicates are detected by shuffling one hash per row. If the duplicate hashes, or a Bloom
    filter of them, are small enough to broadcast, the remaining rows are not shuffled. Otherwise
    all rows are grouped and materialized once, to avoid repeating a shuffle join on every pass.
    """
    ratings = ratings.select(*RATING_COLUMNS)
    hashed = ratings.withColumn("row_hash", xxhash64(*RATING_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("row_hash").count().filter("count > 1").drop("count")
    )
    n_words = get_broadcast_threshold(ratings.sparkSession) // _BYTES_PER_WORD
    if is_small(duplicate_hashes):
        join_types = ("left_anti", "left_semi")
        splits = [
            hashed.join(broadcast(duplicate_hashes), "row_hash", how)
            for how in join_types
        ]
    elif n_words > 0 and duplicate_hashes.count() <= n_words * _HASHES_PER_WORD:
        splits = _split_by_bloom_filter(hashed, duplicate_hashes, n_words)
    else:
        return number_duplicate_rows(ratings)
    unique_rows, candidates = (split.select(*RATING_COLUMNS) for split in splits)
    return unique_rows.selectExpr("*", "1L AS copy_no").union(
        number_duplicate_rows(candidates)
    )


def _split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, n_words: int
) -> list[DataFrame]:
    """Split `rows` into those whose `row_hash` is definitely not in `hashes` and possible matches.

    Each hash sets three bits in one of `n_words` words, and only the words are broadcast.
    """
    word_index = expr(f"pmod(row_hash, {n_words})").alias("word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(row_hash, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = materialize(
        hashes.groupBy(word_index).agg(expr(f"bit_or({mask}) AS bits"))
    )
    joined = rows.select("*", word_index).join(broadcast(bloom_filter), "word", "left")
    might_contain = expr(f"(({mask}) & ~ifnull(bits, 0L)) = 0")
    return [joined.filter(~might_contain), joined.filter(might_contain)]


def number_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Add a 1-based `copy_no` within each group of identical rows, however large the group."""
    groups = materialize(rows.groupBy(*rows.columns).agg(expr("count(*) AS n_copies")))
    is_hot = col("n_copies") > MAX_COPIES_PER_TASK
    numbered = groups.filter(~is_hot).selectExpr(
        "*", "explode(sequence(1L, n_copies)) AS copy_no"
    )
    hot_groups = groups.filter(is_hot)
    if not hot_groups.isEmpty():
        numbered = numbered.unionByName(
            materialize(explode_range(hot_groups, "n_copies", "copy_no"))
        )
    return numbered.drop("n_copies")


def ticket(seed: int, salt: str) -> str:
    """Return SQL for a uniform 64-bit key per numbered row, independent across seeds and salts."""
    return f"xxhash64(xxhash64('{salt}', {int(seed)}L), copy_no, {', '.join(RATING_COLUMNS)})"


def prepare_stratified_sample(
    ratings: DataFrame, fraction: float
) -> tuple[DataFrame, list[Stratum]]:
    """Run `with_copy_number` and `plan_strata` concurrently and return both results."""
    return run_concurrently(
        ratings.sparkSession,
        lambda: with_copy_number(ratings),
        lambda: plan_strata(ratings, fraction),
    )


def is_sampled(
    population: DataFrame, strata: Sequence[Stratum], seed: int, salt: str = "sample"
) -> Column:
    """Return a predicate selecting exactly each stratum's quota from `with_copy_number` output."""
    key = ticket(seed, salt)
    tie_break = ticket(seed, f"{salt} tie")
    sampling_keys = population.selectExpr(
        f"{_stratum_expr(strata)} AS stratum",
        f"{key} AS _ticket",
        f"{tie_break} AS _tie_break",
    )
    predicate = "false"
    for stratum, cutoff, tie_break_cutoff in reversed(
        _find_sampling_cutoffs(sampling_keys, strata)
    ):
        within_cutoff = f"{key} <= {cutoff}L AND ({key} < {cutoff}L OR {tie_break} <= {tie_break_cutoff}L)"
        predicate = f"if(rating <= {double(strata[stratum].upper_edge)}, {within_cutoff}, {predicate})"
    return expr(predicate)


def stratified_sample(
    ratings: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return every rating with its `stratum` and a `sampled` flag."""
    population, strata = prepare_stratified_sample(ratings, fraction)
    stratum = expr(_stratum_expr(strata))
    sampled = is_sampled(population, strata, seed)
    return population.select(
        *RATING_COLUMNS, stratum.alias("stratum"), sampled.alias("sampled")
    )


def _quartiles_from_counts(value_counts: Sequence[tuple[float, int]]) -> list[float]:
    values, counts = zip(*value_counts, strict=True)
    cum_counts = list(accumulate(counts))
    quartiles = []
    for probability in QUARTILES:
        position = probability * (cum_counts[-1] - 1)
        lower, upper = (
            values[bisect_right(cum_counts, fn(position))]
            for fn in (math.floor, math.ceil)
        )
        quartiles.append(lower + (upper - lower) * (position % 1))
    return quartiles


def _stratum_expr(strata: Sequence[Stratum]) -> str:
    return _stratum_expr_from_edges([stratum.upper_edge for stratum in strata[:-1]])


def _stratum_expr_from_edges(inner_edges: Sequence[float]) -> str:
    return " + ".join(
        ["0", *(f"if(rating > {double(edge)}, 1, 0)" for edge in inner_edges)]
    )


def _find_sampling_cutoffs(
    rows: DataFrame, strata: Sequence[Stratum]
) -> list[tuple[int, int, int]]:
    """Find the largest sampled key of each stratum in one pass, without a full sort.

    Keys are uniform, so all but about sqrt(n) of them fall clearly below or above the cutoff
    (Meng, 2013). Keys below the search range are only counted, and only those within it are ranked.
    """
    if not strata:
        return []
    lower_bounds, upper_bounds = zip(*map(_cutoff_search_bounds, strata), strict=True)
    lower, upper, quota = (
        f"array({format_in_list(values)})[stratum]"
        for values in (
            lower_bounds,
            upper_bounds,
            [stratum.quota for stratum in strata],
        )
    )
    stratum_window = Window.partitionBy("stratum").orderBy("ticket", "tie_break")
    cutoffs = (
        rows.filter(f"_ticket <= {upper}")
        .selectExpr(
            "stratum",
            f"if(_ticket < {lower}, NULL, _ticket) AS ticket",
            f"if(_ticket < {lower}, NULL, _tie_break) AS tie_break",
        )
        .groupBy("stratum", "ticket", "tie_break")
        .count()
        .withColumn("upto", F.sum("count").over(stratum_window))
        .filter(f"upto = {quota} AND ticket IS NOT NULL")
        .select("stratum", "ticket", "tie_break")
        .collect()
    )
    if len(cutoffs) != sum(stratum.quota > 0 for stratum in strata):
        raise RuntimeError(
            "a stratum's tickets are far from uniform; draw with another seed"
        )
    return sorted(cutoffs)


def _cutoff_search_bounds(stratum: Stratum) -> tuple[int, int]:
    margin = math.ceil(_SEARCH_MARGIN * (math.sqrt(stratum.quota) + _SEARCH_MARGIN))
    lower, upper = (
        min(max(rank * 2**64 // max(stratum.n_ratings, 1), 0), 2**64 - 1) - 2**63
        for rank in (stratum.quota - margin, stratum.quota + margin)
    )
    return lower, upper
