"""Mix sources according to target weights, with a cap on the number of epochs per source.

Only DataFrame functions are used, and both documents and sources stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from starsift.functions.literals import double
from starsift.llm.corpus import WORD_PATTERN, store, select_texts
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import with_global_row_number, with_running_total

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size`.
SourceWeightFn = Callable[[DataFrame], DataFrame]

# Null-safe join key that keeps the null source distinct from all others.
_SOURCE_KEY = "ifnull(concat('=', source), '')"


def named_weights(weights: Mapping[str, float], others: float = 0) -> SourceWeightFn:
    """Weight sources by name. Unlisted sources, including null, default to `others`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source") == name, float(value)) for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(others))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = f"array({', '.join(map(double, weights))})[int((place - 1) % {len(weights)})]"
        numbered = with_global_row_number(sources, [asc_nulls_last("source")], "place")
        return numbered.withColumn("weight", expr(weight)).drop("place")

    return add_weights


def allocate_capped_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`, splitting `budget_ratio` times the total size by `weight`.

    Uses water-filling: a source that would exceed `max_epochs` times its `source_size` is capped,
    and the excess is redistributed to the others until none exceeds its cap. Each iteration runs
    one aggregation. If the budget exceeds the sum of the caps, every source gets its cap. A source
    with a null or non-positive weight gets a target of 0.
    """
    cap = f"{double(max_epochs)} * source_size"
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter("weight > 0")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = f"{double(level)} * weight > {cap}"
        n_capped, capped_total, uncapped_weight = weighted.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped:
            target = f"if(weight > 0, least({double(level)} * weight, {cap}), 0D)"
            return sources.withColumn("target", expr(target))
        prev_n_capped = n_capped
        level = (
            max(level, (budget - capped_total) / uncapped_weight)
            if uncapped_weight
            else float("inf")
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    budget_ratio: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's `copies` for a mix of `budget_ratio` times the corpus word count.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies`,
    and the number of words `taken`. Every document gets one copy per full epoch of its source. For
    the partial epoch, documents are ordered by a seeded hash and selected while they fit, then the
    one that best fills the remaining gap is added. Each source is therefore within half a document
    of its target, and the result is deterministic regardless of input partitioning.

    Null or empty text has size 0 and gets only the full epochs. Texts are never truncated. Null is
    treated as a regular source. Duplicate rows are counted and returned separately, and ties are
    broken by the smaller id. Rows with a null id and extra columns are ignored. Empty input
    produces empty output.
    """
    if budget_ratio < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    size = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    key = expr(_SOURCE_KEY).alias("key")
    sizes = select_texts(docs, col("source").cast("string")).select(
        "doc_id", "source", key, size
    )
    sizes = store(sizes)
    sources = store(
        sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_running_total(
        store(weight_fn(sources)), ["key"], col("source_size"), "end"
    )
    allocations = store(
        allocate_capped_targets(store(sources), budget_ratio, max_epochs)
        .withColumn("epochs", expr("ifnull(floor(try_divide(target, source_size)), 0)"))
        .selectExpr(
            "key",
            "source_size",
            "target",
            "epochs",
            "end - source_size AS queue_start",
            "target - epochs * source_size AS remainder",
        )
    )

    # All sources share one range-partitioned ordering, which also splits up a skewed source.
    hashed = sizes.withColumn("ticket", xxhash64("doc_id", lit(seed)))
    ordered = with_running_total(
        hashed, ["key", "ticket", "doc_id", "size"], col("size"), "end"
    )
    fits_remainder = "size > 0 AND end - queue_start <= remainder"
    ordered = store(
        lookup_join(ordered, allocations, "key").withColumn(
            "fits", expr(fits_remainder)
        )
    )
    has_extra_copy = "fits OR (size > 0 AND end <=> closing_end)"
    return (
        lookup_join(ordered, _find_target_cutoffs(ordered), "key")
        .withColumn("copies", expr(f"epochs + int({has_extra_copy})"))
        .withColumn("taken", expr("copies * size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def _find_target_cutoffs(ordered: DataFrame) -> DataFrame:
    """Return, per source, the end offset of the document that brings it closest to its target."""
    gap = expr("max(remainder) - sum(if(fits, size, 0))").alias("gap")
    return store(
        lookup_join(
            ordered.filter("NOT fits AND size > 0"),
            store(ordered.groupBy("key").agg(gap)),
            "key",
        )
        .filter("size < 2 * gap")
        .groupBy("key")
        .agg(expr("min(struct(abs(size - gap), end)).end").alias("closing_end"))
    )
