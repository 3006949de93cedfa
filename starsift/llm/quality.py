"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    ln,
    median,
    percentile,
    when,
)

from starsift.llm.corpus import store, select_texts
from starsift.llm.kneser_ney import train_kneser_ney
from starsift.llm.selection import filter_by_ids
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release

# Minimum number of trusted texts needed to estimate a language's thresholds reliably.
MIN_TRUSTED_TEXTS = 10
# Maps each metric to its threshold column. A fluent phrase repeated many times has low perplexity,
# so only the repetition metric catches it.
THRESHOLD_COLUMNS = {"perplexity": "threshold", "repetition": "max_repetition"}

_LANGUAGE = "ifnull(lang, '')"


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize the documents that are labelled as high quality and not labelled as toxic.

    A null quality label does not count as trusted.
    """
    trusted_labels = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return store(
        filter_by_ids(select_texts(docs), trusted_labels).hint("rebalance"), "zstd"
    )


def apply_language_thresholds(
    scored: DataFrame,
    quantile: float,
    tolerance: float,
    samples: DataFrame | None = None,
) -> DataFrame:
    """Add per-language `THRESHOLD_COLUMNS` and a `keep` flag to a materialized DataFrame.

    `keep` is true if all metrics are within their thresholds. A threshold is `tolerance` times the
    `quantile` of the language's trusted `samples`, which have `lang`, the metrics and `trusted`. By
    default, every row of `scored` is a trusted sample. For a language with too few trusted samples,
    the threshold is as far above the median of all its samples as the other languages' thresholds
    are above their trusted medians. Metrics are rounded up by at most 0.1%, which bounds the memory
    needed per language.
    """
    if samples is None:
        samples = scored.withColumn("trusted", lit(True))
    result = scored.withColumn("language", expr(_LANGUAGE))
    keep = lit(True)
    for metric in (name for name in THRESHOLD_COLUMNS if name in scored.columns):
        threshold = (tolerance * col("mark")).alias(THRESHOLD_COLUMNS[metric])
        thresholds = _quantiles_by_language(samples, metric, quantile).select(
            "language", threshold
        )
        result = lookup_join(result, thresholds, "language")
        keep &= col(metric) <= col(THRESHOLD_COLUMNS[metric])
    return result.drop("language").withColumn("keep", coalesce(keep, lit(False)))


def _quantiles_by_language(
    samples: DataFrame, metric: str, quantile: float
) -> DataFrame:
    log_bucket = ceil(ln(metric) * 1000)
    trusted_bucket = when(col("trusted"), log_bucket)
    has_enough_trusted = count(trusted_bucket) >= MIN_TRUSTED_TEXTS
    stats = store(
        samples.groupBy(expr(_LANGUAGE).alias("language")).agg(
            when(has_enough_trusted, count(trusted_bucket)).alias("weight"),
            when(has_enough_trusted, percentile(trusted_bucket, quantile)).alias(
                "mark"
            ),
            median(trusted_bucket).alias("trusted_median"),
            median(log_bucket).alias("median"),
        )
    )
    spread = stats.selectExpr(
        "sum(weight * (mark - trusted_median)) / sum(weight)"
    ).first()[0]
    log_quantile = coalesce("mark", col("median") + (spread or 0.0))
    return stats.select("language", exp(log_quantile / 1000).alias("mark"))


def _deduplicate_texts(scored: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Deduplicate texts within each language. A text is `trusted` if any of its copies is."""
    return (
        scored.join(trusted_ids.withColumn("trusted", lit(True)), "doc_id", "left")
        .groupBy(expr(_LANGUAGE).alias("lang"), "digest")
        .agg(
            *(F.max(name).alias(name) for name in THRESHOLD_COLUMNS),
            bool_or("trusted").alias("trusted"),
        )
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 3,
    quantile: float = 0.99,
    tolerance: float = 2.0,
) -> DataFrame:
    """Train a Kneser-Ney model on the documents trusted by `labels`, and classify all documents.

    For each row, returns `doc_id`, `lang`, `n_words`, `repetition`, `n_unknown`, `perplexity`, its
    language's `threshold` and `max_repetition`, and `keep`. Training uses every trusted text in
    full, and scoring never truncates a text. Thresholds are computed from all trusted texts, each
    counted once and scored as held-out data, so duplicated low-quality text cannot skew them.

    Null or empty text has no perplexity and is not kept. Null and empty languages are treated as
    one language. Thresholds are inclusive. Duplicate rows get the same result. Without trusted
    text, all words are equally likely and only length matters. Rows with a null id and extra
    columns are ignored. Empty input produces empty output.
    """
    trusted = select_trusted_texts(docs, labels)
    model = train_kneser_ney(trusted, order)
    trusted_ids = store(trusted.select("doc_id").distinct())
    release(trusted)
    scored = model.perplexities(docs)
    model.release()
    samples = store(_deduplicate_texts(scored, trusted_ids))
    classified = apply_language_thresholds(scored, quantile, tolerance, samples)
    release(trusted_ids, samples)
    return classified.drop("digest")
