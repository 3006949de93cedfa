"""Sample documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed n-grams. A document's weight measures how much more
likely its n-grams are in the target. Taking the top weights after adding Gumbel noise gives a
weighted sample without replacement. Texts are scanned twice and never shuffled. Logarithms are
stored as integer thousandths, so sums do not depend on partitioning.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
    xxhash64,
)

from starsift.llm.corpus import store, select_texts
from starsift.llm.kernels import features as kernel
from starsift.llm.kernels.features import HashedNgramConfig
from starsift.llm.selection import filter_by_ids
from starsift.plans.ordering import with_global_row_number
from starsift.plans.scratch import release
from starsift.sources import files

LOG_SCALE = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios (`gains`) of target to raw corpus probability, one per bucket of `features`."""

    features: HashedNgramConfig
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_features` and `weight`, the floored mean log ratio."""
        weight_fn = partial(kernel.weigh, self.features, self.gains)
        return select_texts(docs).mapInArrow(weight_fn, kernel.WEIGHTS_SCHEMA)

    def draw(
        self,
        docs: DataFrame,
        fraction: float = 0.25,
        min_words: int = 20,
        seed: int = 7,
    ) -> DataFrame:
        """Sample like `importance_resample` in one scan, e.g. on a later part of the same crawl."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"the fraction must be from 0 to 1, but is {fraction}")
        scored = store(
            self.weigh(docs).withColumn("score", col("weight") + _gumbel_noise(seed))
        )
        is_short = col("n_words") < min_words
        sample_size = int(Fraction(str(fraction)) * scored.filter(~is_short).count())
        ranked = with_global_row_number(
            scored, [is_short, desc("score"), "doc_id", "n_features"], "rank"
        )
        release(scored)
        return ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {"features": self.features._asdict(), "gains": self.gains.tolist()}
        files.write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportanceModel:
        payload = json.loads(files.read_text(spark, path))
        return cls(
            HashedNgramConfig(**payload["features"]),
            np.array(payload["gains"], np.int64),
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramConfig = HashedNgramConfig(),
) -> ImportanceModel:
    """Fit a model on feature counts of `docs` and every `target` text, with add-one smoothing."""
    if min(features) < 1:
        raise ValueError(
            f"there must be at least one word per run and one bucket: {features}"
        )
    target_docs = target.select(xxhash64("text").alias("doc_id"), "text")
    raw_counts, target_counts = (
        1.0 + _bucket_counts(df, features) for df in (docs, target_docs)
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(LOG_SCALE * np.log(ratios)).astype(np.int64)
    )


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramConfig = HashedNgramConfig(),
) -> DataFrame:
    """Sample `fraction` of the documents with at least `min_words` words, to resemble `target`.

    The sample size is rounded down. For each row, returns `doc_id`, `n_words`, `n_features`,
    `weight`, the noisy `score`, and the one-based `rank` in the sample, or null if not sampled.
    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters.

    Null or empty text has no features and a weight of 0. Texts are never truncated. Ties are broken
    by the smaller id. Duplicate rows are all counted, share a score and get consecutive ranks. An
    empty target is treated as uniform over the buckets. Rows with a null id and extra columns are
    ignored. Empty input produces empty output.
    """
    return fit_importance(docs, target, features).draw(docs, fraction, min_words, seed)


def select_sampled_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the full rows of `docs` whose id has a `rank`, including all rows sharing that id."""
    return filter_by_ids(docs, ranked.filter("rank IS NOT NULL"))


def _bucket_counts(docs: DataFrame, features: HashedNgramConfig) -> np.ndarray:
    texts = select_texts(docs).select("text")
    partial_counts = texts.mapInArrow(
        partial(kernel.count_buckets, features), kernel.COUNTS_SCHEMA
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(features.n_buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws(":", lit(seed), "doc_id"), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-LOG_SCALE * ln(-ln(uniform)))
