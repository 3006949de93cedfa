"""An interpolated, modified Kneser-Ney model of word n-grams (Chen and Goodman, 1999).

Counts for all orders are stored in a sharded table keyed by 64-bit word hashes, so the vocabulary
size is unbounded. Texts are scored by joining their n-grams to those shards as compressed lookup
requests. Only a few aggregates, needed for the discounts, are collected to the driver.

The model is cross-fitted. Texts are split into two folds by hash, each fold has its own counts,
and a text is scored against the other fold. This avoids leakage for training texts and their
duplicates, so all perplexities can be compared against the same threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when, xxhash64

from starsift.functions.hashing import hash_bucket_sql
from starsift.functions.literals import format_in_list
from starsift.llm.corpus import store, select_texts
from starsift.llm.kernels import ngrams
from starsift.plans.scratch import release
from starsift.plans.sizing import core_count, estimate_size_in_bytes

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_TRAINING_WORDS_PER_SHARD = 10**6
_LOAD_SAMPLE_STRIDE = 50
_SHUFFLE_BYTES_PER_WORD = 12
_MIN_BYTES_PER_TURN = 2**25


@dataclass(frozen=True)
class KneserNey:
    layout: ngrams.NgramLayout
    smoothing: ngrams.SmoothingParams
    # The materialized n-gram and unigram count tables for each fold.
    counts: list[tuple[DataFrame, DataFrame]]

    def perplexities(
        self, docs: DataFrame, words_per_task: int = 2**24, disk_share: float = 0.5
    ) -> DataFrame:
        """Materialize `doc_id`, `lang`, `digest`, `n_words`, `repetition`, `n_unknown` and `perplexity`.

        `digest` is a hash of the row's text, `repetition` measures how often the text repeats its
        own n-grams, and `perplexity` is per word. The end of the text counts as a word. A text
        without words has a null perplexity. To handle skew, each shard is replicated to as many
        tasks as its load requires, so even a word that precedes a third of all words is supported.

        Lookup requests are larger than their texts, so scoring runs in enough passes to keep each
        pass's requests within `disk_share` times the size of `docs`. Each pass frees its shuffle data.
        """
        texts = _with_folds(select_texts(docs, col("lang").cast("string"))).withColumns(
            {"digest": xxhash64("text"), "fold": (col("fold") + 1) % ngrams.N_FOLDS}
        )
        loads = self._estimate_loads(texts)
        shuffle_budget = max(
            _MIN_BYTES_PER_TURN, disk_share * estimate_size_in_bytes(docs)
        )
        n_passes = 1 + int(
            sum(loads) * _SHUFFLE_BYTES_PER_WORD / ngrams.N_FOLDS / shuffle_budget
        )
        partitions_per_shard = (
            1 + load // (n_passes * words_per_task) for load in loads
        )
        partition_offsets = list(accumulate(partitions_per_shard, initial=0))
        scored_dfs = (
            self._score(
                texts.filter(
                    f"{hash_bucket_sql('doc_id', n_passes)} = {pass_index} AND fold = {fold}"
                ),
                shards.union(unigrams),
                partition_offsets,
            )
            for fold, (shards, unigrams) in enumerate(self.counts)
            for pass_index in range(n_passes)
        )
        return reduce(lambda a, b: a.union(b), map(store, scored_dfs))

    def release(self) -> None:
        """Release the count tables. Previously materialized perplexities remain readable."""
        release(*chain(*self.counts))

    def _score(
        self, texts: DataFrame, counts: DataFrame, partition_offsets: list[int]
    ) -> DataFrame:
        # Sort so that a retried task produces the same blocks.
        lookup_requests = texts.sortWithinPartitions("doc_id").mapInArrow(
            partial(ngrams.ask_shards, self.layout, partition_offsets),
            ngrams.LOOKUP_REQUESTS_SCHEMA,
        )
        offsets_sql = f"CAST(array({format_in_list(partition_offsets)}) AS array<int>)"
        partition_sql = f"explode(sequence({offsets_sql}[shard], {offsets_sql}[shard + 1] - 1)) AS tile"
        block_sql = f"bigint(if(grams IS NULL, {ngrams.UNIGRAMS_ROW}, {ngrams.NGRAMS_ROW})) AS block"
        cross_entropy = expr("-log_probability / (n_words + 1)")
        return (
            counts.selectExpr(partition_sql, block_sql, "words", "grams", "counts")
            .union(lookup_requests)
            .repartitionById(partition_offsets[-1], "tile")
            .sortWithinPartitions("tile", "block")
            .mapInArrow(
                partial(ngrams.answer_parcels, self.layout, self.smoothing),
                ngrams.LOOKUP_RESPONSES_SCHEMA,
            )
            .groupBy("block")
            .applyInArrow(ngrams.total_answers, ngrams.SCORES_SCHEMA)
            .withColumn("perplexity", when(col("n_words") > 0, exp(cross_entropy)))
            .drop("log_probability")
        )

    def _estimate_loads(self, texts: DataFrame) -> list[int]:
        """Estimate n-gram lookups per shard from a sample. Errors only affect load balancing."""
        sample = texts.filter(f"{hash_bucket_sql('doc_id', _LOAD_SAMPLE_STRIDE)} = 0")
        loads = _count_shard_loads(sample, self.layout.n_shards)
        return [
            loads.get(shard, 0) * _LOAD_SAMPLE_STRIDE
            for shard in range(self.layout.n_shards)
        ]


def train_kneser_ney(docs: DataFrame, order: int = 3) -> KneserNey:
    """Train a model by counting the n-grams of all texts in `docs`, one fold at a time.

    Rare words are not pruned. With no training text, all words are equally likely.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = _with_folds(select_texts(docs))
    required_shards = _count_shard_loads(texts, 1).get(0, 0) / _TRAINING_WORDS_PER_SHARD
    n_shards = min(max(required_shards, core_count(docs.sparkSession)), 2**15)
    # Round up to a multiple of the fold count, so each shard holds counts for only one fold.
    layout = ngrams.NgramLayout(
        order, ngrams.N_FOLDS * math.ceil(n_shards / ngrams.N_FOLDS)
    )
    counts = [
        _count_ngrams(layout, texts.filter(f"fold = {fold}"))
        for fold in range(ngrams.N_FOLDS)
    ]
    all_counts = reduce(lambda a, b: a.union(b), chain(*counts))
    return KneserNey(layout, _estimate_smoothing(layout, all_counts), counts)


def _count_ngrams(
    layout: ngrams.NgramLayout, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return ngrams.merge_counts(layout, partial_counts)

    def pack_unigrams(rows: pa.Table) -> pa.Table:
        return ngrams.pack_unigrams(layout, rows)

    shards = store(
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(partial(ngrams.count_ngrams, layout), ngrams.COUNTS_SCHEMA)
        .repartitionById(layout.n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_counts, ngrams.SHARDS_SCHEMA)
    )
    # Each word has at most one row per shard, so frequent words don't skew the window.
    unigrams = store(
        shards.mapInArrow(
            partial(ngrams.count_continuations, layout), ngrams.CONTINUATIONS_SCHEMA
        )
        .withColumn("count", F.sum("count").over(Window.partitionBy("word")))
        .groupBy("shard")
        .applyInArrow(pack_unigrams, ngrams.SHARDS_SCHEMA)
    )
    return shards, unigrams


def _with_folds(texts: DataFrame) -> DataFrame:
    return texts.withColumn("fold", expr(hash_bucket_sql("text", ngrams.N_FOLDS)))


def _count_shard_loads(texts: DataFrame, n_shards: int) -> dict[int, int]:
    loads = texts.mapInArrow(
        partial(ngrams.shard_loads, n_shards), "shard bigint, load bigint"
    )
    return dict(loads.groupBy("shard").sum("load").collect())


def _estimate_smoothing(
    layout: ngrams.NgramLayout, shards: DataFrame
) -> ngrams.SmoothingParams:
    """Estimate smoothing, spreading the discounted unigram mass evenly over known and unknown words."""
    tally_sums = (
        shards.selectExpr("posexplode(tallies)")
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
    )
    positions, sums = tally_sums.toArrow().columns
    tallies = np.zeros((ngrams.N_FOLDS, layout.order, ngrams.N_TALLIES))
    tallies.flat[positions.to_numpy()] = sums.to_numpy()
    discounts = np.apply_along_axis(
        estimate_discounts, 2, tallies[..., : ngrams.N_TALLIED_COUNTS]
    )
    n_with_count = tallies[:, 0, :-1]
    totals = tallies[:, 0, -1]
    discounted_mass = (
        n_with_count * discounts[:, 0, np.minimum(np.arange(1, ngrams.N_TALLIES), 3)]
    )
    backoff_weights = np.divide(
        discounted_mass.sum(axis=1), totals, out=np.ones(len(totals)), where=totals > 0
    )
    floors = backoff_weights / (n_with_count.sum(axis=1) + ngrams.ASSUMED_VOCAB_SIZE)
    return ngrams.SmoothingParams(discounts, totals, floors)


def estimate_discounts(n_with_count: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    if n_with_count.min() > 0:
        count = np.arange(1, 4)
        scale = n_with_count[0] / (n_with_count[0] + 2 * n_with_count[1])
        discounts = count - (count + 1) * scale * n_with_count[1:] / n_with_count[:-1]
        if discounts.min() > 0:
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)
