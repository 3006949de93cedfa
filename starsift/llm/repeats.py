"""Shuffle strategy shared by both substring deduplicators, which compares only candidate text.

Shuffling every window would move many times the size of the corpus. Instead:

1. Each window selects an *anchor* within itself based only on its content, so equal windows select
   equal anchors. Consecutive windows with the same anchor form a *run* (`stretches` in the schema).
2. Runs with a unique anchor cannot be duplicates and are filtered out. This covers most text.
3. The text of the remaining runs, their *segments*, is partitioned by anchor and compared exactly.

Hashes only select candidates, so a collision adds work but cannot remove text. The exception is a
document with the same SHA-256 as an earlier one: it is a full duplicate and skips these steps.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, struct, xxhash64

from starsift.llm.corpus import store, select_texts
from starsift.llm.kernels import spans, windows
from starsift.plans.joins import lookup_join
from starsift.plans.sizing import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 2**23
_FULL_TEXT_SPAN = f"array(named_struct('start', 0L, 'end', {2**31}L))"


def remove_duplicate_spans(
    docs: DataFrame, method: windows.Method, route_size: int
) -> DataFrame:
    """Remove every unit covered by a window that also occurs earlier in the corpus.

    Returns `doc_id`, `n_units`, `n_removed`, the removed `spans` and the `kept` bytes. To limit
    skew, an anchor whose segments total more than `route_size` window lengths is split across
    several partition keys (`route`).
    """
    texts = select_texts(docs)
    digests = store(
        texts.selectExpr(
            "doc_id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS size"
        )
    )
    n_bytes = digests.agg(F.sum("size")).first()[0] or 0
    candidate_runs = _find_candidate_spans(texts, method, n_bytes)
    n_routes = expr(
        f"ceil(sum(n_windows + {method.length}) / {route_size * method.length})"
    )
    hot_anchors = store(
        candidate_runs.groupBy("anchor")
        .agg(n_routes.alias("n_routes"))
        .filter("n_routes > 1")
    )
    run_struct = expr(
        "struct(anchor, first, n_windows, ifnull(n_routes, 1) AS n_routes)"
    )
    candidates = (
        lookup_join(candidate_runs, hot_anchors, "anchor")
        .groupBy("doc_id")
        .agg(collect_list(run_struct).alias("stretches"))
    )

    # Both joins below reuse the same shuffle of the texts. Sorting keeps the batches, and therefore
    # the duplicates resolved within each batch, deterministic across task retries.
    duplicate_spans = (
        texts.join(candidates, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(windows.cut_segments, method), windows.SEGMENTS_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(windows.repeated_spans, method), windows.SPANS_SCHEMA)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    originals = (
        originals.select("doc_id").distinct().withColumn("is_original", lit(True))
    )
    return (
        texts.join(duplicate_spans, "doc_id", "left")
        .join(originals, "doc_id", "left")
        .selectExpr(
            "doc_id", "text", f"if(is_original, spans, {_FULL_TEXT_SPAN}) AS spans"
        )
        .mapInArrow(
            partial(spans.remove_spans, method.units, method.length),
            spans.TRIMMED_SCHEMA,
        )
    )


def _find_candidate_spans(
    texts: DataFrame, method: windows.Method, n_bytes: int
) -> DataFrame:
    n_buckets = max(
        4 * get_shuffle_partitions(texts.sparkSession),
        math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    return store(
        texts.withColumn("text_hash", xxhash64("text"))
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(windows.pack_stretches, method, n_buckets),
            windows.PACKED_RUNS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(windows.shared_stretches, windows.ANCHOR_RUNS_SCHEMA)
    )
