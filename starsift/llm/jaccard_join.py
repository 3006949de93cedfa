"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Each tree of the forest (Bawa et al., 2005) is a prefix trie of MinHash labels, stored as a sorted
table. Similar documents share long prefixes. Each document shortens its prefix until the recall
target is met, and documents under the same trie node are then compared exactly. Pairs exist only
as cells of a bounded matrix inside a task, which emits a count and one edge per document.

Pages that share a template collide under the same nodes without being similar. Oversized groups
are therefore first split by prefix filtering on their members' rarest shingles (Chaudhuri et al.,
2006), which similar documents must share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from starsift.llm.components import connected_components
from starsift.llm.corpus import store, select_texts
from starsift.llm.kernels import minhash
from starsift.llm.selection import filter_by_ids
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release, supersede
from starsift.plans.sizing import core_count

_SHINGLES_PER_BLOCK = 400_000
_SHINGLE_BYTES_PER_BUCKET = 2**24


@dataclass(frozen=True)
class LshForest:
    """LSH forest configuration: `n_trees` tries of `depth` digits, and the recall targets.

    A pair exactly at the threshold is found with probability at least `recall`, and a more similar
    pair almost surely. A miss costs more for a document with no candidates at that prefix length,
    because no third document can link it to its cluster transitively. Such a document keeps
    shortening its prefix until it finds a candidate or reaches `lone_recall`.
    """

    n_trees: int = 32
    depth: int = 8
    recall: float = 0.9999
    lone_recall: float = 0.99999
    seed: int = 0

    def prefix_for(self, threshold: float, recall: float) -> int:
        """Return the longest prefix length that achieves `recall` for a pair at `threshold`."""
        for prefix_length in range(self.depth, 0, -1):
            if 1 - (1 - threshold**prefix_length) ** self.n_trees >= recall:
                return prefix_length
        raise ValueError(
            f"{self.n_trees} trees can't reach a recall of {recall} at {threshold}"
        )


def find_near_copies(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    forest: LshForest = LshForest(),
    block_size: int = 512,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns, per row, `doc_id`, `n_links` (the number of other rows it is linked to) and `class_id`
    (the smallest id in its connected component). Shingles are compared by 64-bit hash. Documents
    with identical shingle sets are searched once. All candidates are compared, in blocks of
    `block_size`, so a large group of near-duplicates takes many tasks but loses no links.

    A text shorter than `width` words is a single shingle. Null or empty text has no shingles and
    no links. Texts are shingled without truncation, and the threshold is inclusive. Duplicate rows
    are linked to each other. Rows with a null id and extra columns are ignored. Empty input
    returns an empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be in (0, 1], and width positive")
    texts = select_texts(docs)
    compute_signatures = partial(
        minhash.sign, width, forest.n_trees, forest.depth, forest.seed
    )
    signatures = store(texts.mapInArrow(compute_signatures, minhash.SIGNATURES_SCHEMA))
    distinct_docs = store(
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "labels")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    assignments = _assign_candidate_groups(
        _get_trie_candidates(distinct_docs, threshold, forest), distinct_docs
    )
    if not (
        oversized_groups := _find_oversized_groups(assignments, block_size)
    ).isEmpty():
        with_block_counts = lookup_join(assignments, oversized_groups, "group")
        texts_to_regroup = filter_by_ids(
            texts, with_block_counts.filter("n_blocks IS NOT NULL")
        )
        reassigned = _assign_candidate_groups(
            _get_prefix_filter_candidates(texts_to_regroup, threshold, width),
            distinct_docs,
        )
        unchanged = with_block_counts.filter("n_blocks IS NULL").drop("n_blocks")
        assignments = supersede(
            assignments, unchanged.unionByName(reassigned).distinct()
        )
        release(reassigned)
    verify = partial(minhash.verify_tiles, width, threshold)
    links = store(
        _tiles(assignments, texts, block_size).mapInArrow(verify, minhash.LINKS_SCHEMA)
    )
    release(assignments, oversized_groups)

    roots = connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    clusters = store(
        distinct_docs.join(link_counts, "doc_id", "left")
        .join(roots, "doc_id", "left")
        .selectExpr(
            "set_digest",
            "ifnull(root, doc_id) AS root",
            "ifnull(n_links, 0) + copies - 1 AS links",
        )
        .filter("links > 0")
    )
    release(distinct_docs, links)
    return lookup_join(
        signatures.select("doc_id", "set_digest"), clusters, "set_digest"
    ).selectExpr(
        "doc_id", "ifnull(root, doc_id) AS class_id", "ifnull(links, 0) AS n_links"
    )


def _get_trie_candidates(
    distinct_docs: DataFrame, threshold: float, forest: LshForest
) -> DataFrame:
    """Materialize each document's candidate trie nodes and whether its search `reached` them."""
    max_prefix = forest.prefix_for(threshold, forest.recall)
    min_prefix = min(max_prefix, forest.prefix_for(threshold, forest.lone_recall))
    label_bytes = minhash.DIGIT_BYTES * (1 + forest.depth)
    deepest_match = F.max("matched").over(Window.partitionBy("doc_id"))
    return store(
        distinct_docs.selectExpr(
            "*", f"explode(sequence(0, {forest.n_trees - 1})) AS tree"
        )
        .selectExpr(
            "doc_id",
            f"substring(labels, 1 + tree * {label_bytes}, {label_bytes}) AS label",
        )
        .orderBy("label", "doc_id")
        .mapInArrow(partial(minhash.match_prefixes, min_prefix), minhash.MATCHES_SCHEMA)
        .withColumn("stop", least(deepest_match, lit(max_prefix)))
        .selectExpr("*", f"explode(sequence({max_prefix}, {min_prefix})) AS digits")
        .selectExpr(
            "doc_id",
            f"xxhash64(substring(label, 1, {minhash.DIGIT_BYTES} * (1 + digits))) AS node",
            "digits >= stop AS reached",
        )
    )


def _get_prefix_filter_candidates(
    texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Like `_get_trie_candidates`, but use each text's rarest shingles as its nodes.

    The filter has no false negatives. A link requires sharing a `threshold` fraction of a text's
    shingles, so the rarest shared shingle must be followed by enough more frequent ones in both
    texts. Shingles are counted in packed arrays, and only those that qualify become rows.
    """

    def select_rarest_shingles(bundle: pa.Table, counts: pa.Table) -> pa.Table:
        return minhash.rarest_shingles(threshold, bundle, counts)

    bundles = texts.mapInArrow(
        partial(minhash.bundle_shingles, width), minhash.BUNDLES_SCHEMA
    )
    bundles = store(bundles.withColumn("bundle", monotonically_increasing_id()))
    n_bytes = bundles.agg(F.sum(length("shingles"))).first()[0]
    n_buckets = core_count(texts.sparkSession) + n_bytes // _SHINGLE_BYTES_PER_BUCKET
    shingle_counts = (
        bundles.mapInArrow(
            partial(minhash.deal_shingles, n_buckets), minhash.SHINGLE_BUCKETS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(minhash.total_shingles, minhash.SHINGLE_BUCKETS_SCHEMA)
    )
    cogrouped = (
        bundles.toDF(*bundles.columns)
        .groupBy("bundle")
        .cogroup(shingle_counts.groupBy("bundle"))
    )
    candidates = store(
        cogrouped.applyInArrow(
            select_rarest_shingles, minhash.RAREST_SHINGLES_SCHEMA
        ).withColumn("reached", lit(True))
    )
    release(bundles)
    return candidates


def _assign_candidate_groups(
    candidates: DataFrame, distinct_docs: DataFrame
) -> DataFrame:
    """Convert materialized candidates into one row per document and comparison `group`."""
    nodes = store(
        candidates.groupBy("node")
        .agg(
            F.min("doc_id").alias("leader"),
            expr("any(reached) AND count(*) > 1").alias("used"),
        )
        .filter("used")
        .drop("used")
    )
    # Near-duplicates share many nodes. To compare them only once or twice, assign each node to the
    # smallest id that shares a node with its leader (smallest member). Groups don't chain further.
    doc_leaders = store(
        lookup_join(candidates, nodes, "node", how="inner")
        .select("doc_id", "leader")
        .distinct()
    )
    groups = store(
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "group")
    )
    assignments = store(
        lookup_join(doc_leaders, groups, "leader")
        .select("doc_id", "group")
        .distinct()
        .join(distinct_docs.select("doc_id", "n_shingles", "copies"), "doc_id")
    )
    release(candidates, nodes, doc_leaders, groups)
    return assignments


def _find_oversized_groups(seats: DataFrame, block_size: int) -> DataFrame:
    """Materialize the groups that need more than one block, with their `n_blocks`.

    `seats` holds the group assignments from `_assign_candidate_groups`.
    """
    required_blocks = (
        f"greatest(count(*) / {block_size}, sum(n_shingles) / {_SHINGLES_PER_BLOCK})"
    )
    n_blocks = expr(f"least(count(*), ceil({required_blocks}))").alias("n_blocks")
    return store(seats.groupBy("group").agg(n_blocks).filter("n_blocks > 1"))


def _tiles(seats: DataFrame, texts: DataFrame, block_size: int) -> DataFrame:
    """Split groups into blocks, and replicate each text to every tile (block pair) it is in."""
    assignment = expr("struct(group, ifnull(n_blocks, 1) AS n_blocks)")
    return (
        lookup_join(seats, _find_oversized_groups(seats, block_size), "group")
        .groupBy("doc_id")
        .agg(
            F.max("copies").alias("copies"),
            sort_array(collect_set(assignment)).alias("seats"),
        )
        .join(filter_by_ids(texts, seats), "doc_id")
        .selectExpr(
            "doc_id", "copies", "text", "seats.group AS groups", "inline(seats)"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("n_blocks", "other")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "doc_id")
    )
