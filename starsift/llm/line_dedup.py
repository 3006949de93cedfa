"""Deduplicate repeated blocks of lines, such as menus, footers and licences.

Texts are split by content-defined chunking: a boundary is placed wherever a rolling hash over the
line hashes has a local minimum. A boundary depends only on nearby lines, so a block is chunked the
same way wherever it appears, and inserting a line affects only the surrounding chunks. A run of
identical lines has no minimum and is split at fixed intervals instead.

The chunks at either end of a duplicated block overlap unrelated text and do not match. Each match
is therefore extended over adjacent lines for as long as they equal those at the first occurrence.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    struct,
    when,
)

from starsift.llm.corpus import store, select_texts
from starsift.llm.kernels import line_chunks, spans
from starsift.llm.kernels.text import lines_of
from starsift.llm.selection import filter_by_ids
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release


def chunk_lines(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Return `doc_id`, the line range [`start`, `end`) and a `fingerprint` for each chunk.

    The rolling hash covers `window` lines, and a boundary must be the minimum within `radius` lines
    on either side, giving chunks of about 2 * `radius` + 1 lines. Empty lines are not counted. The
    chunks cover the whole text, unless it has only one line. `before` and `after` are the lengths
    of the adjacent chunks.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be positive")
    chunk_fn = partial(line_chunks.chunk_lines, window, radius)
    return select_texts(docs).mapInArrow(chunk_fn, line_chunks.CHUNKS_SCHEMA)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove each chunk that is byte-identical to an earlier chunk anywhere in the corpus.

    At each end of a run of duplicate chunks, adjacent lines are also removed for as long as they
    equal those next to the first occurrence of the outermost chunk. Occurrences are ordered by
    document id, then by position. Fingerprints only select candidates for the byte comparison.
    Returns `doc_id`, `n_lines`, `n_removed`, the removed `spans` as line ranges [`start`, `end`),
    and the remaining `text`.

    A duplicate block is removed entirely if it contains a complete chunk. The defaults catch 90% of
    eight-line blocks and nearly all longer ones, but miss most blocks of five lines or fewer.

    Null text is treated as empty, and a single line is never removed, however long or frequent.
    Rows that share an id are treated as one document, so duplicate rows get the same result. Rows
    with a null id and extra columns are ignored. Empty input produces empty output.
    """
    texts = select_texts(docs)
    candidates = _find_candidate_chunks(
        chunk_lines(docs, window, radius), window + radius
    )
    # Only candidate documents are joined to their chunks. All others pass through unchanged.
    candidate_docs = store(
        filter_by_ids(texts, candidates).join(candidates.hint("merge"), "doc_id")
    )
    passthrough_docs = filter_by_ids(
        texts, texts.select("doc_id").join(candidates, "doc_id", "left_anti")
    )
    verified_spans = (
        "array_except(later, ifnull(spared, array())) || ifnull(extended, array())"
    )
    return (
        lookup_join(candidate_docs, _find_hash_collisions(candidate_docs), "doc_id")
        .join(_extend_matches(candidate_docs).hint("merge"), "doc_id", "left")
        .selectExpr("doc_id", "text", f"{verified_spans} AS spans")
        .unionByName(passthrough_docs, allowMissingColumns=True)
        .mapInArrow(partial(spans.remove_spans, lines_of, 2), spans.TRIMMED_SCHEMA)
        .selectExpr(
            "doc_id", "n_units AS n_lines", "n_removed", "spans", "string(kept) AS text"
        )
    )


def _find_candidate_chunks(chunks: DataFrame, margin: int) -> DataFrame:
    """Return each document's `chunks` with a duplicate fingerprint, and the `edges` to extend.

    `later` holds the chunks that are not the first occurrence of their fingerprint.
    """
    chunks = store(chunks)
    position = struct("doc_id", "start")
    span = struct("start", "end")
    duplicate_fingerprints = store(
        chunks.groupBy("fingerprint")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter("first < last")
        .drop("last")
    )
    matched_chunks = store(
        lookup_join(chunks, duplicate_fingerprints, "fingerprint", how="inner")
        .withColumn("is_later", position > col("first"))
        .drop("fingerprint")
    )
    candidates = store(
        matched_chunks.groupBy("doc_id")
        .agg(
            collect_set(span).alias("chunks"),
            collect_set(when(col("is_later"), span)).alias("later"),
        )
        .join(
            _find_run_boundaries(matched_chunks.filter("is_later"), margin),
            "doc_id",
            "left",
        )
    )
    release(chunks, duplicate_fingerprints, matched_chunks)
    return candidates


def _find_run_boundaries(later: DataFrame, margin: int) -> DataFrame:
    """Return, per document, the edges of duplicate chunk runs and of their first occurrences.

    If matching lines continued for `margin` lines past the next chunk, that chunk would itself have
    matched. This bounds `reach`, the number of lines to compare beyond an edge.
    """
    boundary_window = Window.partitionBy("doc_id", "at")
    duplicate_edges = (
        later.selectExpr(
            "*", "stack(2, -1, start, before, 1, end, after) AS (way, at, beyond)"
        )
        .filter("beyond > 0")
        .withColumn(
            "is_open",
            F.min("way").over(boundary_window) == F.max("way").over(boundary_window),
        )
        .filter("is_open")
        .withColumn("reach", col("beyond") + margin)
    )
    original_edges = duplicate_edges.groupBy(
        "first.doc_id", "first.start", expr("first.start + end - start AS end"), "way"
    ).agg(F.max("reach").alias("reach"), lit(1).alias("is_first"))
    edges = original_edges.union(
        duplicate_edges.withColumn("is_first", lit(0)).select(*original_edges.columns)
    )
    return edges.groupBy("doc_id").agg(
        collect_set(struct(*edges.columns[1:])).alias("edges")
    )


def _extend_matches(candidate_docs: DataFrame) -> DataFrame:
    """Extend duplicate chunks over adjacent lines that match those at the first occurrence.

    Returns the `extended` spans for each document.
    """
    contexts = store(
        candidate_docs.filter("edges IS NOT NULL")
        .select("doc_id", "text", "edges")
        .mapInArrow(line_chunks.edge_surroundings, line_chunks.CONTEXTS_SCHEMA)
    )
    original_contexts = (
        contexts.filter("is_first")
        .groupBy("content", "way")
        .agg(F.max("lines").alias("theirs"))
    )
    original_contexts = store(original_contexts)
    line_matches = (
        "zip_with(lines, theirs, (own, other) -> own <=> other) || array(false)"
    )
    span = "struct(start - if(way < 0, n_equal, 0) AS start, end + if(way > 0, n_equal, 0) AS end)"
    extensions = store(
        lookup_join(
            contexts.filter("NOT is_first"),
            original_contexts,
            "content",
            "way",
            how="inner",
        )
        .withColumn("n_equal", expr(f"array_position({line_matches}, false) - 1"))
        .filter("n_equal > 0")
        .groupBy("doc_id")
        .agg(expr(f"collect_set({span}) AS extended"))
    )
    release(contexts, original_contexts)
    return extensions


def _find_hash_collisions(candidate_docs: DataFrame) -> DataFrame:
    """Return, per document, the `later` chunks with no byte-identical earlier chunk, as `spared`.

    Every candidate chunk is compared, but only fingerprint collisions produce rows. The result is
    therefore small and can be joined without shuffling the texts again.
    """
    # Grouping by content performs the byte comparison. Each task emits only one row per hot chunk.
    first_occurrences = (
        candidate_docs.select("doc_id", "text", "chunks")
        .mapInArrow(line_chunks.chunk_contents, line_chunks.CONTENTS_SCHEMA)
        .groupBy("content")
        .agg(F.min(struct("doc_id", "start", "end")).alias("first"))
        .select("first.*")
    )
    return store(
        first_occurrences.intersect(
            candidate_docs.selectExpr("doc_id", "inline(later)")
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spared"))
    )
