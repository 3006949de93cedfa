"""Main text extraction by per-host template inference (Arasu and Garcia-Molina, 2003).

A token is an element or a text block, together with its path from the root. Its occurrence vector
holds its count on each page of its host. Tokens generated by the same part of a template always
co-occur, so tokens with equal vectors form an equivalence class. Frequent classes whose members
appear in a consistent order are nested to form the template. Their text is boilerplate, and the
variable regions between them are slots. The slot with the most prose holds the article.

Vectors are never materialized, and a host's pages are never collected into one task: each vector
is identified by a fingerprint summed over pages. A template contains only tokens that appear on a
minimum fraction of its host's pages, which bounds its size by a multiple of the mean page size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    regexp_extract,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.corpus import store
from starsift.llm.kernels import templates as kernel
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release
from starsift.plans.sizing import repartition_across_cores

# Captures the host of an absolute or scheme-less URL, without credentials or port.
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Infer and materialize a template per `host`: nested `classes` and prose stats for `slots`.

    A token qualifies if it appears on at least `min_pages` pages and `min_share` of its host's
    pages, and those pages don't all show the same article. Pages are not sampled. Hosts with too
    few pages get no row.
    """
    if min_pages < 2 or not 0 < min_share <= 1:
        raise ValueError("min_pages must be at least 2, and min_share in (0, 1]")
    pages_with_host = repartition_across_cores(_add_host_column(pages)).where(
        "host <> ''"
    )
    skeletons = store(
        pages_with_host.selectExpr(
            "host", "xxhash64(page_id, url) AS page", "html"
        ).mapInArrow(kernel.skeletons, from_arrow_schema(kernel.SKELETONS_SCHEMA))
    )
    tokens = _find_frequent_tokens(skeletons, min_pages, min_share)
    class_members = store(
        _collect_by_host(tokens.select("host", "token", "class_id", "size"), "members")
    )
    order_flags = (
        lookup_join(
            skeletons.select("host", "sequence"), class_members, "host", how="inner"
        )
        .mapInArrow(kernel.places_in_classes, kernel.TOKEN_POSITIONS_SCHEMA)
        .groupBy("host", "token")
        .agg((F.min("first") == F.max("last")).alias("is_ordered"))
    )
    templates = store(
        _collect_by_host(
            tokens.join(order_flags, ["host", "token"]), "tokens"
        ).mapInArrow(kernel.nest_classes, from_arrow_schema(kernel.TEMPLATES_SCHEMA))
    )
    release(skeletons, tokens, class_members)
    return templates


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article text from each page's `html`, inferring `templates` if none are given.

    Returns `page_id`, `url`, `text`, its `n_blocks` and the page's `n_template_blocks` per row.
    Blocks are joined with newlines, with character references decoded and whitespace collapsed to
    single spaces. Template text is removed, along with anything marked up as a menu, header,
    footer, sidebar, notice, advert, form or comment. Pages without a template, because the host
    is small or unknown, fall back to those markup hints and their own prose.

    Null or empty HTML yields empty text, and malformed HTML of any length is parsed to the end.
    Ties between containers go to the first. Duplicate rows get the same text, and duplicates of
    an article don't make it boilerplate. Null ids and URLs pass through, extra columns are
    ignored, and empty input returns an empty result.
    """
    if templates is None:
        templates = infer_templates(pages)
    pages_with_host = _add_host_column(pages)
    joined = lookup_join(
        repartition_across_cores(pages_with_host),
        templates,
        "host",
        source=pages_with_host,
    )
    return joined.mapInArrow(kernel.extract, kernel.ARTICLES_SCHEMA)


def _add_host_column(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)).alias("host"),
        coalesce("html", lit("")).cast("binary").alias("html"),
    )


def _find_frequent_tokens(
    skeletons: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Materialize each host's frequent tokens, with their `class_id` and that class's `size`.

    For an element, `prose` is the prose length of its direct text, and `held` is the total for
    all text that has the element as its container (`home`).
    """
    occurrences = skeletons.select("host", "page", "article", inline("tokens"))
    # Sum the high and low 32 bits separately, because summing full hashes would overflow.
    occurrence_hash = xxhash64("page", "count")
    hash_halves = shiftright(occurrence_hash, 32), shiftright(
        shiftleft(occurrence_hash, 32), 32
    )
    shared_tokens = store(
        occurrences.groupBy("host", "token", "parent", "tag")
        .agg(
            xxhash64(*map(F.sum, hash_halves)).alias("class_id"),
            count("*").alias("n_pages"),
            F.sum("count").alias("count"),
            F.min("home").alias("home"),
            F.sum(col("prose") * col("count")).alias("prose"),
            (F.min("article") < F.max("article")).alias("is_shared"),
        )
        .where(col("is_shared") & (col("n_pages") >= min_pages))
        .drop("is_shared")
    )
    page_counts = store(
        shared_tokens.where("parent IS NULL").selectExpr(
            "host", "n_pages AS host_pages"
        )
    )
    frequent_tokens = lookup_join(shared_tokens, page_counts, "host").where(
        col("n_pages") >= min_share * col("host_pages")
    )
    prose_totals = (
        occurrences.where("prose > 0")
        .selectExpr(
            "host", "stack(2, parent, prose * count, 0L, home, 0L, prose * count)"
        )
        .toDF("host", "token", "own", "held")
        .groupBy("host", "token")
        .agg(F.sum("own").alias("own"), F.sum("held").alias("held"))
    )
    tokens = store(
        frequent_tokens.join(prose_totals, ["host", "token"], "left")
        .withColumn("prose", coalesce("own", "prose"))
        .withColumn("size", count("*").over(Window.partitionBy("host", "class_id")))
        .drop("own", "host_pages")
    )
    release(shared_tokens, page_counts)
    return tokens


def _collect_by_host(tokens: DataFrame, output_col: str) -> DataFrame:
    token_structs = collect_list(struct(*tokens.drop("host").columns))
    return tokens.groupBy("host").agg(sort_array(token_structs).alias(output_col))
