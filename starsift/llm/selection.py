"""Filter or replicate wide document rows by document id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from starsift.llm.corpus import store
from starsift.plans.sizing import is_small


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows of `docs` whose `doc_id` is in `ids`."""
    return replicate_rows(docs, ids.select("doc_id", lit(1).alias("copies")), most=1)


def replicate_rows(docs: DataFrame, copy_counts: DataFrame, most: int) -> DataFrame:
    """Repeat each row of `docs` `copies` times (0 to `most`), dropping ids not in `copy_counts`.

    The counts of adjacent ids are bit-packed into 64-bit words. With dense ids this takes one or
    two bits per document, so hundreds of millions of counts can be broadcast and no text is
    shuffled. Above the broadcast size limit, the rows are shuffled once.
    """
    bit_width = 1 << (most.bit_length() - 1).bit_length()
    ids_per_word = 64 // bit_width
    word_col, packed_col = (f"{name}_{uuid.uuid4().hex}" for name in ("word", "packed"))
    word_index = expr(f"shiftright(bigint(doc_id), {ids_per_word.bit_length() - 1})")
    shift = f"int(doc_id & {ids_per_word - 1}) * {bit_width}"
    packed_counts = store(
        copy_counts.groupBy(word_index.alias(word_col)).agg(
            expr(f"bit_or(shiftleft(bigint(copies), {shift})) AS {packed_col}")
        )
    )
    joined = docs.join(
        broadcast(packed_counts) if is_small(packed_counts) else packed_counts,
        word_index == col(word_col),
    )
    copies = f"int(shiftrightunsigned({packed_col}, {shift}) & {2**bit_width - 1})"
    return joined.withColumn(
        word_col, expr(f"explode(array_repeat(0, {copies}))")
    ).drop(word_col, packed_col)
