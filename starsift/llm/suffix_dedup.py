"""Deduplicate repeated byte strings by comparing adjacent entries of a suffix array.

The full array is never materialized. Suffixes are sharded by the minimizer of their leading bytes,
which co-locates suffixes with a long common prefix and immediately identifies most others as
unique. Each task ranks its shard's difference-cover sample, then sorts one bucket of suffixes at a
time, using those ranks to break ties on long prefixes. See `kernels.suffixes` for the sort and
`repeats` for the shuffle strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.llm.kernels.suffixes import equal_byte_windows, minimizer_anchors
from starsift.llm.kernels.text import bytes_of
from starsift.llm.kernels.windows import Method
from starsift.llm.repeats import remove_duplicate_spans


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, route_size: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start position, and may overlap. Substrings are
    matched against the original input and never cross document boundaries. Returns `doc_id`,
    `n_bytes`, `n_removed`, the maximal removed `spans` as byte ranges [`start`, `end`), and the
    `kept` bytes, which are binary because a span boundary may split a character. `route_size` only
    affects load balancing.

    Null text is treated as empty, and a text shorter than `length` is left unchanged. Texts of any
    length are searched in full. Rows that share an id are treated as one document, so duplicate
    rows get the same result. Rows with a null id and extra columns are ignored. Empty input
    produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    method = Method(length, bytes_of, minimizer_anchors, equal_byte_windows)
    return remove_duplicate_spans(docs, method, route_size).withColumnRenamed(
        "n_units", "n_bytes"
    )
