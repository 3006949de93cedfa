"""Deduplicate repeated word passages using recompression.

Successive rounds replace runs and pairs with new symbols that cover ever longer spans of text, so
two occurrences of a passage get the same symbols except at their edges. Each window of words is
represented by one high-level symbol from its interior. Where such a symbol occurs more than once,
the surrounding words are compared. See `kernels.recompression` for the parsing and `repeats` for
the shuffle strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.llm.kernels.recompression import equal_word_windows, interior_anchors
from starsift.llm.kernels.text import words_of
from starsift.llm.kernels.windows import Method
from starsift.llm.repeats import remove_duplicate_spans

MAX_WINDOW = 1000


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, route_size: int = 2048
) -> DataFrame:
    """Remove every word covered by a run of `window` consecutive words that also occurs earlier.

    Occurrences are ordered by document id, then by position. Windows are matched against the
    original input, never cross document boundaries, and ignore whitespace differences. Returns
    `doc_id`, `n_words`, `n_removed`, the removed `spans` as word ranges [`start`, `end`), and the
    remaining `text` with its original formatting. `route_size` only affects load balancing.

    Null text is treated as empty, and a text shorter than one window is left unchanged. Texts of
    any length are searched in full. Rows that share an id are treated as one document, so duplicate
    rows get the same result. Rows with a null id and extra columns are ignored. Empty input
    produces empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 1 to {MAX_WINDOW} words")
    method = Method(window, words_of, interior_anchors, equal_word_windows)
    return remove_duplicate_spans(docs, method, route_size).selectExpr(
        "doc_id", "n_units AS n_words", "n_removed", "spans", "string(kept) AS text"
    )
