"""Numbers as SQL text.

Wide expressions, such as one sum per penalty, are built as SQL because that takes one call into
the JVM, where the Column API takes several for every operator.
"""

from __future__ import annotations

from collections.abc import Iterable


def double(value: float | None) -> str:
    """Write a number as an exact DOUBLE; a bare `0.1` would be a DECIMAL."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def format_in_list(values: Iterable[int]) -> str:
    """Write whole numbers as the inside of an `IN` list. An empty list matches nothing."""
    return ", ".join(f"{int(value)}L" for value in values) or "bigint(NULL)"
