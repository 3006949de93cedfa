"""Skew-tolerant query plan patterns: lookup joins, ordering and materialized intermediates."""
