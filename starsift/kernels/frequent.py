"""Mergeable heavy-hitter sketches (Misra and Gries, 1982; Agarwal et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa


def summarize(
    keys: Mapping[str, str], capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's n rows to at most `capacity` approximate counts per entity.

    Each count underestimates by less than n / `capacity`. An extra row with a null entity holds n.
    """
    summaries = dict.fromkeys(keys, (np.empty(0, np.int64), np.empty(0, np.int64)))
    n_rows = 0
    for batch in batches:
        n_rows += len(batch)
        for entity, key in keys.items():
            summaries[entity] = _update_frequent_items(
                *summaries[entity], batch[key].to_numpy(), capacity
            )
    schema = pa.schema(
        {"entity": pa.string(), "entity_id": pa.int64(), "count": pa.int64()}
    )
    yield pa.record_batch([[None], [None], [n_rows]], schema=schema)
    for entity, (ids, counts) in summaries.items():
        yield pa.record_batch([[entity] * len(ids), ids, counts], schema=schema)


def _update_frequent_items(
    ids: np.ndarray, counts: np.ndarray, batch_ids: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, inverse = np.unique(np.concatenate([ids, batch_ids]), return_inverse=True)
    counts = np.bincount(
        inverse, np.concatenate([counts, np.ones(len(batch_ids))])
    ).astype(np.int64)
    if len(ids) > capacity:
        counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
    return ids[counts > 0], counts[counts > 0]
