"""Shared streaming utilities: the deduplicated event stream and replayable micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.ratings import is_valid_rating
from starsift.plans.scratch import cached
from starsift.sources.output import OutputFolder
from starsift.sources.tables import SCHEMAS, create_file_stream_reader

# A backlog is processed in micro-batches of approximately this size.
MAX_BATCH_BYTES = 8 * 2**30

# Use the on-disk RocksDB state store with changelog checkpointing, unless the session overrides it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_events(
    spark: SparkSession, feed_path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream valid rating events from a Parquet feed, deduplicated by `event_id`.

    There is no watermark, because late events must always count and redeliveries can arrive at
    any time. The state therefore holds one ID per event; all aggregates are kept in stored tables.
    """
    feed_df = create_file_stream_reader(
        spark, SCHEMAS["rating_feed"], max_batch_bytes
    ).parquet(feed_path)
    return feed_df.filter(is_valid_rating()).dropDuplicates(["event_id"])


def start_foreach_batch(
    stream_df: DataFrame,
    output: OutputFolder,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to `batch_handler`.

    The handler must be idempotent, because the last batch may be replayed. With an `interval` such
    as '1 minute', the query keeps running. Otherwise, it processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the batch so state is committed even if `batch_handler` skips a replay.
            batch_df.write.format("noop").mode("append").save()
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    conf = output.spark.conf
    unset_keys = [key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_SETTINGS[key])
        return writer.start(checkpointLocation=f"{output.path}/checkpoint")
    finally:
        for key in unset_keys:
            conf.unset(key)
