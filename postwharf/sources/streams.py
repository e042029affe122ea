"""Helpers for starting and draining checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def build_stream_writer(
    df: DataFrame, checkpoint: str, trigger_interval: str | None = None
) -> DataStreamWriter:
    """Build a writer that triggers every ``trigger_interval``, or if unset, processes all available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.queryName(checkpoint)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )


def start_foreach_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``batch_fn``. A replayed batch keeps the same ID."""
    return (
        build_stream_writer(df, checkpoint, trigger_interval)
        .foreachBatch(batch_fn)
        .start()
    )


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that has arrived so far."""
    # The first call may return after a trigger that listed the source before the latest files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def await_all_terminated(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        pending = list(queries)
        while pending:
            pending = [
                query for query in pending if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in queries:
            query.stop()
