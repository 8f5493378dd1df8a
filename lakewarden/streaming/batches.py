"""Helpers for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: timedelta | None = None


def start_foreach_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, label)`` for every micro-batch.

    The label is an idempotency key that stays the same when a batch is replayed. It includes the
    query id, which is stored in the checkpoint, so a query started with a new checkpoint is not
    mistaken for a replay.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{query_id.result()}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if config.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{config.interval.total_seconds():f} seconds"
        )
    query = writer.start(checkpointLocation=config.checkpoint)
    query_id.set_result(query.id)
    return query
