"""Run a flow on each micro-batch of a stream using ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillfeed.sinks.lake import CHECKPOINTS, Batch, Lake


def start_flow(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[Batch, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``interval`` is a processing-time trigger such as ``"2 minutes"``. If it is omitted, the query
    processes all available data and stops.

    The checkpoint is stored in the lake, and the lake batch id is derived from the micro-batch id.
    A micro-batch replayed after a restart detects the output it already published, which gives
    exactly-once semantics.
    """

    def on_micro_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with lake.batch(f"{name}-{micro_batch_id:010d}") as batch:
            process_batch(batch, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.path(f"{CHECKPOINTS}/{name}"))
        .trigger(**trigger)
        .foreachBatch(on_micro_batch)
        .start()
    )
