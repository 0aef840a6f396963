"""Shared helpers for streaming sinks: checkpoint locations, triggers and micro-batch load ids."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchLoader = Callable[[DataFrame, str], object]


def get_checkpoint_path(target: str, job_name: str) -> str:
    return f"{target}/_checkpoints/{job_name}"


def create_checkpointed_writer(
    stream_df: DataFrame, target: str, job_name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``target``, so the checkpoint shares the tables' lifecycle."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_path(target, job_name)
    )
    return writer.trigger(**trigger)


def start_batch_loads(
    stream_df: DataFrame,
    target: str,
    job_name: str,
    batch_loader: BatchLoader,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_loader`` with each micro-batch and a load id that is stable across replays.

    The load id includes the query id, which persists as long as the checkpoint. Batch ids alone
    would restart from 0 with a new checkpoint and collide with earlier loads.
    """
    query_id: Future[str] = Future()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_loader(batch_df, f"stream-{query_id.result()}-{batch_id}")

    writer = create_checkpointed_writer(stream_df, target, job_name, trigger_interval)
    query = writer.outputMode(output_mode).foreachBatch(load_batch).start()
    query_id.set_result(query.id)
    return query


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
