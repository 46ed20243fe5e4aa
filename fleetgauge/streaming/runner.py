"""Exactly-once commits of streaming micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.sources.store import Commit, Store


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], object],
    every: str | None,
    **settings: int,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``every`` is a trigger interval such as '1 minute'; without it, the query processes all
    available data and stops. Writes are committed atomically with the batch ID, so replaying a
    batch after a restart is idempotent. The store also holds the checkpoint, and rejects a restart
    with different ``settings``. No job sets a watermark, because rows may arrive years late.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().progress.get(batch_id_key, -1)
        if batch_id == last_batch_id:
            # A stateful query must still consume the replayed rows to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id}, the store at {last_batch_id}"
            )
        with store.commit() as commit:
            commit.pin(f"{name}_settings", settings)
            process_batch(batch_df, commit)
            commit.progress[batch_id_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
