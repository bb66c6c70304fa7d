"""Run streaming queries with an idempotent ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.runtime import create_small_df
from shelfcast.sources.stored import StoredTable

FILES_PER_BATCH = 1000
BEFORE_FIRST_BATCH = -1


def run_incremental_stream(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> DataFrame:
    """Call ``process_batch`` on each uncommitted micro-batch and return the contents of ``table``.

    ``process_batch`` must commit to ``table`` last, with the batch ID. The streaming checkpoint is
    stored inside the table directory so that the two cannot be separated by accident.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    query = writer.foreachBatch(process_if_uncommitted).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(
            create_small_df(table.spark, [], stream_df.schema.toDDL()),
            BEFORE_FIRST_BATCH,
        )
    return table.read()
