"""Runner for Structured Streaming jobs that write to the warehouse."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from betaline.sources.warehouse import Load, Table, Warehouse


@dataclass(frozen=True)
class StreamingJob:
    """A source stream, its target table and the function that writes each micro-batch.

    On restart the last batch is replayed with the same `Load`, so every write in `write_batch` must
    either be idempotent or pass that load. Each load includes the checkpoint's stream ID, so a
    table that tracks loads rejects a stream that has lost its checkpoint.
    """

    warehouse: Warehouse
    table: Table
    rows: DataFrame
    write_batch: Callable[[DataFrame, Load], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in the warehouse.

        Stops after processing all available data unless `trigger_interval` is set, e.g. "1 minute".
        """
        checkpoint = self.warehouse.root / "_streams" / self.table.name

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(checkpoint.read_note("metadata"))["id"]
            self.write_batch(batch, Load(stream_id, batch_id))

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.option("checkpointLocation", checkpoint.path)
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run and return the target table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.warehouse.read(self.table)
