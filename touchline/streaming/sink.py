"""Helpers for starting streaming queries that write to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.sources.scratch import staged
from touchline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSink:
    """The warehouse for a stream's tables and checkpoint, and the stream's trigger interval.

    Without an ``interval``, such as ``"1 minute"``, the stream processes the available input and
    then stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.warehouse.root}/_checkpoints/{name}"
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` with each materialised batch and a label stable across replays."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with staged(batch, self.warehouse.spark) as staged_batch:
                process_batch(staged_batch, f"{name}:{batch_id}")

        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(on_batch), name
        )
