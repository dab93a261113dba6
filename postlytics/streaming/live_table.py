"""Shared streaming infrastructure: triggers, checkpoints and exactly-once updates of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlytics.plans.scratch import scratch_scope


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes all available data and stops if it is None."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def foreach_batch_writer(
    stream: DataFrame, update: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``update`` with each micro-batch and a load ID that is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            update(batch, f"batch-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


class LiveTable(ABC):
    """A table updated incrementally from a stream, with its checkpoint stored in the same directory.

    Restarting with the same directory resumes from the checkpoint. An interrupted batch is replayed
    with the same load ID, and stored tables apply each ID once, which gives exactly-once semantics.
    Posts can arrive days late and must still be counted, so no watermark is applied by default.
    """

    output_mode = "append"

    def __init__(self, path: str):
        self._checkpoint_dir = f"{path}/checkpoint"

    def start(
        self, stream: DataFrame, interval: str | None = "10 minutes"
    ) -> StreamingQuery:
        """Start a streaming query that updates the table with one micro-batch per ``interval``."""
        writer = foreach_batch_writer(self.prepare(stream), self.update).outputMode(
            self.output_mode
        )
        return start_query(writer, self._checkpoint_dir, interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, interval=None).awaitTermination()
        return self.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before :meth:`update`."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, load_id: str) -> None:
        """Merge one micro-batch into the stored result. Must be idempotent for a given ``load_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""
