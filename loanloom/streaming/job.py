"""Base class for streaming jobs, with checkpointing and one journal entry per micro-batch.

No job sets a watermark. Rows arrive up to ten weeks late and must still be counted, so state is
kept indefinitely. Configure the session with the RocksDB state store, as ``build_session`` does.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.sources.journal import JournalEntry, Journal


class StreamJob(ABC):
    """A streaming job that writes its results to ``output_dir`` exactly once.

    A micro-batch's writes are committed together under its batch ID. On restart, Spark replays the
    last batch with the same ID and rows, and it is written only if its journal entry is missing.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir
        self.journal = Journal(spark, f"{output_dir}/tables")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit the groups a batch updated."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        """Write one micro-batch of the transformed stream."""

    def refresh(self) -> None:
        """Update any outputs derived from the committed batches.

        Called on every start and after every batch, including replays.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available data and stop."""
        self.refresh()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.journal.has(batch_id):
            # The state store only advances if a replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with self.journal.entry(batch_id) as entry:
                self.store(batch_df, entry)
        self.refresh()
