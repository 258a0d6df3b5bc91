"""Base class for streaming jobs that store their checkpoint and tables under one location.

Orders can arrive months late and a status can follow its order after any delay, so no watermark
could bound the state without dropping rows. State that grows with history is therefore stored in
tables, from which each micro-batch reads only the data it needs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.versioned import Partitioning, VersionedTable


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has not yet been committed to ``table``.

    Spark replays the last batch after a restart, so tables commit the batch ID with the rows.
    """
    return table.version().properties.get("batch_id", -1) < batch_id


class StreamJob(ABC):
    """Streaming job that maintains tables under ``location`` and resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location

    def _table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._location}/{name}", partitioning)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, even after a partial write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as "1 hour".

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self._location}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it stops or fails."""
        self.start(*streams, every=every).awaitTermination()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.run(*streams)
        return self.result()
