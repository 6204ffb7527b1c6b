"""Shared infrastructure for streaming jobs.

A job stores its checkpoint and tables in one folder and resumes from there on restart. Spark replays an
unfinished micro-batch with the same batch id, and every write is keyed by that id, so replays are idempotent.
Rows can arrive months after their cohort, so no job uses a watermark or drops late data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlens.sinks.versioned import VersionedTable
from rosterlens.streaming.journal import OBSERVATION_NAME, JournalListener

# Spark drops events when listeners fall far behind, so waiting for the termination event needs a timeout.
_JOURNAL_WAIT_SECONDS = 60


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` handler, and a reader for the output table.

    If ``observed`` defines metrics (integer aggregates over each batch's input), the job also journals its runs.
    """

    stream: DataFrame
    folder: str
    store_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    observed: Mapping[str, Column] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` by default."""
        return self._start(self._journal_writer(), every)

    def run(self, every: str | None = None) -> None:
        """Like :meth:`start`, but block until the query has terminated and its outcome has been journaled."""
        query = self._start(listener := self._journal_writer(), every)
        try:
            query.awaitTermination()
        finally:
            if listener and not query.isActive:
                listener.finished.wait(_JOURNAL_WAIT_SECONDS)

    def catch_up(self) -> DataFrame:
        """Process all available input and return the updated table."""
        self.run()
        return self.read()

    def _journal_writer(self) -> JournalListener | None:
        return (
            JournalListener(self.stream.sparkSession, self.folder)
            if self.observed
            else None
        )

    def _start(
        self, listener: JournalListener | None, every: str | None = None
    ) -> StreamingQuery:
        def start_query(
            stream_df: DataFrame, query_name: str | None = None
        ) -> StreamingQuery:
            trigger = {"processingTime": every} if every else {"availableNow": True}
            writer = (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(self.store_batch)
                .trigger(**trigger)
            )
            return writer.start(
                queryName=query_name, checkpointLocation=f"{self.folder}/checkpoint"
            )

        if listener is None:
            return start_query(self.stream)
        query_manager = self.stream.sparkSession.streams
        query_manager.addListener(listener)
        try:
            metrics = [
                aggregate.alias(name) for name, aggregate in self.observed.items()
            ]
            return start_query(
                self.stream.observe(OBSERVATION_NAME, *metrics), listener.query_name
            )
        except Exception:
            query_manager.removeListener(listener)
            raise


def upsert_job(updates_df: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Create a job that upserts the stream's rows into a versioned table by key."""
    table = VersionedTable(
        updates_df.sparkSession, f"{folder}/table", updates_df.schema, keys
    )
    return StreamJob(updates_df, folder, table.upsert, table.read)
