"""A streaming job's event log, stored alongside its outputs: one row per batch and one per query termination."""

from __future__ import annotations

import json
import threading
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from rosterlens.storage import create_file_if_absent, exists

OBSERVATION_NAME = "input"

_JOURNAL_SCHEMA = """
    run_id string, event string, batch_id long, duration_ms long, observed map<string,long>, message string
"""


def append_entry(spark: SparkSession, table_path: str, **fields) -> None:
    """Append a row with a ``logged_at`` timestamp to a JSON table. Runs on the driver, so it needs no executors."""
    entry = {"logged_at": datetime.now(UTC).isoformat(), **fields}
    create_file_if_absent(
        spark, f"{table_path}/{uuid.uuid4().hex}.json", json.dumps(entry)
    )


def read_entries(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`append_entry`, or return an empty DataFrame if it does not exist yet."""
    return spark.read.schema(f"logged_at timestamp, {schema}").json(
        [table_path] if exists(spark, table_path) else []
    )


def read_journal(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read a job's events: each ``batch`` with its observed input metrics, and ``stopped`` or ``failed`` per run."""
    return read_entries(spark, f"{job_folder}/journal", _JOURNAL_SCHEMA)


def explain(error: BaseException | str) -> str:
    """Return an error's message with the Java stack frames removed."""
    lines = [line for line in str(error).splitlines() if not line.startswith("\t")]
    return "\n".join(lines).strip() or type(error).__name__


class JournalListener(StreamingQueryListener):
    """Journals a single query run, then unregisters itself. The query must be started with the name ``query_name``.

    A listener also captures failures outside the batch handler, such as file listing or checkpoint read errors.
    """

    def __init__(self, spark: SparkSession, job_folder: str):
        self.query_name = f"rosterlens-{uuid.uuid4().hex}"
        self.finished = threading.Event()
        self._session = spark
        self._table = f"{job_folder}/journal"
        self._run_id = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run_id and (
            observed := progress.observedMetrics.get(OBSERVATION_NAME)
        ):
            metrics = {
                "duration_ms": progress.batchDuration,
                "observed": observed.asDict(),
            }
            self._add("batch", batch_id=progress.batchId, **metrics)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId != self._run_id:
            return
        try:
            self._add(
                "failed" if event.exception else "stopped",
                message=event.exception and explain(event.exception),
            )
        finally:
            self._session.streams.removeListener(self)
            self.finished.set()

    def _add(self, event: str, **fields) -> None:
        append_entry(
            self._session, self._table, run_id=str(self._run_id), event=event, **fields
        )
