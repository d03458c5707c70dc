"""Exact counts of the rows that a streaming query drops as late.

A query remembers the progress of its last hundred batches only, so a listener adds up the rows
of every batch as it ends.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

_PATIENCE_S = 60  # events follow a query's end within moments


class LateRows(StreamingQueryListener):
    """Adds up late rows by run of a query, and knows which runs have ended."""

    def __init__(self) -> None:
        self.dropped: dict[str, int] = {}
        self.ended: set[str] = set()
        self.changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run, operators = str(event.progress.runId), event.progress.stateOperators
        late = sum(operator.numRowsDroppedByWatermark for operator in operators)
        with self.changed:
            self.dropped[run] = self.dropped.get(run, 0) + late

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.ended.add(str(event.runId))
            self.changed.notify_all()

    def total(self, run: str) -> int:
        """Late rows of a run that has ended, once its last event is here."""
        with self.changed:
            if not self.changed.wait_for(lambda: run in self.ended, _PATIENCE_S):
                raise TimeoutError(f"no end of streaming run {run} was reported")
            return self.dropped.get(run, 0)


_listeners: dict[str, tuple[SparkSession, LateRows]] = {}


def start_counted(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query under a listener of its own."""
    listener = LateRows()
    spark.streams.addListener(listener)
    query = writer.start()
    _listeners[str(query.runId)] = spark, listener
    return query


def late_rows_of(query: StreamingQuery) -> int:
    """Rows that an ended query dropped behind the watermark, over all its batches."""
    run = str(query.runId)
    spark, listener = _listeners.pop(run)
    try:
        return listener.total(run)
    finally:
        spark.streams.removeListener(listener)
