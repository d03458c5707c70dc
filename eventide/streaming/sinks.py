"""Streaming sinks.

* :func:`start_file_sink` appends to a Parquet folder through Spark's file sink,
  whose commit log makes output exactly-once across restarts.
* :func:`start_batch_writer` runs a DataFrame function on each micro-batch and
  overwrites ``<path>/batch_id=<id>``: a batch replayed after a failure rewrites
  its own folder instead of adding rows, which makes ``foreachBatch`` output
  exactly-once as well.
* :func:`print_sink` prints each micro-batch under a label.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.late_rows import start_counted
from eventide.streaming.replay import StreamRun


def start_query(df: DataFrame, writer, trigger: dict | None) -> StreamingQuery:
    """Start a writer of ``df``, by default for what is there now; late rows are counted."""
    return start_counted(df.sparkSession, writer.trigger(**(trigger or {"availableNow": True})))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    mode: str = "append", partition_by: list[str] | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start appending ``df`` to Parquet files under ``path``.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments; the default,
    ``{"availableNow": True}``, processes what is there and stops, and a live job
    passes ``{"processingTime": "1 second"}`` to checkpoint about every second.
    """
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_query(df, writer, trigger)


def start_batch_writer(df: DataFrame, path: str, checkpoint: str,
                       transform: Callable[[DataFrame, int], DataFrame],
                       name: str | None = None, mode: str = "append",
                       trigger: dict | None = None) -> StreamingQuery:
    """Write ``transform(batch, batch_id)`` of each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if name:
        writer = writer.queryName(name)
    return start_query(df, writer, trigger)


def print_sink(df: DataFrame, label: str, checkpoint: str, n: int = 20,
               trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``n`` rows of each micro-batch, each line under the label."""
    def show(batch: DataFrame, _batch_id: int) -> None:
        for row in batch.limit(n).collect():
            print(f"{label}> {', '.join(str(value) for value in row)}", flush=True)

    writer = df.writeStream.queryName(label).option("checkpointLocation", checkpoint).foreachBatch(show)
    return start_query(df, writer, trigger)


def print_outputs(spark: SparkSession, run: StreamRun, base: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Follow what a running job writes: main and side results, each under its own label.

    A restart goes on after the rows it has printed.
    """
    return [print_sink(spark.readStream.schema(schema).parquet(run.outputs[name]), name,
                       f"{base}/_checkpoints/print_{name}", trigger=trigger)
            for name, schema in run.schemas.items()]
