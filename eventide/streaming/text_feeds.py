"""Continuous loading of comma-separated text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.text_feeds import parse_feed_lines
from eventide.streaming.replay import StreamRun
from eventide.streaming.sinks import start_file_sink


def start_text_feed(spark: SparkSession, landing: str, table: str, base: str,
                    trigger: dict | None = None) -> StreamRun:
    """Publish the lines of text files landing in a folder as typed rows of ``table``.

    Malformed lines go to a quarantine folder.  Each side has its own checkpoint under
    ``base``, so a restart neither loses nor repeats a line.
    """
    lines = spark.readStream.text(landing).withColumnRenamed("value", "line")
    parsed = parse_feed_lines(lines, table)

    def publish(side: DataFrame, name: str):
        return start_file_sink(side, f"{base}/{name}", f"{base}/_checkpoints/{name}", trigger=trigger)

    return StreamRun({"rows": f"{base}/{table}", "rejects": f"{base}/{table}_rejects"},
                     [publish(parsed.rows, table), publish(parsed.rejects, f"{table}_rejects")])
