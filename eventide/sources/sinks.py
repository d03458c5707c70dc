"""Batch sinks: result tables and routed side outputs.

A side output (warnings beside passed clicks, timeouts beside paid orders,
unmatched pays beside matched ones) becomes one pass that writes each status to
its own folder with ``partitionBy``, so no input is scanned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a DataFrame as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_routed(df: DataFrame, path: str, route_by: str = "status") -> dict[str, str]:
    """Write one table per value of ``route_by`` in a single pass.

    Returns the base path and the routing column; read one side back with
    :func:`read_route`.
    """
    df.write.mode("overwrite").partitionBy(route_by).parquet(path)
    return {"path": path, "route_by": route_by}


def read_route(spark: SparkSession, path: str, route_by: str, value: str) -> DataFrame:
    """Read one routed side back, e.g. the ``status=timeout`` rows."""
    return spark.read.option("basePath", path).parquet(f"{path}/{route_by}={value}")
