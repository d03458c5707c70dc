"""Readers for the raw feeds.

Every reader applies the declared schema, so Parquet scans prune columns and
push filters down, and text feeds are never inferred.  A data folder holds one
``<table>.parquet`` per feed; headerless CSV and plain log files are read with
the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw feed from ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw feed from headerless, unquoted CSV text with its declared schema.

    Fields that do not parse as their type become NULL, so the ingestion step
    can quarantine them instead of failing the job.
    """
    return (spark.read
            .schema(RAW_SCHEMAS[table])
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("quote", "\u0000")
            .csv(path))


def stream_raw(spark: SparkSession, path: str, table: str, text: bool = False) -> DataFrame:
    """A raw feed as a stream of the files landing in a folder: Parquet, or text as it came."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if not text:
        return reader.parquet(path)
    if table == "access_log":
        return spark.readStream.text(path).withColumnRenamed("value", "line")
    return reader.option("quote", "\u0000").csv(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text, one record per line, as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def with_stored_position(df: DataFrame, position: str = "position") -> DataFrame:
    """Add each row's 0-based position in stored order to a file-backed DataFrame.

    Stored order is file name order, then row order inside each file (the
    Parquet row index).  Only one row per file travels to the driver to turn
    per-file row indexes into global positions: the number of files is already
    known to the driver through the file listing, so that table is bounded.
    """
    meta = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    per_file = meta.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = per_file.select(
        "__file",
        (F.sum("__rows").over(Window.orderBy("__file")
                              .rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, ["__offset"])
    return (meta.join(F.broadcast(offsets), "__file")
            .withColumn(position, (F.col("__offset") + F.col("__row")).cast("bigint"))
            .drop("__file", "__row", "__offset"))
