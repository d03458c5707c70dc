"""Input data quality: one row per raw feed.

For each feed: all rows, rows left after collapsing exact repeats (NULL equal
to NULL, text compared exactly), and rows with at least one NULL column.  Each
feed is aggregated by its full row first, so exact repeats collapse map-side
and a feed that is mostly copies of one row costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.schemas import RAW_TABLES
from eventide.sources.tables import read_raw


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """``table_name, row_count, distinct_rows, rows_with_null`` of one table."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_row = per_row.withColumn("__null", any_null)
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("rows_with_null"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "rows_with_null")


def input_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [table_quality(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_quality_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_quality_report({t: read_raw(spark, data_dir, t) for t in RAW_TABLES})


def _quality_sql(table: str, columns: list[str]) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in columns)
    return (f"SELECT '{table}' AS table_name, count(*) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
            f"count(*) FILTER (WHERE {nulls}) AS rows_with_null FROM {table}")


INPUT_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _quality_sql("behavior_log", ["user_id", "item_id", "category_id", "behavior", "ts_s"]),
    _quality_sql("access_log", ["line"]),
    _quality_sql("ad_click_log", ["user_id", "ad_id", "province", "city", "ts_s"]),
    _quality_sql("order_log", ["order_id", "event_type", "tx_id", "ts_s"]),
    _quality_sql("receipt_log", ["tx_id", "pay_channel", "ts_s"]),
    _quality_sql("market_events", ["user_id", "behavior", "channel", "ts_ms"]),
])
