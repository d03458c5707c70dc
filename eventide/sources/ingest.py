"""Ingestion: raw feeds to typed event tables, with a quarantine for bad rows.

Each ``ingest_*`` function is a narrow transformation (no shuffle): it converts
epoch numbers to event time, keeps text exactly as written, and splits rows
into the typed table and a quarantine with a reason.  ``publish_*`` jobs write
both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.eventtime import from_epoch_millis, from_epoch_seconds, utc_day
from eventide.functions.logparse import parse_access_line
from eventide.sources import sinks
from eventide.sources.tables import read_raw

ORDER_EVENT_TYPES = ("create", "pay")


@dataclass
class Ingested:
    """A typed table and its quarantine (rows that could not be typed)."""

    rows: DataFrame
    rejects: DataFrame


def _all_present(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for name in df.columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def ingest_behavior(raw: DataFrame) -> Ingested:
    """Clickstream: complete rows are typed; a row with any NULL field is quarantined."""
    complete = _all_present(raw)
    rows = raw.where(complete).select(
        "user_id", "item_id", "category_id", "behavior",
        from_epoch_seconds("ts_s").alias("ts"),
    )
    rejects = raw.where(~complete).withColumn("reason", F.lit("missing_field"))
    return Ingested(rows, rejects)


def behavior_events(raw: DataFrame) -> DataFrame:
    """Every clickstream row with event time, as the analyses count them.

    The analyses filter on ``behavior`` themselves, so a row with a missing
    category still counts as a page view.
    """
    return raw.select("user_id", "item_id", "category_id", "behavior",
                      from_epoch_seconds("ts_s").alias("ts"))


def ingest_access(raw: DataFrame) -> Ingested:
    """Web-server lines: strictly parsed requests, and rejected lines with a reason."""
    parsed = raw.select("line", parse_access_line(F.col("line")).alias("p"))
    rows = parsed.where(F.col("p.reason").isNull()).select(
        "p.ip", "p.user_id", "p.ts", "p.method", "p.url")
    rejects = parsed.where(F.col("p.reason").isNotNull()).select(
        "line", F.col("p.reason").alias("reason"))
    return Ingested(rows, rejects)


def _with_required(raw: DataFrame, required: list[str], *typed: str | F.Column) -> Ingested:
    """Type the rows whose key and time are present; quarantine the others."""
    present = _all_present(raw.select(*required))
    return Ingested(raw.where(present).select(*typed),
                    raw.where(~present).withColumn("reason", F.lit("missing_field")))


def ingest_ad_clicks(raw: DataFrame) -> Ingested:
    """Ad clicks; text stays exactly as written, and a missing place is no fault."""
    return _with_required(raw, ["user_id", "ad_id", "ts_s"], "user_id", "ad_id", "province",
                          "city", from_epoch_seconds("ts_s").alias("ts"))


def ingest_orders(raw: DataFrame) -> Ingested:
    """``create`` and ``pay`` events with an order and a time; other rows are quarantined."""
    known = F.coalesce(F.col("event_type").isin(*ORDER_EVENT_TYPES), F.lit(False))
    present = F.col("order_id").isNotNull() & F.col("ts_s").isNotNull()
    rows = raw.where(known & present).select("order_id", "event_type", "tx_id",
                                             from_epoch_seconds("ts_s").alias("ts"))
    rejects = raw.where(~known | ~present).withColumn(
        "reason", F.when(known, F.lit("missing_field")).otherwise(F.lit("unknown_event_type")))
    return Ingested(rows, rejects)


def ingest_receipts(raw: DataFrame) -> Ingested:
    """Payment receipts; one without a transaction id stays, to be reported as unmatched."""
    return _with_required(raw, ["ts_s"], "tx_id", "pay_channel",
                          from_epoch_seconds("ts_s").alias("ts"))


def ingest_market(raw: DataFrame) -> Ingested:
    """App-marketing events with millisecond event time."""
    return _with_required(raw, ["user_id", "ts_ms"], "user_id", "behavior", "channel",
                          from_epoch_millis("ts_ms").alias("ts"))


# ---------------------------------------------------------------- queries

def ingest_behavior_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_behavior(read_raw(spark, data_dir, "behavior_log")).rows


def ingest_access_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_access(read_raw(spark, data_dir, "access_log")).rows


def access_log_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_access(read_raw(spark, data_dir, "access_log")).rejects


def ingest_ad_click_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_ad_clicks(read_raw(spark, data_dir, "ad_click_log")).rows


def ingest_order_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_orders(read_raw(spark, data_dir, "order_log")).rows


def ingest_receipt_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_receipts(read_raw(spark, data_dir, "receipt_log")).rows


def ingest_market_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_market(read_raw(spark, data_dir, "market_events")).rows


# ---------------------------------------------------------------- publish jobs

def publish_behavior_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the typed clickstream partitioned by UTC date, and its quarantine.

    Returns the output paths and the number of quarantined rows.
    """
    result = ingest_behavior(read_raw(spark, data_dir, "behavior_log"))
    rows_path = f"{out_dir}/behavior_log"
    rejects_path = f"{out_dir}/behavior_log_rejects"
    sinks.write_table(result.rows.withColumn("date", utc_day("ts")), rows_path,
                      partition_by=["date"])
    sinks.write_table(result.rejects, rejects_path)
    rejected = spark.read.parquet(rejects_path).count()
    return {"rows": rows_path, "rejects": rejects_path, "rejected": rejected}


def _publish(result: Ingested, out_dir: str, table: str, by_date: bool = False) -> dict:
    """Write a typed table, by UTC date if asked, and its quarantine beside it."""
    rows_path, rejects_path = f"{out_dir}/{table}", f"{out_dir}/{table}_rejects"
    if by_date:
        sinks.write_table(result.rows.withColumn("date", utc_day("ts")), rows_path,
                          partition_by=["date"])
    else:
        sinks.write_table(result.rows, rows_path)
    sinks.write_table(result.rejects, rejects_path)
    return {"rows": rows_path, "rejects": rejects_path}


def publish_access_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the parsed requests and the quarantined lines with their reason."""
    return _publish(ingest_access(read_raw(spark, data_dir, "access_log")), out_dir, "access_log")


def publish_ad_click_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    return _publish(ingest_ad_clicks(read_raw(spark, data_dir, "ad_click_log")), out_dir,
                    "ad_click_log", by_date=True)


def publish_order_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    return _publish(ingest_orders(read_raw(spark, data_dir, "order_log")), out_dir, "order_log")


def publish_receipt_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    return _publish(ingest_receipts(read_raw(spark, data_dir, "receipt_log")), out_dir,
                    "receipt_log")


def publish_market_events(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    return _publish(ingest_market(read_raw(spark, data_dir, "market_events")), out_dir,
                    "market_events")


# ---------------------------------------------------------------- DuckDB statements

# Strict parse of a log line in DuckDB: split on single spaces keeping empty
# fields, at least seven fields, field 3 exactly dd/MM/yyyy:HH:mm:ss.
ACCESS_PARSE_SQL = """
SELECT line, f, len(f) AS n,
       CASE WHEN len(f) >= 7
             AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
FROM (SELECT line, string_split(line, ' ') AS f FROM access_log)
"""

INGEST_ACCESS_LOG_SQL = f"""
SELECT f[1] AS ip, f[2] AS user_id, CAST(ts AS TIMESTAMP) AS ts, f[6] AS method, f[7] AS url
FROM ({ACCESS_PARSE_SQL}) WHERE ts IS NOT NULL
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT line, CASE WHEN n < 7 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM ({ACCESS_PARSE_SQL}) WHERE ts IS NULL
"""

INGEST_BEHAVIOR_LOG_SQL = """
SELECT user_id, item_id, category_id, behavior, make_timestamp(ts_s * 1000000) AS ts
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND behavior IS NOT NULL AND ts_s IS NOT NULL
"""

INGEST_AD_CLICK_LOG_SQL = """
SELECT user_id, ad_id, province, city, make_timestamp(ts_s * 1000000) AS ts
FROM ad_click_log
"""

INGEST_ORDER_LOG_SQL = """
SELECT order_id, event_type, tx_id, make_timestamp(ts_s * 1000000) AS ts
FROM order_log WHERE event_type IN ('create', 'pay')
"""

INGEST_RECEIPT_LOG_SQL = """
SELECT tx_id, pay_channel, make_timestamp(ts_s * 1000000) AS ts FROM receipt_log
"""

INGEST_MARKET_EVENTS_SQL = """
SELECT user_id, behavior, channel, make_timestamp(ts_ms * 1000) AS ts FROM market_events
"""
