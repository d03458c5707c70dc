"""Declared schemas of the raw feeds and of the typed tables built from them.

Nothing is inferred: the raw feeds are headerless text or Parquet with a fixed
field order, so each one has a ``StructType`` here.  Raw times are epoch
numbers (``ts_s`` seconds, ``ts_ms`` milliseconds); typed tables replace them
with an event-time column ``ts``.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]),
    "access_log": T.StructType([
        T.StructField("line", T.StringType()),
    ]),
    "ad_click_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]),
    "order_log": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]),
    "receipt_log": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]),
    "market_events": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

TYPED_SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "access_log": T.StructType([
        T.StructField("ip", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
    ]),
    "ad_click_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "order_log": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "receipt_log": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "market_events": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
}
