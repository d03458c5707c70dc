"""Comma-separated feeds read as plain text: typed rows, and malformed lines with a reason.

A line is split at every comma, without quoting.  The first fault found is its reason:

* ``field_count``: not one field per column;
* ``missing_field``: an empty field in a column that must have a value;
* ``bad_value``: a number that is none or doesn't fit its column, a time beyond what a timestamp
  can hold (some 292,000 years), or an unknown order event.

Works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.eventtime import from_epoch_seconds
from eventide.sources.ingest import ORDER_EVENT_TYPES, Ingested
from eventide.sources.schemas import RAW_SCHEMAS

TEXT_FEEDS = ("behavior_log", "ad_click_log", "order_log", "receipt_log")
_MAY_BE_EMPTY = {"ad_click_log": {"province", "city"}, "order_log": {"tx_id"},
                 "receipt_log": {"pay_channel"}}
_LAST_SECOND = (2 ** 63 - 1) // 1_000_000  # timestamps count microseconds in 64 bits


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def parse_feed_lines(lines: DataFrame, table: str) -> Ingested:
    """Type the ``line`` column of one feed; rejects have ``line`` and ``reason``."""
    columns = RAW_SCHEMAS[table].fields
    text = {c.name: F.get("fields", F.lit(i)) for i, c in enumerate(columns)}
    typed = {c.name: F.nullif(text[c.name], F.lit("")) if isinstance(c.dataType, T.StringType)
             else text[c.name].try_cast(c.dataType) for c in columns}
    missing = [text[c.name] == F.lit("") for c in columns
               if c.name not in _MAY_BE_EMPTY.get(table, ())]
    bad = [~text[c.name].rlike("^-?[0-9]+$") | typed[c.name].isNull() for c in columns
           if not isinstance(c.dataType, T.StringType)]
    bad.append(~typed["ts_s"].between(-_LAST_SECOND, _LAST_SECOND))
    if table == "order_log":
        bad.append(~text["event_type"].isin(*ORDER_EVENT_TYPES))
    reason = (F.when(F.size("fields") != len(columns), F.lit("field_count"))
              .when(_any(missing), F.lit("missing_field")).when(_any(bad), F.lit("bad_value")))
    judged = (lines.select("line", F.split("line", ",", -1).alias("fields"))
              .withColumn("reason", reason))
    rows = judged.where(F.col("reason").isNull()).select(
        *(typed[c.name].alias(c.name) for c in columns if c.name != "ts_s"),
        typed["ts_s"].alias("ts_s"))
    return Ingested(rows.withColumn("ts", from_epoch_seconds("ts_s")).drop("ts_s"),
                    judged.where(F.col("reason").isNotNull()).select("line", "reason"))
