"""App-marketing channel activity.

Events are counted per acquisition channel and behaviour, with text compared
exactly (the legacy spelling ``dowload`` and ``INSTALL`` stay separate groups
and a NULL channel is its own group).  ``channel_stats`` uses ten-minute
windows sliding by ten seconds: each event lies in 60 windows, so counting goes
through ten-second panes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.durations import spark_interval
from eventide.functions.eventtime import utc_day
from eventide.operators.windows import sliding_count, window_end_of
from eventide.sources.ingest import ingest_market
from eventide.sources.tables import read_raw


def channel_behavior(channel: F.Column, behavior: F.Column) -> F.Column:
    """``channel + '_' + behavior``; NULL when either side is NULL."""
    return F.concat(channel, F.lit("_"), behavior)


def channel_stats(events: DataFrame, size: str = "10 minutes",
                  slide: str = "10 seconds") -> DataFrame:
    """``window_end, channel, behavior, channel_behavior, cnt`` per sliding window."""
    counts = sliding_count(events, "ts", ["channel", "behavior"], size, slide)
    return counts.select("window_end", "channel", "behavior",
                         channel_behavior(F.col("channel"), F.col("behavior"))
                         .alias("channel_behavior"),
                         "cnt")


def channel_unique_devices(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """``window_end, channel, devices, events`` per tumbling window.

    Rows collapse to (window, channel, device) first, so distinct devices and
    all events come out of the same two-step aggregation.
    """
    per_device = (events.groupBy(F.window("ts", spark_interval(size)).alias("window"),
                                 "channel", "user_id")
                  .agg(F.count(F.lit(1)).alias("__n")))
    return (per_device.groupBy("window", "channel")
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.sum("__n").cast("bigint").alias("events"))
            .select(window_end_of(), "channel", "devices", "events"))


def channel_install_rate(events: DataFrame) -> DataFrame:
    """``day, channel, views, installs, install_rate``; the rate is NULL without views."""
    counts = events.groupBy(utc_day("ts").alias("day"), "channel").agg(
        F.count_if(F.col("behavior") == "view").alias("views"),
        F.count_if(F.col("behavior") == "install").alias("installs"))
    return counts.withColumn("install_rate", F.when(F.col("views") > 0, F.col("installs") / F.col("views")))


# ---------------------------------------------------------------- queries

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_market(read_raw(spark, data_dir, "market_events")).rows


def channel_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_stats(_events(spark, data_dir))


def channel_unique_devices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_unique_devices(_events(spark, data_dir))


def channel_install_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_install_rate(_events(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

CHANNEL_STATS_SQL = """
SELECT make_timestamp((ts_ms // 10000 + h.range) * 10000 * 1000) AS window_end,
       channel, behavior, channel || '_' || behavior AS channel_behavior, count(*) AS cnt
FROM market_events, range(1, 61) AS h
GROUP BY 1, 2, 3
"""

CHANNEL_UNIQUE_DEVICES_SQL = """
SELECT make_timestamp((ts_ms // 3600000 + 1) * 3600000 * 1000) AS window_end,
       channel, count(DISTINCT user_id) AS devices, count(*) AS events
FROM market_events
GROUP BY 1, 2
"""

CHANNEL_INSTALL_RATE_SQL = """
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, channel,
       count(*) FILTER (WHERE behavior = 'view') AS views,
       count(*) FILTER (WHERE behavior = 'install') AS installs,
       count(*) FILTER (WHERE behavior = 'install')
         / nullif(count(*) FILTER (WHERE behavior = 'view'), 0) AS install_rate
FROM market_events GROUP BY 1, 2
"""
