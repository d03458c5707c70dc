"""Shop visits from the clickstream: sessions of each user, and how many users return.

* ``user_sessions`` cuts a user's events wherever they pause for ``gap`` or longer.
  Events in one epoch-aligned block of that length are always closer than that, so each
  block is summed first and only blocks are put in order: a crawler account costs one
  row per half hour, however many events it sends.
* ``visitor_retention`` follows the users first seen on a day through the later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_millis
from eventide.functions.eventtime import utc_day
from eventide.plans.items import page_views_of
from eventide.sources.ingest import behavior_events
from eventide.sources.tables import read_raw


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """``user_id, session_start, session_end, events, page_views, purchases`` per session.

    A pause of exactly ``gap`` starts a new session.
    """
    gap_us = to_millis(gap) * 1000
    blocks = (events.groupBy("user_id", F.floor(F.unix_micros("ts") / F.lit(gap_us)).alias("block"))
              .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                   F.count(F.lit(1)).alias("events"),
                   F.count_if(F.col("behavior") == F.lit("pv")).alias("page_views"),
                   F.count_if(F.col("behavior") == F.lit("buy")).alias("purchases")))
    in_order = Window.partitionBy("user_id").orderBy("block")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    return (blocks.withColumn("starts", (pause >= F.lit(gap_us)).cast("int"))
            .withColumn("session", F.coalesce(F.sum("starts").over(in_order), F.lit(0)))
            .groupBy("user_id", "session")
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
                 *(F.sum(c).alias(c) for c in ("events", "page_views", "purchases")))
            .drop("session"))


def visitor_retention(events: DataFrame) -> DataFrame:
    """``cohort_day, day, visitors, cohort_size``: users first seen on a day, by day of visit."""
    visits = (page_views_of(events).where(F.col("user_id").isNotNull())
              .select("user_id", utc_day("ts").alias("day")).distinct())
    cohorts = visits.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    visitors = cohorts.groupBy("cohort_day", "day").agg(F.count(F.lit(1)).alias("visitors"))
    first_day = F.when(F.col("day") == F.col("cohort_day"), F.col("visitors"))
    return visitors.withColumn("cohort_size",
                               F.max(first_day).over(Window.partitionBy("cohort_day")))


# ---------------------------------------------------------------- queries

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_events(read_raw(spark, data_dir, "behavior_log"))


def user_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(_events(spark, data_dir))


def visitor_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention(_events(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

USER_SESSIONS_SQL = """
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS session_start,
       make_timestamp(max(ts_s) * 1000000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_s ROWS UNBOUNDED PRECEDING)
                  AS session
      FROM (SELECT *, CASE WHEN ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) >= 1800
                           THEN 1 ELSE 0 END AS starts
            FROM behavior_log))
GROUP BY user_id, session
"""

VISITOR_RETENTION_SQL = """
WITH visits AS (
  SELECT DISTINCT user_id, CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day
  FROM behavior_log WHERE behavior = 'pv'),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM visits GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day, count(*) AS visitors, any_value(cohort_size) AS cohort_size
FROM visits JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day
"""
