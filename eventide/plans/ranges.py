"""Reports over any range of days, answered from small hourly summaries.

The clickstream is read once, to store a summary per hour; long look-backs then read only those.

* ``visitors_by_day_range``: unique visitors, from bitmaps of hashed user ids.  Sets that
  overlap can be joined, unlike counts.
* ``frequent_items_by_day_range``: items with a noticeable share of page views, from frequent-item
  sketches of bounded size.

For every first day, summaries are merged day by day, so each further last day costs one merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.durations import spark_interval
from eventide.functions.eventtime import utc_day
from eventide.operators.windows import window_bitmaps
from eventide.plans.items import page_views_of
from eventide.plans.traffic import user_bit_position
from eventide.session import stored
from eventide.sources.ingest import behavior_events
from eventide.sources.tables import read_raw

_HOUR = "1 hour"
TRACKED_ITEMS = 40_000
# A sketch of 40,000 items has 65,536 places; its counts are too high by at most this share of all.
SKETCH_ERROR = 3.5 / 65_536
LEAST_SHARE = 1 / 10_000  # of page views, for an item to be reported
_REPORTED = 10_000  # no more items can have that share


def _from_every_day(daily: DataFrame) -> DataFrame:
    """Each day's summaries once for every ``first_day`` at or before it."""
    days = daily.select(F.col("day").alias("first_day")).distinct()
    return daily.join(days, F.col("first_day") <= F.col("day"))


def visitor_bitmaps(events: DataFrame) -> DataFrame:
    """``day, hour, bucket, bitmap``: the visitors of each hour as bitmaps of hashed ids."""
    hourly = window_bitmaps(page_views_of(events), "ts", "user_id",
                            lambda user: user_bit_position(user=user), _HOUR)
    return hourly.select(utc_day("window.start").alias("day"), F.col("window.start").alias("hour"),
                         "bucket", "bitmap")


def visitors_by_day_range(bitmaps: DataFrame) -> DataFrame:
    """``first_day, last_day, uv`` from hourly bitmaps, for every pair of days with visitors.

    A day adds to a range the bits that no earlier day of it had, which can be summed over buckets.
    """
    daily = bitmaps.groupBy("day", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    so_far = Window.partitionBy("first_day", "bucket").orderBy("day")
    seen = _from_every_day(daily).withColumn("seen", F.bitmap_count(F.bitmap_or_agg("bitmap").over(so_far)))
    added = F.col("seen") - F.lag("seen", 1, 0).over(so_far)
    per_day = seen.withColumn("added", added).groupBy("first_day", "day").agg(F.sum("added").alias("added"))
    total = F.sum("added").over(Window.partitionBy("first_day").orderBy("day"))
    return per_day.select("first_day", F.col("day").alias("last_day"), total.alias("uv"))


def item_sketches(events: DataFrame) -> DataFrame:
    """``day, hour, pv, items``: page views of each hour and a sketch of their items."""
    hourly = page_views_of(events).groupBy(F.window("ts", spark_interval(_HOUR)).alias("window")).agg(
        F.count(F.lit(1)).alias("pv"), F.expr(f"approx_top_k_accumulate(item_id, {TRACKED_ITEMS})").alias("items"))
    return hourly.select(utc_day("window.start").alias("day"), F.col("window.start").alias("hour"), "pv", "items")


def frequent_items_by_day_range(sketches: DataFrame) -> DataFrame:
    """``first_day, last_day, item_id, cnt_estimate`` from hourly sketches.

    Every item with at least a 5,000th of a range's page views is there, and none with less than a
    10,000th; counts are too high by at most ``SKETCH_ERROR`` of all page views.
    """
    combined = f"approx_top_k_combine(items, {TRACKED_ITEMS})"
    daily = sketches.groupBy("day").agg(F.sum("pv").alias("pv"), F.expr(combined).alias("items"))
    so_far = "OVER (PARTITION BY first_day ORDER BY day)"
    ranges = _from_every_day(daily).select(
        "first_day", F.col("day").alias("last_day"), F.expr(f"sum(pv) {so_far}").alias("pv"),
        F.expr(f"{combined} {so_far}").alias("items"))
    found = ranges.select("first_day", "last_day", "pv", F.inline(F.expr(f"approx_top_k_estimate(items, {_REPORTED})")))
    return found.where(F.col("count") >= (LEAST_SHARE + SKETCH_ERROR) * F.col("pv")).select(
        "first_day", "last_day", F.col("item").alias("item_id"), F.col("count").alias("cnt_estimate"))


# ---------------------------------------------------------------- queries

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_events(read_raw(spark, data_dir, "behavior_log"))


def visitors_by_day_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors_by_day_range(stored(visitor_bitmaps(_events(spark, data_dir)), "visitor-bitmaps"))


def frequent_items_by_day_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_items_by_day_range(stored(item_sketches(_events(spark, data_dir)), "item-sketches"))


# ---------------------------------------------------------------- DuckDB statements

VISITORS_BY_DAY_RANGE_SQL = """
WITH visits AS (
  SELECT DISTINCT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''),
                                    lambda c: CAST(unicode(c) AS BIGINT)),
                     lambda a, c: (a * 61 + c) % 4294967296, CAST(0 AS BIGINT)) % 536870912 AS position
  FROM behavior_log WHERE behavior = 'pv'),
days AS (SELECT DISTINCT day FROM visits)
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT position) AS uv
FROM days a JOIN days b ON a.day <= b.day JOIN visits v ON v.day BETWEEN a.day AND b.day
GROUP BY ALL
"""
