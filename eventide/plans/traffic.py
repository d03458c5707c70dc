"""Site traffic from the clickstream: page views and unique visitors.

Page views are rows with ``behavior`` exactly ``'pv'``.  Windows are one-hour
tumbling windows aligned to the epoch; days are UTC calendar days.

* ``page_views``: views per hour.  Map-side partial aggregation already
  keeps a hot item from concentrating work; ``salt_buckets`` adds the
  two-step salted count for sources where one window dominates.
* ``unique_visitors``: exact distinct users per hour.
* ``unique_visitors_bitmap``: distinct positions of users in a hashed bitmap
  (the project's string hash, seed 61, 2^29 bits), in bounded memory.
* ``unique_visitors_approx``: a HyperLogLog estimate per hour.
* ``hourly_traffic_summary`` and ``daily_traffic_summary`` combine them in
  one scan of the clickstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.eventtime import utc_day
from eventide.functions.hashing import decimal_text, string_hash_position
from eventide.functions.durations import spark_interval
from eventide.operators.windows import (
    approx_distinct,
    bitmap_distinct,
    routing_partitions,
    salted_count,
    tumbling_count,
    tumbling_distinct,
    window_end_of,
)
from eventide.plans.items import page_views_of
from eventide.sources import sinks
from eventide.sources.ingest import behavior_events
from eventide.sources.tables import read_raw

BITMAP_SEED = 61
BITMAP_BITS = 2 ** 29


def user_bit_position(seed: int = BITMAP_SEED, bits: int = BITMAP_BITS,
                      user: F.Column | None = None) -> F.Column:
    """Bitmap position of a user id: the string hash of its decimal text."""
    return string_hash_position(decimal_text(F.col("user_id") if user is None else user),
                                seed, bits)


def page_views(events: DataFrame, size: str = "1 hour",
               salt_buckets: int | None = None) -> DataFrame:
    """Page views per tumbling window: ``window_end, pv``."""
    views = page_views_of(events)
    if salt_buckets:
        return salted_count(views, "ts", size, salt_buckets, ["user_id", "item_id"], "pv")
    return tumbling_count(views, "ts", [], size, "pv")


def unique_visitors(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct users with a page view per tumbling window: ``window_end, uv``."""
    return tumbling_distinct(page_views_of(events), "ts", [], "user_id", size, "uv")


def unique_visitors_bitmap(events: DataFrame, size: str = "1 hour", seed: int = BITMAP_SEED,
                           bits: int = BITMAP_BITS) -> DataFrame:
    """Distinct bitmap positions of users per tumbling window: ``window_end, uv``."""
    return bitmap_distinct(page_views_of(events), "ts", "user_id",
                           lambda user: user_bit_position(seed, bits, user), size, "uv")


def unique_visitors_approx(events: DataFrame, size: str = "1 hour",
                           lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per window: ``window_end, uv_estimate``."""
    return approx_distinct(page_views_of(events), "ts", [], "user_id", size,
                           "uv_estimate", lg_k)


def hourly_traffic_summary(events: DataFrame, size: str = "1 hour", seed: int = BITMAP_SEED,
                           bits: int = BITMAP_BITS) -> DataFrame:
    """``window_end, pv, uv, uv_bitmap`` from one scan.

    Step one collapses rows to (window, user) with their view count; step two
    routes users by (window, bitmap bucket) and counts views, users and set
    bits per bucket after the shuffle; step three sums the buckets of each
    window.
    """
    views = page_views_of(events)
    per_user = (views.groupBy(F.window("ts", spark_interval(size)).alias("window"), "user_id")
                .agg(F.count(F.lit(1)).alias("__views")))
    pos = user_bit_position(seed, bits)
    located = per_user.select("window", "__views",
                              F.bitmap_bucket_number(pos).alias("__bucket"),
                              F.bitmap_bit_position(pos).alias("__bit"))
    per_bucket = (located.repartition(routing_partitions(events.sparkSession),
                                      "window", "__bucket")
                  .groupBy("window", "__bucket")
                  .agg(F.sum("__views").alias("__pv"),
                       F.count(F.lit(1)).alias("__uv"),
                       F.bitmap_count(F.bitmap_construct_agg("__bit")).alias("__bits")))
    return (per_bucket.groupBy("window")
            .agg(F.sum("__pv").cast("bigint").alias("pv"),
                 F.sum("__uv").cast("bigint").alias("uv"),
                 F.sum("__bits").cast("bigint").alias("uv_bitmap"))
            .select(window_end_of(), "pv", "uv", "uv_bitmap"))


def daily_traffic_summary(events: DataFrame) -> DataFrame:
    """``day, pv, uv, buys, buyers`` per UTC day, from one scan.

    Rows are first collapsed to (day, user) with that user's views and buys,
    so distinct users are counted without a second pass.
    """
    b = F.col("behavior")
    per_user = (events.groupBy(utc_day("ts").alias("day"), "user_id")
                .agg(F.count_if(b == F.lit("pv")).alias("__pv"),
                     F.count_if(b == F.lit("buy")).alias("__buy")))
    return (per_user.groupBy("day")
            .agg(F.sum("__pv").cast("bigint").alias("pv"),
                 F.count_if(F.col("__pv") > 0).alias("uv"),
                 F.sum("__buy").cast("bigint").alias("buys"),
                 F.count_if(F.col("__buy") > 0).alias("buyers")))


# ---------------------------------------------------------------- queries

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_events(read_raw(spark, data_dir, "behavior_log"))


def page_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(_events(spark, data_dir))


def page_views_salted_query(spark: SparkSession, data_dir: str,
                            salt_buckets: int = 16) -> DataFrame:
    """Hourly page views through the two-step salted count; equals ``page_views``."""
    return page_views(_events(spark, data_dir), salt_buckets=salt_buckets)


def unique_visitors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors(_events(spark, data_dir))


def unique_visitors_bitmap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_bitmap(_events(spark, data_dir))


def unique_visitors_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_approx(_events(spark, data_dir))


def hourly_traffic_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic_summary(_events(spark, data_dir))


def daily_traffic_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_traffic_summary(_events(spark, data_dir))


def write_page_views(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write hourly page-view totals to a result table."""
    return sinks.write_table(page_views_query(spark, data_dir), f"{out_dir}/page_views")


# ---------------------------------------------------------------- DuckDB statements

_HOUR_END = "make_timestamp((ts_s // 3600 + 1) * 3600 * 1000000)"

# The project's string hash of a user id's decimal text, in DuckDB.
_BITMAP_POSITION = (
    "list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
    "lambda c: CAST(unicode(c) AS BIGINT)), lambda a, c: (a * 61 + c) % 4294967296, "
    "CAST(0 AS BIGINT)) % 536870912"
)

PAGE_VIEWS_SQL = f"""
SELECT {_HOUR_END} AS window_end, count(*) AS pv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = f"""
SELECT {_HOUR_END} AS window_end, count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT {_HOUR_END} AS window_end, count(DISTINCT {_BITMAP_POSITION}) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT {_HOUR_END} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(DISTINCT {_BITMAP_POSITION}) AS uv_bitmap
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

DAILY_TRAFFIC_SUMMARY_SQL = """
SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS uv,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM behavior_log GROUP BY 1
"""
