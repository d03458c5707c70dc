"""Campaign results: purchases credited to the ad that the buyer clicked last.

Only clicks that the fraud cap lets pass can earn a purchase, and only for 24 hours.  A click
is copied into its own 24-hour block and the next, so a purchase finds its click within the
buyer's block.  Clicks and purchases of one user and second are merged first, which bounds the
rows of a block however busy the user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_millis
from eventide.plans.ads import AD_CLICK_CAP_SQL, passed_clicks
from eventide.sources.ingest import behavior_events, ingest_ad_clicks
from eventide.sources.tables import read_raw


def credited_purchases(clicks: DataFrame, purchases: DataFrame,
                       within: str = "24 hours") -> DataFrame:
    """``user_id, ad_id, purchases``: purchases by the last ad clicked less than ``within`` before.

    Of the ads that a user clicks at the same time, the smallest id counts.
    """
    within_us = to_millis(within) * 1000
    block = F.floor(F.unix_micros("ts") / F.lit(within_us))
    clicked = (clicks.groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id"))
               .select("user_id", F.explode(F.array(block, block + 1)).alias("block"), "ts",
                       F.struct("ts", "ad_id").alias("click"), F.lit(0).cast("bigint").alias("bought")))
    bought = (purchases.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("bought"))
              .select("user_id", block.alias("block"), "ts",
                      F.lit(None).cast(clicked.schema["click"].dataType).alias("click"), "bought"))
    # Clicks have bought nothing, so they come before the purchases of the same second.
    so_far = (Window.partitionBy("user_id", "block").orderBy("ts", "bought")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (clicked.unionByName(bought)
            .withColumn("click", F.last("click", ignorenulls=True).over(so_far))
            .where((F.col("bought") > 0) & F.col("user_id").isNotNull()))
    recent = F.unix_micros("ts") - F.unix_micros("click.ts") < F.lit(within_us)
    return (last.where(recent).groupBy("user_id", F.col("click.ad_id").alias("ad_id"))
            .agg(F.sum("bought").alias("purchases")))


def ad_conversions(clicks: DataFrame, events: DataFrame, max_count: int = 100) -> DataFrame:
    """``ad_id, clicks, purchases, buyers`` for every ad with a passed click."""
    passed = passed_clicks(clicks, max_count)
    credited = (credited_purchases(passed, events.where(F.col("behavior") == F.lit("buy")))
                .groupBy("ad_id").agg(F.sum("purchases").alias("purchases"),
                                      F.count(F.lit(1)).alias("buyers")))
    return (passed.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
            .join(credited, "ad_id", "left").fillna(0, ["purchases", "buyers"]))


def ad_conversions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_conversions(ingest_ad_clicks(read_raw(spark, data_dir, "ad_click_log")).rows,
                          behavior_events(read_raw(spark, data_dir, "behavior_log")))


AD_CONVERSIONS_SQL = f"""
WITH passed AS (SELECT user_id, ad_id, epoch_us(ts) // 1000000 AS ts_s
                FROM ({AD_CLICK_CAP_SQL}) WHERE status = 'pass'),
buys AS (SELECT row_number() OVER () AS buy, user_id, ts_s
         FROM behavior_log WHERE behavior = 'buy'),
credited AS (
  SELECT ad_id, buy, user_id FROM (
    SELECT c.ad_id, b.buy, b.user_id,
           row_number() OVER (PARTITION BY b.buy ORDER BY c.ts_s DESC, c.ad_id) AS place
    FROM buys b JOIN passed c
      ON b.user_id = c.user_id AND c.ts_s <= b.ts_s AND b.ts_s - c.ts_s < 86400)
  WHERE place = 1),
sales AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers
          FROM credited GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks FROM passed GROUP BY ad_id) LEFT JOIN sales USING (ad_id)
"""
