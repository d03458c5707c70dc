"""What shoppers do with items, from the clickstream: carts left behind, funnels, next items, profiles.

* ``abandoned_carts``: items put in the cart a day or more ago and not bought since.
* ``purchase_funnel``: per item, shoppers who viewed it, then put it in the cart, then bought it.
* ``next_viewed_items``: per item, the items most shoppers viewed directly after it.
* ``user_profiles``: activity, purchases, favourite category and ad clicks of each shopper.

Rows are summed per user and item, or per user and time block, before anything is put in order,
so a crawler account costs no task its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_millis
from eventide.functions.eventtime import utc_day
from eventide.operators.ranking import top_n
from eventide.plans.items import page_views_of
from eventide.session import shuffle_partitions
from eventide.sources.ingest import behavior_events, ingest_ad_clicks
from eventide.sources.tables import read_raw


def _time_of(behavior: str) -> F.Column:
    return F.when(F.col("behavior") == F.lit(behavior), F.col("ts"))


def abandoned_carts(events: DataFrame, after: str = "24 hours") -> DataFrame:
    """``user_id, item_id, cart_ts`` of carts without a later purchase, as of the newest event."""
    as_of = events.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
    pairs = events.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id").agg(
        F.max(_time_of("cart")).alias("cart_ts"), F.max(_time_of("buy")).alias("bought_ts"))
    unsold = F.col("bought_ts").isNull() | (F.col("bought_ts") < F.col("cart_ts"))
    old = F.unix_micros("cart_ts") <= as_of - to_millis(after) * 1000
    return pairs.where(unsold & old).select("user_id", "item_id", "cart_ts")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """``item_id, viewers, carted, buyers``: shoppers by the last step they reached in order.

    A shopper has carted an item with a cart after the first view, and bought it with such a cart
    before the last purchase.  The first and the last cart nearly always tell; the carts between
    them are looked up only for shoppers whose first cart was too early and whose last was too late.
    """
    pairs = events.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy("user_id", "item_id").agg(
        F.min(_time_of("pv")).alias("viewed"), F.max(_time_of("buy")).alias("bought"),
        F.min(_time_of("cart")).alias("first_cart"), F.max(_time_of("cart")).alias("last_cart")).where("viewed IS NOT NULL")
    in_order = [F.col(cart).between(F.col("viewed"), F.col("bought")) for cart in ("first_cart", "last_cart")]
    steps = pairs.select("item_id", F.lit(1).alias("viewed"), (F.col("last_cart") >= F.col("viewed")).alias("carted"),
                         (in_order[0] | in_order[1]).alias("bought"))
    unclear = pairs.where("first_cart < viewed AND viewed <= bought AND bought < last_cart")
    carts = events.where(F.col("behavior") == F.lit("cart")).select("user_id", "item_id", "ts")
    # Null-safe equality adds no filter to the pairs, so Spark shuffles them once for both uses.
    same = F.col("c.user_id").eqNullSafe(F.col("p.user_id")) & F.col("c.item_id").eqNullSafe(F.col("p.item_id"))
    between = carts.alias("c").join(unclear.alias("p"), same & F.col("ts").between(F.col("viewed"), F.col("bought"))).select(
        "p.user_id", "p.item_id").distinct()
    more = between.select("item_id", F.lit(0).alias("viewed"), F.lit(False).alias("carted"), F.lit(True).alias("bought"))
    return steps.unionByName(more).groupBy("item_id").agg(
        F.sum("viewed").alias("viewers"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("buyers"))


def item_steps(events: DataFrame, gap: str) -> DataFrame:
    """``user_id, item_id, next_item_id``: shoppers who went from one item to another within ``gap``.

    Events are put in order within blocks of time; the last one of a block is followed by the
    first of the user's next one.  Blocks are dealt over all shuffle partitions, as Spark would
    otherwise join small ones until a task holds too much to sort.
    """
    gap_us = to_millis(gap) * 1000
    views = events.select(
        "user_id", F.floor(F.unix_micros("ts") / F.lit(gap_us)).alias("block"),
        F.struct(F.unix_micros("ts").alias("us"), "item_id").alias("view")).distinct().repartition(
            shuffle_partitions(events.sparkSession), "user_id", "block")
    inside = views.withColumn("before", F.lag("view").over(Window.partitionBy("user_id", "block").orderBy("view")))
    blocks = views.groupBy("user_id", "block").agg(F.min("view").alias("view"), F.max("view").alias("last"))
    between = blocks.withColumn("before", F.lag("last").over(Window.partitionBy("user_id").orderBy("block")))
    steps = inside.select("user_id", "before", "view").unionByName(between.select("user_id", "before", "view"))
    close = F.col("view.us") - F.col("before.us") < F.lit(gap_us)
    return steps.where(close & (F.col("before.item_id") != F.col("view.item_id"))).select(
        "user_id", F.col("before.item_id").alias("item_id"), F.col("view.item_id").alias("next_item_id")).distinct()


def next_viewed_items(events: DataFrame, gap: str = "30 minutes", n: int = 10) -> DataFrame:
    """``item_id, next_item_id, users, rnk``: the ``n`` items most shoppers viewed next within ``gap``."""
    pairs = item_steps(page_views_of(events), gap)
    users = pairs.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("users"))
    return top_n(users, ["item_id"], [F.col("users").desc(), F.col("next_item_id").asc()], n)


def user_profiles(events: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per user of either table, with activity in both and the category viewed most."""
    none = F.lit(None).cast("string")
    rows = events.select("user_id", "ts", "behavior", F.lit(0).alias("click")).unionByName(
        clicks.select("user_id", "ts", none.alias("behavior"), F.lit(1).alias("click")))
    days = rows.groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count_if(F.col("behavior") == F.lit("pv")).alias("page_views"),
        F.count_if(F.col("behavior") == F.lit("buy")).alias("purchases"), F.sum("click").alias("ad_clicks"))
    activity = days.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("active_days"),
        *(F.sum(c).alias(c) for c in ("page_views", "purchases", "ad_clicks")))
    viewed = page_views_of(events).where("category_id IS NOT NULL").groupBy("user_id", "category_id").count()
    favourite = viewed.groupBy("user_id").agg(
        F.min(F.struct((-F.col("count")).alias("views"), "category_id")).alias("favourite"))
    return activity.join(favourite, "user_id", "left").select(
        "user_id", "first_seen", "last_seen", "active_days", "page_views", "purchases",
        F.col("favourite.category_id").alias("favourite_category"), "ad_clicks")


# ---------------------------------------------------------------- queries

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_events(read_raw(spark, data_dir, "behavior_log"))


def abandoned_carts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandoned_carts(_events(spark, data_dir))


def purchase_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(_events(spark, data_dir))


def next_viewed_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_viewed_items(_events(spark, data_dir))


def user_profiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profiles(_events(spark, data_dir), ingest_ad_clicks(read_raw(spark, data_dir, "ad_click_log")).rows)


# ---------------------------------------------------------------- DuckDB statements

ABANDONED_CARTS_SQL = """
SELECT user_id, item_id, make_timestamp(cart_s * 1000000) AS cart_ts
FROM (SELECT user_id, item_id, max(ts_s) FILTER (WHERE behavior = 'cart') AS cart_s,
             max(ts_s) FILTER (WHERE behavior = 'buy') AS buy_s
      FROM behavior_log GROUP BY user_id, item_id)
WHERE coalesce(buy_s < cart_s, true) AND cart_s <= (SELECT max(ts_s) FROM behavior_log) - 86400
"""

PURCHASE_FUNNEL_SQL = """
WITH pv AS (SELECT user_id, item_id, min(ts_s) AS ts_s FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL),
cart AS (SELECT pv.user_id, pv.item_id, min(c.ts_s) AS ts_s FROM pv JOIN behavior_log c
         ON c.user_id = pv.user_id AND c.item_id = pv.item_id AND c.behavior = 'cart' AND c.ts_s >= pv.ts_s
         GROUP BY ALL),
buy AS (SELECT DISTINCT cart.user_id, cart.item_id FROM cart JOIN behavior_log b
        ON b.user_id = cart.user_id AND b.item_id = cart.item_id AND b.behavior = 'buy' AND b.ts_s >= cart.ts_s)
SELECT pv.item_id, count(*) AS viewers, count(cart.user_id) AS carted, count(buy.user_id) AS buyers
FROM pv LEFT JOIN cart ON cart.user_id = pv.user_id AND cart.item_id = pv.item_id
LEFT JOIN buy ON buy.user_id = pv.user_id AND buy.item_id = pv.item_id
GROUP BY pv.item_id
"""

NEXT_VIEWED_ITEMS_SQL = """
WITH steps AS (
  SELECT user_id, ts_s, item_id AS next_item_id,
         lag(item_id) OVER per_user AS item_id, lag(ts_s) OVER per_user AS before_s
  FROM behavior_log WHERE behavior = 'pv' WINDOW per_user AS (PARTITION BY user_id ORDER BY ts_s, item_id)),
pairs AS (SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM steps
          WHERE ts_s - before_s < 1800 AND item_id <> next_item_id GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) AS rnk
FROM pairs QUALIFY rnk <= 10
"""

USER_PROFILES_SQL = """
WITH both_logs AS (SELECT user_id, ts_s, behavior, 0 AS click FROM behavior_log
                   UNION ALL SELECT user_id, ts_s, NULL, 1 FROM ad_click_log),
favourite AS (SELECT user_id, category_id FROM behavior_log
              WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1)
SELECT b.user_id, make_timestamp(min(ts_s) * 1000000) AS first_seen,
       make_timestamp(max(ts_s) * 1000000) AS last_seen, count(DISTINCT ts_s // 86400) AS active_days,
       count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases,
       any_value(f.category_id) AS favourite_category, CAST(sum(click) AS BIGINT) AS ad_clicks
FROM both_logs b LEFT JOIN favourite f ON f.user_id = b.user_id GROUP BY b.user_id
"""
