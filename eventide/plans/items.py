"""Trending items from the shop clickstream.

The ranking counts page views (``behavior`` exactly ``'pv'``) per item in
one-hour windows sliding by five minutes and keeps the top items of each
window.  Counting uses panes (see ``operators.windows``) and ranking uses a
per-window group limit, so neither a hot item nor a window with many items
concentrates work in one task.

Every ``*_query(spark, data_dir)`` reads the raw ``behavior_log`` table from
``data_dir``; the DataFrame functions take typed clickstream rows.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables registered as views, and the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.durations import to_millis
from eventide.functions.eventtime import utc_day
from eventide.operators.ranking import ranked_list, top_n
from eventide.operators.windows import routing_partitions, sliding_count
from eventide.sources import sinks
from eventide.sources.ingest import behavior_events
from eventide.sources.tables import read_raw

PAGE_VIEW = "pv"
# Behaviour values of the shop funnel, matched exactly.
FUNNEL_BEHAVIORS = ("pv", "cart", "fav", "buy")


def page_views_of(events: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``'pv'`` (case-sensitive, untrimmed)."""
    return events.where(F.col("behavior") == F.lit(PAGE_VIEW))


def item_window_counts(events: DataFrame, size: str = "1 hour",
                       slide: str = "5 minutes") -> DataFrame:
    """Page views per item per sliding window: ``window_end, item_id, cnt``."""
    return sliding_count(page_views_of(events), "ts", ["item_id"], size, slide)


def hot_items(events: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
              n: int = 10) -> DataFrame:
    """The ``n`` most-viewed items per sliding window: ``window_end, item_id, cnt, rnk``.

    Ties are broken by ``item_id`` ascending.
    """
    counts = item_window_counts(events, size, slide)
    return top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)


def hot_items_list(events: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                   n: int = 10) -> DataFrame:
    """One row per window with its ordered ranking: ``window_end, top_items``."""
    return ranked_list(hot_items(events, size, slide, n), "window_end",
                       ["item_id", "cnt"], "top_items")


def hot_categories(events: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                   n: int = 10) -> DataFrame:
    """The ``n`` categories with most page views per sliding window."""
    views = page_views_of(events).where(F.col("category_id").isNotNull())
    counts = sliding_count(views, "ts", ["category_id"], size, slide)
    return top_n(counts, ["window_end"],
                 [F.col("cnt").desc(), F.col("category_id").asc()], n)


# Trending items stated in Spark SQL over a view of (item_id, behavior, ts).  Views
# are counted per slide-wide pane (a tumbling window); pane counts are routed by
# item, where even a hot item has at most one row per pane, and each pane count is
# added to the size/slide hopping windows that contain it without another shuffle.
HOT_ITEMS_SPARK_SQL = """
WITH panes AS (
  SELECT window(ts, '{slide}').start AS pane_start, item_id, count(*) AS n
  FROM {view}
  WHERE behavior = 'pv'
  GROUP BY window(ts, '{slide}'), item_id
),
routed AS (
  SELECT /*+ REPARTITION({partitions}, item_id) */ * FROM panes
),
counts AS (
  SELECT window_end, item_id, sum(n) AS cnt
  FROM routed
  LATERAL VIEW explode(sequence(pane_start + INTERVAL '{slide}',
                                pane_start + INTERVAL '{size}',
                                INTERVAL '{slide}')) ends AS window_end
  GROUP BY window_end, item_id
),
ranked AS (
  SELECT window_end, item_id, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS rnk
  FROM counts
)
SELECT window_end, item_id, CAST(cnt AS BIGINT) AS cnt, CAST(rnk AS BIGINT) AS rnk
FROM ranked
WHERE rnk <= {n}
"""


def hot_items_sql(spark: SparkSession, events: DataFrame, size: str = "1 hour",
                  slide: str = "5 minutes", n: int = 5,
                  view: str = "user_behavior") -> DataFrame:
    """Trending items through ``spark.sql`` over a temp view named ``view``.

    ``size`` must be a multiple of ``slide`` (hopping windows built from panes).
    """
    if to_millis(size) % to_millis(slide):
        raise ValueError("size must be a multiple of slide")
    events.select("item_id", "behavior", "ts").createOrReplaceTempView(view)
    return spark.sql(HOT_ITEMS_SPARK_SQL.format(size=size, slide=slide, view=view, n=n,
                                                partitions=routing_partitions(spark)))


def item_daily_behavior_counts(events: DataFrame) -> DataFrame:
    """Funnel counts per item and UTC day: ``day, item_id, pv, cart, fav, buy, other``."""
    b = F.col("behavior")
    known = b.isin(*FUNNEL_BEHAVIORS)
    aggs = [F.count_if(b == F.lit(v)).alias(v) for v in FUNNEL_BEHAVIORS]
    aggs.append(F.count_if(b.isNull() | ~known).alias("other"))
    return events.groupBy(utc_day("ts").alias("day"), "item_id").agg(*aggs)


# ---------------------------------------------------------------- queries

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_events(read_raw(spark, data_dir, "behavior_log"))


def item_window_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_window_counts(_events(spark, data_dir))


def hot_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items(_events(spark, data_dir))


def hot_items_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trending list: one-day windows every two hours."""
    return hot_items(_events(spark, data_dir), "1 day", "2 hours")


def hot_items_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items_sql(spark, _events(spark, data_dir))


def hot_items_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items_list(_events(spark, data_dir))


def hot_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(_events(spark, data_dir))


def item_daily_behavior_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_daily_behavior_counts(_events(spark, data_dir))


def write_hot_items(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Read the clickstream with its declared schema and write the ranking table."""
    return sinks.write_table(hot_items_query(spark, data_dir), f"{out_dir}/hot_items")


# ---------------------------------------------------------------- DuckDB statements

ITEM_WINDOW_COUNTS_SQL = """
SELECT make_timestamp((ts_s // 300 + h.range) * 300 * 1000000) AS window_end,
       item_id, count(*) AS cnt
FROM behavior_log, range(1, 13) AS h
WHERE behavior = 'pv'
GROUP BY 1, 2
"""

HOT_ITEMS_SQL = f"""
WITH counts AS ({ITEM_WINDOW_COUNTS_SQL})
SELECT window_end, item_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk
  FROM counts)
WHERE rnk <= 10
"""

HOT_ITEMS_TOP5_SQL = f"""
WITH counts AS ({ITEM_WINDOW_COUNTS_SQL})
SELECT window_end, item_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk
  FROM counts)
WHERE rnk <= 5
"""

HOT_ITEMS_LIST_SQL = f"""
SELECT window_end,
       list(struct_pack(rnk := rnk, item_id := item_id, cnt := cnt) ORDER BY rnk) AS top_items
FROM ({HOT_ITEMS_SQL})
GROUP BY window_end
"""

HOT_CATEGORIES_SQL = """
WITH counts AS (
  SELECT make_timestamp((ts_s // 300 + h.range) * 300 * 1000000) AS window_end,
         category_id, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS h
  WHERE behavior = 'pv' AND category_id IS NOT NULL
  GROUP BY 1, 2)
SELECT window_end, category_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rnk
  FROM counts)
WHERE rnk <= 10
"""

ITEM_DAILY_BEHAVIOR_COUNTS_SQL = """
SELECT CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) FILTER (WHERE behavior IS NULL
                        OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other
FROM behavior_log
GROUP BY 1, 2
"""

HOT_ITEMS_DAILY_SQL = """
SELECT window_end, item_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk
  FROM (SELECT make_timestamp((ts_s // 7200 + h.range) * 7200 * 1000000) AS window_end,
               item_id, count(*) AS cnt
        FROM behavior_log, range(1, 13) AS h WHERE behavior = 'pv' GROUP BY 1, 2))
WHERE rnk <= 10
"""
