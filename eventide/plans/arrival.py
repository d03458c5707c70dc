"""Late data as a stream's watermark sees it, replayed on stored tables.

Rows are taken in stored order (file order, then row order inside each file).
For each row, ``prior_max`` is the largest event time among earlier rows, the
progress an ascending-time watermark has made when the row arrives.

* ``late_behavior_rows``: clickstream rows behind that progress by more than
  ``delay_s``, with how late they are.
* ``hot_pages_late_lines``: GET requests that the trending-pages stream, which
  allows 100 ms of disorder, would miss in some of their 120 sliding windows
  because those windows had already closed.
* ``page_views_restated``: hourly page views as a live job first published them,
  and the views that came after their hour was out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.durations import to_millis
from eventide.functions.eventtime import from_epoch_seconds
from eventide.functions.logparse import parse_access_line
from eventide.operators.progress import DEFAULT_BLOCK_ROWS, block_rows_for, prior_max
from eventide.operators.windows import tumbling_end
from eventide.sources import sinks
from eventide.sources.tables import read_raw, with_stored_position


def late_rows(positioned: DataFrame, delay_s: int = 0,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``position, user_id, item_id, behavior, ts, lateness_s`` of late clickstream rows."""
    with_prior = prior_max(positioned, "position", F.col("ts_s"), "__prior",
                           block_rows=block_rows)
    lateness = F.col("__prior") - F.col("ts_s")
    return (with_prior.where(lateness > F.lit(delay_s))
            .select("position", "user_id", "item_id", "behavior",
                    from_epoch_seconds("ts_s").alias("ts"), lateness.alias("lateness_s")))


def late_page_views(positioned: DataFrame, size: str = "1 hour",
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Page views with their ``window_end`` and whether that had passed when they came."""
    with_prior = prior_max(positioned, "position", F.col("ts_s"), "__prior", block_rows=block_rows)
    end = tumbling_end(from_epoch_seconds("ts_s"), size)
    views = with_prior.where(F.col("behavior") == F.lit("pv")).withColumn("window_end", end)
    late = F.coalesce(from_epoch_seconds("__prior") >= F.col("window_end"), F.lit(False))
    return views.withColumn("late", late).drop("__prior")


def restate_page_views(views: DataFrame) -> DataFrame:
    """``window_end, pv_live, pv_late, pv`` from the rows of :func:`late_page_views`."""
    return views.groupBy("window_end").agg(
        F.count_if(~F.col("late")).alias("pv_live"), F.count_if("late").alias("pv_late"),
        F.count(F.lit(1)).alias("pv"))


def windows_closed_before(ts: F.Column, progress: F.Column, size: str, slide: str,
                          allowed: str) -> F.Column:
    """How many sliding windows holding ``ts`` end at or before ``progress - allowed``.

    The windows holding ``ts`` end at ``L + size - k * slide`` for
    ``k = 0 .. size/slide - 1``, where ``L`` is the start of the last window
    holding it; the count is the number of those ends not after the threshold.
    """
    size_ms, slide_ms, allowed_ms = to_millis(size), to_millis(slide), to_millis(allowed)
    per_event = size_ms // slide_ms
    last_start = F.floor(F.unix_millis(ts) / F.lit(slide_ms)) * F.lit(slide_ms)
    threshold = F.unix_millis(progress) - F.lit(allowed_ms)
    first_closed = F.ceil((last_start + F.lit(size_ms) - threshold) / F.lit(slide_ms))
    open_windows = F.least(F.lit(per_event), F.greatest(F.lit(0), first_closed))
    return (F.lit(per_event) - open_windows).cast("bigint")


def late_lines(positioned_lines: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
               allowed: str = "100 milliseconds",
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``position, url, ts, prior_max, windows_missed`` of GET lines missed in some window."""
    parsed = positioned_lines.select("position", parse_access_line(F.col("line")).alias("p"))
    valid = parsed.where(F.col("p.reason").isNull()).select(
        "position", F.col("p.ts").alias("ts"), F.col("p.method").alias("method"),
        F.col("p.url").alias("url"))
    with_prior = prior_max(valid, "position", F.col("ts"), "prior_max", block_rows=block_rows)
    missed = windows_closed_before(F.col("ts"), F.col("prior_max"), size, slide, allowed)
    return (with_prior.where(F.col("method") == F.lit("GET"))
            .withColumn("windows_missed", missed)
            .where(F.col("prior_max").isNotNull() & (F.col("windows_missed") >= 1))
            .select("position", "url", "ts", "prior_max", "windows_missed"))


# ---------------------------------------------------------------- queries

def _block_rows(spark: SparkSession, raw: DataFrame) -> int:
    """Block size from the table's row count (a Parquet metadata read)."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return block_rows_for(raw.count(), partitions)


def late_behavior_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "behavior_log")
    return late_rows(with_stored_position(raw), block_rows=_block_rows(spark, raw))


def hot_pages_late_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "access_log")
    return late_lines(with_stored_position(raw), block_rows=_block_rows(spark, raw))


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "behavior_log")
    return late_page_views(with_stored_position(raw), block_rows=_block_rows(spark, raw))


def page_views_restated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return restate_page_views(_page_views(spark, data_dir))


def write_page_views_restated(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the late page views themselves, and the totals they correct."""
    views = _page_views(spark, data_dir)
    late = sinks.write_table(views.where("late").drop("late"), f"{out_dir}/late_page_views")
    totals = sinks.write_table(restate_page_views(views), f"{out_dir}/page_views_restated")
    return {"late": late, "totals": totals}


# ---------------------------------------------------------------- DuckDB statements

PAGE_VIEWS_RESTATED_SQL = """
SELECT make_timestamp(end_s * 1000000) AS window_end,
       count(*) FILTER (WHERE NOT late) AS pv_live, count(*) FILTER (WHERE late) AS pv_late,
       count(*) AS pv
FROM (SELECT behavior, (ts_s // 3600 + 1) * 3600 AS end_s,
             coalesce(max(ts_s) OVER (ORDER BY rowid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      >= (ts_s // 3600 + 1) * 3600, false) AS late
      FROM (SELECT *, row_number() OVER () AS rowid FROM behavior_log))
WHERE behavior = 'pv' GROUP BY 1
"""
