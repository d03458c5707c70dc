"""Trending pages and client activity from raw web-server lines.

Lines are parsed strictly (see ``functions.logparse``); unparsable lines go to
a quarantine with their reason and are left out of every count.  Page counts
use GET requests only, URLs compared exactly (query strings, case and
non-ASCII text matter; static files are not excluded).

``page_window_counts`` uses ten-minute windows sliding by five seconds, so
each request lies in 120 windows: counting goes through five-second panes and
only the pane counts fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import ranked_list, top_n
from eventide.operators.windows import approx_distinct, sliding_count, tumbling_count
from eventide.sources import sinks
from eventide.sources.ingest import INGEST_ACCESS_LOG_SQL, ingest_access
from eventide.sources.tables import read_raw

GET = "GET"


def get_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("method") == F.lit(GET))


def page_window_counts(requests: DataFrame, size: str = "10 minutes",
                       slide: str = "5 seconds") -> DataFrame:
    """GET requests per URL per sliding window: ``window_end, url, cnt``."""
    return sliding_count(get_requests(requests), "ts", ["url"], size, slide)


def hot_pages(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
              n: int = 5) -> DataFrame:
    """The ``n`` URLs with most GET requests per window, ties by URL in byte order."""
    counts = page_window_counts(requests, size, slide)
    return top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)


def hot_pages_list(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
                   n: int = 5) -> DataFrame:
    """One row per window with its ordered ranking: ``window_end, top_pages``."""
    return ranked_list(hot_pages(requests, size, slide, n), "window_end", ["url", "cnt"],
                       "top_pages")


def hot_ips(requests: DataFrame, size: str = "10 minutes", n: int = 10) -> DataFrame:
    """The ``n`` client addresses with most requests (any method) per tumbling window."""
    counts = tumbling_count(requests, "ts", ["ip"], size)
    return top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("ip").asc()], n)


def page_unique_ips_approx(requests: DataFrame, size: str = "1 hour",
                           lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct client addresses per URL and window."""
    return approx_distinct(get_requests(requests), "ts", ["url"], "ip", size,
                           "ips_estimate", lg_k)


# ---------------------------------------------------------------- queries

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_access(read_raw(spark, data_dir, "access_log")).rows


def page_window_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_window_counts(_requests(spark, data_dir))


def hot_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_pages(_requests(spark, data_dir))


def hot_pages_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_pages_list(_requests(spark, data_dir))


def hot_ips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_ips(_requests(spark, data_dir))


def page_unique_ips_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_unique_ips_approx(_requests(spark, data_dir))


def write_hot_pages(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Parse the log strictly, write rejected lines to quarantine and the ranking table."""
    parsed = ingest_access(read_raw(spark, data_dir, "access_log"))
    rejects = sinks.write_table(parsed.rejects, f"{out_dir}/access_log_rejects")
    ranking = sinks.write_table(hot_pages(parsed.rows), f"{out_dir}/hot_pages")
    return {"rejects": rejects, "hot_pages": ranking}


# ---------------------------------------------------------------- DuckDB statements

PAGE_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 5000000 + h.range) * 5000000) AS window_end,
       url, count(*) AS cnt
FROM ({INGEST_ACCESS_LOG_SQL}), range(1, 121) AS h
WHERE method = 'GET'
GROUP BY 1, 2
"""

HOT_PAGES_SQL = f"""
SELECT window_end, url, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rnk
  FROM ({PAGE_WINDOW_COUNTS_SQL}))
WHERE rnk <= 5
"""

HOT_PAGES_LIST_SQL = f"""
SELECT window_end,
       list(struct_pack(rnk := rnk, url := url, cnt := cnt) ORDER BY rnk) AS top_pages
FROM ({HOT_PAGES_SQL})
GROUP BY window_end
"""

HOT_IPS_SQL = f"""
SELECT window_end, ip, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, ip) AS rnk
  FROM (SELECT make_timestamp((epoch_us(ts) // 600000000 + 1) * 600000000) AS window_end,
               ip, count(*) AS cnt
        FROM ({INGEST_ACCESS_LOG_SQL}) GROUP BY 1, 2))
WHERE rnk <= 10
"""

# Exact distinct addresses per URL and hour: the figure the estimate approximates.
PAGE_UNIQUE_IPS_EXACT_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       url, CAST(count(DISTINCT ip) AS DOUBLE) AS ips_estimate
FROM ({INGEST_ACCESS_LOG_SQL}) WHERE method = 'GET'
GROUP BY 1, 2
"""
