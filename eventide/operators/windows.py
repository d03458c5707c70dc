"""Counts and distinct counts per event-time window.

Windows are epoch-aligned and half-open, ``[start, start + size)`` for every
start that is a multiple of ``slide``; a result row is labelled by its
exclusive end, ``window_end``.  Empty windows give no row.

Sliding windows use the pane rewrite when ``size`` is a multiple of
``slide`` (Li et al., "No Pane, No Gain", SIGMOD Record 2005): rows are first
counted per ``slide``-wide pane, with map-side partial aggregation, and only
the pane counts are fanned out to the ``size / slide`` windows that contain
them.  The pane counts are shuffled once by (keys, time block of one window
size), each pane to at most two blocks, where a running sum gives the count of
each window: the shuffle carries at most three rows per (pane, key) instead of
one per window, which matters when each event lies in 60 or 120 windows, and no
task holds a table of windows.  A hot key is spread over its time blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.durations import spark_interval, to_millis


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def window_end_of(window_col: str = "window") -> Column:
    return F.col(f"{window_col}.end").alias("window_end")


def tumbling_end(ts: str | Column, size: str | int) -> Column:
    """Exclusive end of the tumbling window holding ``ts``."""
    size_ms = to_millis(size)
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    start_idx = F.floor(F.unix_millis(ts_col) / F.lit(size_ms))
    return F.timestamp_millis((start_idx + F.lit(1)) * F.lit(size_ms))


def _shuffle_partitions(df: DataFrame) -> int:
    """Partitions for a routing shuffle whose rows grow after the exchange.

    Routed pane counts expand ``size / slide`` times after the shuffle, and
    routed bit positions become 4 KiB bitmaps, so letting adaptive execution
    size these exchanges by their bytes would squeeze the work into a handful
    of tasks; they use the session's shuffle partition count instead.
    """
    return routing_partitions(df.sparkSession)


def routing_partitions(spark) -> int:
    """The session's shuffle partitions, whatever the number of cores just now."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def sliding_count(df: DataFrame, ts: str, keys: Sequence[str], size: str | int,
                  slide: str | int, count_name: str = "cnt",
                  stream_panes: bool = False) -> DataFrame:
    """Rows per (sliding window, keys): ``window_end, *keys, cnt``.

    Uses panes when ``size`` is a multiple of ``slide``, otherwise Spark's
    ``window``.  On a stream, ``stream_panes=True`` chains a pane aggregation
    into the window aggregation (append mode only): worth it when keys repeat
    within a pane (few keys, or a hot key), since only pane counts are expanded
    into windows, at the price of a second state store; with mostly distinct
    keys per pane the plain ``window`` is cheaper.
    """
    size_ms, slide_ms = to_millis(size), to_millis(slide)
    if size_ms % slide_ms != 0:
        return (df.groupBy(F.window(ts, spark_interval(size_ms), spark_interval(slide_ms)),
                           *_cols(keys))
                .agg(F.count(F.lit(1)).alias(count_name))
                .select(window_end_of(), *_cols(keys), count_name))
    if df.isStreaming and not stream_panes:
        return (df.groupBy(F.window(ts, spark_interval(size_ms), spark_interval(slide_ms)),
                           *_cols(keys))
                .agg(F.count(F.lit(1)).alias(count_name))
                .select(window_end_of(), *_cols(keys), count_name))
    if df.isStreaming:
        return _streaming_pane_count(df, ts, keys, size_ms, slide_ms, count_name)
    pane = F.floor(F.unix_millis(F.col(ts)) / F.lit(slide_ms)).alias("__pane")
    panes = df.groupBy(pane, *_cols(keys)).agg(F.count(F.lit(1)).alias("__n"))
    return windows_of_panes(panes, keys, size_ms, slide_ms, count_name)


def windows_of_panes(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int,
                     count_name: str = "cnt") -> DataFrame:
    """Sliding counts from the counts ``__n`` of keys per pane ``__pane``, its start over ``slide``."""
    # Window ``e`` (ending at e * slide) covers panes e - k .. e - 1 and belongs to
    # block (e - 1) // k.  A pane raises the counts from window p + 1 on and lowers them
    # again after window p + k.  Unless it starts a block, that is in the next one, where
    # it counts from the first window.  A running sum over a block's changes gives the
    # count between one change and the next, so only finished rows are fanned out.
    k, p = F.lit(size_ms // slide_ms), F.col("__pane")
    block = F.floor(p / k)

    def change(of_block: Column, at: Column, n: Column) -> Column:
        return F.struct(of_block.alias("__block"), at.cast("bigint").alias("__from"), n.alias("__n"))

    here = change(block, p + F.lit(1), F.col("__n"))
    following = [change(block + F.lit(1), (block + F.lit(1)) * k + F.lit(1), F.col("__n")),
                 change(block + F.lit(1), p + k + F.lit(1), -F.col("__n"))]
    changes = F.when(p % k == 0, F.array(here)).otherwise(F.array(here, *following))
    routed = (panes.select(*_cols(keys), F.explode(changes).alias("__change"))
              .select(*_cols(keys), "__change.*")
              .repartition(_shuffle_partitions(panes), *_cols(keys), F.col("__block")))
    in_order = Window.partitionBy(*_cols(keys), F.col("__block")).orderBy("__from")
    block_end = (F.col("__block") + F.lit(1)) * k + F.lit(1)
    counted = routed.select(
        *_cols(keys), "__from", F.sum("__n").over(in_order).cast("bigint").alias(count_name),
        F.coalesce(F.lead("__from").over(in_order), block_end).alias("__until"))
    return (counted.where((F.col(count_name) > 0) & (F.col("__until") > F.col("__from")))
            .withColumn("__end", F.explode(F.sequence(F.col("__from"), F.col("__until") - F.lit(1))))
            .select(F.timestamp_millis(F.col("__end") * F.lit(slide_ms)).alias("window_end"),
                    *_cols(keys), count_name))


def _streaming_pane_count(df: DataFrame, ts: str, keys: Sequence[str], size_ms: int,
                          slide_ms: int, count_name: str) -> DataFrame:
    """Sliding counts on a stream as two chained window aggregations.

    Rows are counted per pane (a tumbling window of ``slide``); when a pane
    closes, its counts feed the sliding windows through ``window_time`` (the
    pane's last instant, which lies in exactly the windows that contain the
    pane).  Only pane counts are expanded into ``size / slide`` windows.
    """
    panes = (df.groupBy(F.window(ts, spark_interval(slide_ms)).alias("__pane"), *_cols(keys))
             .agg(F.count(F.lit(1)).alias("__n")))
    windows = F.window(F.window_time("__pane"), spark_interval(size_ms), spark_interval(slide_ms))
    return (panes.groupBy(windows.alias("window"), *_cols(keys))
            .agg(F.sum("__n").cast("bigint").alias(count_name))
            .select(window_end_of(), *_cols(keys), count_name))


def tumbling_count(df: DataFrame, ts: str, keys: Sequence[str], size: str | int,
                   count_name: str = "cnt") -> DataFrame:
    """Rows per (tumbling window, keys): ``window_end, *keys, cnt``."""
    return (df.groupBy(F.window(ts, spark_interval(size)), *_cols(keys))
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(window_end_of(), *_cols(keys), count_name))


def salted_count(df: DataFrame, ts: str, size: str | int, buckets: int,
                 salt_cols: Sequence[str], count_name: str = "pv") -> DataFrame:
    """Rows per tumbling window, counted in two steps over a salted key.

    The salt is a hash of ``salt_cols`` modulo ``buckets``, stable under task
    retries.  Step one counts per (window, salt), step two sums per window.
    Spark's partial aggregation already protects a plain count from a hot key;
    the salt bounds the work per task of the first step when one window holds
    most rows, at the cost of ``buckets`` rows per window in the shuffle.
    """
    salt = F.pmod(F.xxhash64(*_cols(salt_cols)), F.lit(buckets)).alias("__salt")
    partial = (df.groupBy(F.window(ts, spark_interval(size)), salt)
               .agg(F.count(F.lit(1)).alias("__n")))
    return (partial.groupBy("window")
            .agg(F.sum("__n").cast("bigint").alias(count_name))
            .select(window_end_of(), count_name))


def tumbling_distinct(df: DataFrame, ts: str, keys: Sequence[str], value: str,
                      size: str | int, count_name: str = "uv") -> DataFrame:
    """Exact number of distinct ``value`` per (tumbling window, keys).

    Planned as two aggregations: (window, keys, value) collapses repeats with
    map-side partial aggregation, then a count per (window, keys).  No task
    ever holds a window's whole set of values.
    """
    window = F.window(ts, spark_interval(size))
    distinct_pairs = df.select(window.alias("window"), *_cols(keys), F.col(value)).distinct()
    return (distinct_pairs.groupBy("window", *_cols(keys))
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(window_end_of(), *_cols(keys), count_name))


def window_bitmaps(df: DataFrame, ts: str, value: str, position: Callable[[Column], Column],
                   size: str | int) -> DataFrame:
    """The set bit positions of ``value`` per tumbling window: ``window, bucket, bitmap``.

    ``position`` maps the value column to its bit position.  Repeats collapse
    map-side to distinct (window, value) first, so each value is hashed once per
    window; the distinct positions are then routed by (window, 32,768-bit
    bucket) and each bucket's bitmap (4 KiB) is built after the shuffle.  The
    shuffle carries distinct values, never one row per event, and a task holds
    at most one bitmap per (window, bucket) it owns, so memory per window is
    bounded by the map size however many events or users there are.
    """
    window = F.window(ts, spark_interval(size)).alias("window")
    distinct_values = df.select(window, F.col(value)).distinct()
    pos = position(F.col(value))
    located = distinct_values.select(
        "window", F.bitmap_bucket_number(pos).alias("bucket"),
        F.bitmap_bit_position(pos).alias("__bit"))
    routed = located.repartition(_shuffle_partitions(df), "window", "bucket")
    return routed.groupBy("window", "bucket").agg(F.bitmap_construct_agg("__bit").alias("bitmap"))


def bitmap_distinct(df: DataFrame, ts: str, value: str,
                    position: Callable[[Column], Column], size: str | int,
                    count_name: str = "uv") -> DataFrame:
    """Number of distinct bit positions of ``value`` per tumbling window."""
    return (window_bitmaps(df, ts, value, position, size).groupBy("window")
            .agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias(count_name))
            .select(window_end_of(), count_name))


def approx_distinct(df: DataFrame, ts: str, keys: Sequence[str], value: str,
                    size: str | int, name: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per (tumbling window, keys) from an HLL sketch.

    Each group keeps one HyperLogLog sketch with ``2^lg_k`` registers (about
    0.8% standard error at ``lg_k = 14``); small groups stay in the sketch's
    compact list mode, so many small groups stay cheap.  Sketches merge
    map-side, so a hot group never gathers its raw values in one task.  Text is
    prefixed, because the sketch passes over empty text.
    """
    is_text = df.schema[value].dataType.simpleString() == "string"
    counted = F.concat(F.lit("="), F.col(value)) if is_text else F.col(value)
    return (df.groupBy(F.window(ts, spark_interval(size)), *_cols(keys))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(counted, lg_k))
                 .cast("double").alias(name))
            .select(window_end_of(), *_cols(keys), name))
