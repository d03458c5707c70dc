"""The analyses as Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame of raw feed rows, a
watermark delay and output folders, and starts the streaming queries; results
go to exactly-once sinks (file sinks, or per-batch folders for rankings).
Each ``*_stream_query(spark, data_dir)`` replays a stored feed through its job
to the end of input (see ``streaming.replay``) and returns the sink as a
DataFrame; with the delay set to the feed's disorder the result equals the
batch analysis.

Time windows in streams use Spark's ``window`` so the watermark can close them;
append mode emits each window once, when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.durations import to_millis
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_count, tumbling_count, window_end_of, windows_of_panes
from eventide.plans.ads import DAY_OFFSET_HOURS, PASS, WARN, WARNING_MESSAGE
from eventide.plans.items import page_views_of
from eventide.plans.market import channel_behavior
from eventide.plans.orders import CREATE, PAY, classify_timeouts
from eventide.plans.traffic import BITMAP_BITS, BITMAP_SEED, user_bit_position
from eventide.sources.ingest import (
    behavior_events,
    ingest_access,
    ingest_ad_clicks,
    ingest_market,
    ingest_orders,
    ingest_receipts,
)
from eventide.sources.tables import read_raw
from eventide.streaming import replay as rp
from eventide.streaming import state as st
from eventide.streaming.click_cap import capped_clicks, rocksdb_state
from eventide.streaming.replay import StreamRun
from eventide.streaming.sinks import start_batch_writer, start_file_sink, start_query


# Trigger for a job that keeps running: one micro-batch, and one checkpoint, per second.
LIVE_TRIGGER = {"processingTime": "1 second"}


def _delay(delay_ms: int) -> str:
    return f"{max(int(delay_ms), 1)} milliseconds"


def _wait(run: StreamRun) -> StreamRun:
    return rp.finish(run)


# ---------------------------------------------------------------- windowed counts

def page_views_counts(raw: DataFrame, delay_ms: int, size: str = "1 hour") -> DataFrame:
    events = behavior_events(raw).withWatermark("ts", _delay(delay_ms))
    return tumbling_count(page_views_of(events), "ts", [], size, "pv")


def unique_visitors_counts(raw: DataFrame, delay_ms: int, size: str = "1 hour") -> DataFrame:
    """Exact distinct users per window as two chained streaming aggregations.

    Users are dealt into a fixed number of parts by their hash, and the state holds one set of
    users per window and part: a row per user would take far longer to find and save.
    """
    events = page_views_of(behavior_events(raw).withWatermark("ts", _delay(delay_ms)))
    part = F.pmod(F.xxhash64("user_id"), F.lit(st.STATE_PARTS)).alias("__part")
    per_part = events.groupBy(F.window("ts", f"{to_millis(size)} milliseconds").alias("window"),
                              part).agg(F.size(F.collect_set("user_id")).alias("__users"))
    return (per_part.groupBy("window").agg(F.sum("__users").cast("bigint").alias("uv"))
            .select(window_end_of(), "uv"))


def unique_visitors_bitmap_counts(raw: DataFrame, delay_ms: int, size: str = "1 hour",
                                  seed: int = BITMAP_SEED, bits: int = BITMAP_BITS) -> DataFrame:
    """Bitmap visitors per window; state holds one fixed-size bitmap per bucket."""
    events = page_views_of(behavior_events(raw).withWatermark("ts", _delay(delay_ms)))
    pos = user_bit_position(seed, bits)
    per_bucket = (events.groupBy(F.window("ts", f"{to_millis(size)} milliseconds")
                                 .alias("window"),
                                 F.bitmap_bucket_number(pos).alias("__bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(pos)).alias("__bitmap")))
    return (per_bucket.groupBy("window")
            .agg(F.sum(F.bitmap_count("__bitmap")).cast("bigint").alias("uv"))
            .select(window_end_of(), "uv"))


def channel_stats_counts(raw: DataFrame, delay_ms: int, size: str = "10 minutes",
                         slide: str = "10 seconds") -> DataFrame:
    """Channel counts per sliding window; a few dozen keys, so panes pay off."""
    events = ingest_market(raw).rows.withWatermark("ts", _delay(delay_ms))
    counts = sliding_count(events, "ts", ["channel", "behavior"], size, slide,
                           stream_panes=True)
    return counts.select("window_end", "channel", "behavior",
                         channel_behavior(F.col("channel"), F.col("behavior"))
                         .alias("channel_behavior"), "cnt")


def item_counts(raw: DataFrame, delay_ms: int, size: str = "1 hour",
                slide: str = "5 minutes", panes: bool = True) -> DataFrame:
    """Item views per sliding window; panes collapse a hot item's rows before expansion.

    ``panes=False`` gives a single aggregation, as update mode requires.
    """
    events = page_views_of(behavior_events(raw).withWatermark("ts", _delay(delay_ms)))
    return sliding_count(events, "ts", ["item_id"], size, slide, stream_panes=panes)


def _rank_batch(order_key: str, n: int):
    def transform(batch: DataFrame, _batch_id: int) -> DataFrame:
        return top_n(batch, ["window_end"], [F.col("cnt").desc(), F.col(order_key).asc()], n)
    return transform


def start_counts(df: DataFrame, base: str, name: str, trigger: dict | None = None) -> StreamRun:
    path = f"{base}/{name}"
    q = start_file_sink(df, path, f"{base}/_checkpoints/{name}", trigger=trigger)
    return StreamRun({name: path}, [q], schemas={name: df.schema})


def start_ranking(counts: DataFrame, base: str, name: str, order_key: str, n: int,
                  trigger: dict | None = None) -> StreamRun:
    """Rank each window when it closes and append its top ``n`` to a per-batch folder."""
    path = f"{base}/{name}"
    q = start_batch_writer(counts, path, f"{base}/_checkpoints/{name}",
                           _rank_batch(order_key, n), trigger=trigger)
    return StreamRun({name: path}, [q])


def start_window_ranking(events: DataFrame, base: str, name: str, key: str, n: int, size: str, slide: str,
                         trigger: dict | None = None) -> StreamRun:
    """Append the top ``n`` of each sliding window of ``events``, by rows per ``key``, when it closes.

    The stream keeps one count per key and pane of ``slide``, not one per window.  Each micro-batch
    brings the panes that have closed.  They are stored with those of the last ``size`` before them,
    so the windows that end among them are counted and ranked as in a batch job.  A mark that closes
    after the last window of its events shows that windows without newer events have ended too.
    """
    size_ms, slide_ms = to_millis(size), to_millis(slide)
    if size_ms % slide_ms:
        return start_ranking(sliding_count(events, "ts", [key], size, slide), base, name, key, n, trigger)
    spark, panes, per_window = events.sparkSession, f"{base}/{name}_panes", size_ms // slide_ms
    last_pane = F.floor(F.unix_millis("window.end") / F.lit(slide_ms) - 1).alias("__pane")
    counts = events.groupBy(F.window("ts", f"{slide_ms} milliseconds"), key).agg(F.count(F.lit(1)).alias("__n"))
    marks = events.groupBy(F.window("ts", f"{2 * size_ms} milliseconds", f"{size_ms} milliseconds")).agg(
        F.count(F.lit(1)).alias("__n"))
    closing = counts.select(last_pane, key, "__n").unionByName(
        marks.select(last_pane, F.lit(None).cast(events.schema[key].dataType).alias(key), F.lit(0).cast("long").alias("__n")))

    def closed(batch_id: int) -> tuple[DataFrame, int]:
        rows = spark.read.schema(closing.schema).parquet(f"{panes}/batch_id={batch_id}")
        return rows, rows.agg(F.coalesce(F.max("__pane"), F.lit(-1))).first()[0] + 1

    def rank(batch: DataFrame, batch_id: int) -> DataFrame:
        ended = 0
        if batch_id:
            before, ended = closed(batch_id - 1)
            batch = batch.unionByName(before.where(F.col("__pane") >= ended - per_window))
        batch.write.mode("overwrite").parquet(f"{panes}/batch_id={batch_id}")
        rows, now_ended = closed(batch_id)
        windows = windows_of_panes(rows.where("__n > 0"), [key], size_ms, slide_ms)
        end = F.unix_millis("window_end") / F.lit(slide_ms)
        return _rank_batch(key, n)(windows.where((end > ended) & (end <= now_ended)), batch_id)

    path = f"{base}/{name}"
    query = start_batch_writer(closing, path, f"{base}/_checkpoints/{name}", rank, trigger=trigger)
    return StreamRun({name: path}, [query])


def start_hot_items(raw: DataFrame, delay_ms: int, base: str, name: str = "hot_items", n: int = 10,
                    size: str = "1 hour", slide: str = "5 minutes", trigger: dict | None = None) -> StreamRun:
    views = page_views_of(behavior_events(raw).withWatermark("ts", _delay(delay_ms)))
    return start_window_ranking(views, base, name, "item_id", n, size, slide, trigger)


# ---------------------------------------------------------------- web log

def start_hot_pages(raw_lines: DataFrame, delay_ms: int, base: str, n: int = 5,
                    size: str = "10 minutes", slide: str = "5 seconds",
                    trigger: dict | None = None) -> StreamRun:
    """Quarantine unparsable lines as they arrive and rank GET counts per window."""
    parsed = ingest_access(raw_lines)
    rejects = start_file_sink(parsed.rejects, f"{base}/access_log_rejects",
                              f"{base}/_checkpoints/rejects", trigger=trigger)
    requests = parsed.rows.where(F.col("method") == F.lit("GET")) \
        .withWatermark("ts", _delay(delay_ms))
    ranking = start_window_ranking(requests, base, "hot_pages", "url", n, size, slide, trigger)
    return StreamRun({"hot_pages": ranking.outputs["hot_pages"],
                      "access_log_rejects": f"{base}/access_log_rejects"},
                     [rejects] + ranking.queries)


# ---------------------------------------------------------------- ad clicks

def capped_click_stream(raw: DataFrame, delay_ms: int, max_count: int = 100, per_ad: bool = True,
                        reset_offset_hours: int | None = DAY_OFFSET_HOURS,
                        dropped: bool = True) -> DataFrame:
    """Clicks numbered per user and ad, or per user, in event-time order, with status.

    Without ``dropped`` clicks, a key keeps few clicks waiting however many come.
    """
    clicks = ingest_ad_clicks(raw).rows.withWatermark("ts", _delay(delay_ms))
    return capped_clicks(clicks, max_count, per_ad, reset_offset_hours, dropped)


def start_click_cap(raw: DataFrame, delay_ms: int, base: str, max_count: int = 100,
                    trigger: dict | None = None, dropped: bool = True, per_ad: bool = True,
                    reset_offset_hours: int | None = DAY_OFFSET_HOURS) -> StreamRun:
    """Write capped clicks routed by status; ``status=warn`` is the warning sink."""
    path = f"{base}/capped_clicks"
    capped = capped_click_stream(raw, delay_ms, max_count, per_ad, reset_offset_hours, dropped)
    with rocksdb_state(raw.sparkSession):
        q = start_file_sink(capped, path, f"{base}/_checkpoints/capped_clicks",
                            partition_by=["status"], trigger=trigger)
    return StreamRun({"capped_clicks": path, "warnings": f"{path}/status={WARN}"}, [q],
                     schemas={"capped_clicks": capped.schema, "warnings": capped.drop("status").schema})


def start_province_counts(spark: SparkSession, capped_path: str, delay_ms: int, base: str,
                          size: str = "10 minutes", trigger: dict | None = None,
                          closing_path: str | None = None) -> StreamRun:
    """Count passed clicks per province and window from the capped-click sink.

    ``closing_path`` holds rows that close the last windows at the end of a
    replay (the sentinel click never leaves the cap's buffer).
    """
    schema = ("user_id long, ad_id long, province string, city string, ts timestamp, "
              "day date, ordinal long, status string")
    clicks = (spark.readStream.schema(schema).parquet(capped_path)
              .where(F.col("status") == F.lit(PASS)).select("province", "ts"))
    if closing_path:
        clicks = clicks.unionByName(
            spark.readStream.schema("province string, ts timestamp").parquet(closing_path))
    clicks = clicks.withWatermark("ts", _delay(delay_ms))
    return start_counts(tumbling_count(clicks, "ts", ["province"], size), base,
                        "ad_clicks_by_province", trigger)


def start_capped_province_counts(raw: DataFrame, delay_ms: int, base: str, trigger: dict,
                                 **cap_options) -> StreamRun:
    """Cap clicks and count those that pass, as two queries that keep running.

    Clicks that have landed are capped first, so that the second query finds the
    commit log of the first one's sink and reads nothing twice.
    """
    _wait(start_click_cap(raw, delay_ms, base, **cap_options))
    cap = start_click_cap(raw, delay_ms, base, trigger=trigger, **cap_options)
    counts = start_province_counts(raw.sparkSession, cap.outputs["capped_clicks"], delay_ms, base,
                                   trigger=trigger)
    return StreamRun(cap.outputs | counts.outputs, cap.queries + counts.queries,
                     schemas=cap.schemas | counts.schemas)


# ---------------------------------------------------------------- orders and payments

def order_timeout_stream(raw: DataFrame, delay_ms: int, within: str = "15 minutes",
                         seq: str | None = None) -> DataFrame:
    rows = ingest_orders(raw).rows if "ts_s" in raw.columns else raw
    events = (rows.where(F.col("event_type").isin(CREATE, PAY))
              .withWatermark("ts", _delay(delay_ms))
              .withColumn("kind", F.when(F.col("event_type") == F.lit(CREATE), 0).otherwise(1))
              .withColumn("ts_us", F.unix_micros("ts"))
              .withColumn("seq", F.col(seq).cast("long") if seq else F.lit(0).cast("long")))
    part = F.pmod(F.xxhash64("order_id"), F.lit(st.STATE_PARTS)).alias("part")
    resolved = (events.select("order_id", "kind", "seq", "ts_us", "ts", part).groupBy("part")
                .applyInPandasWithState(st.order_timeout_function(to_millis(within) * 1000), st.ORDER_OUTPUT_SCHEMA,
                                        st.ORDER_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))
    creates = resolved.select(F.inline(F.arrays_zip("order_id", "create_us", "pay_us")))
    pay_us = F.nullif("pay_us", F.lit(st.NOT_PAID))
    return classify_timeouts(creates.select("order_id", F.timestamp_micros("create_us").alias("create_ts"),
                                            F.timestamp_micros(pay_us).alias("pay_ts")), within)


def start_order_timeouts(raw: DataFrame, delay_ms: int, base: str, within: str = "15 minutes",
                         trigger: dict | None = None) -> StreamRun:
    """Paid orders and timeouts, routed by status (``status=timeout`` is the side output)."""
    path = f"{base}/order_timeouts"
    found = order_timeout_stream(raw, delay_ms, within)
    q = start_file_sink(found, path, f"{base}/_checkpoints/order_timeouts", partition_by=["status"],
                        trigger=trigger)
    return StreamRun({"order_timeouts": path, "timeouts": f"{path}/status=timeout"}, [q],
                     schemas={"order_timeouts": found.schema, "timeouts": found.drop("status").schema})


def orders_awaiting_payment(spark: SparkSession, base: str, as_of_us: int,
                            within: str = "15 minutes") -> DataFrame:
    """What a stopped order-timeout job holds: ``order_id, create_ts, deadline_ts, waited_s``.

    Reads the job's saved state as a table and leaves it as it is, so the job can go on.  The
    state also holds payments that the watermark hasn't passed yet; a creation before one of
    its order's is paid.
    """
    state = spark.read.format("statestore").load(f"{base}/_checkpoints/order_timeouts")
    held = state.select("value.groupState.*").mapInPandas(st.saved_order_events, st.ORDER_EVENT_SCHEMA)
    last_pay = F.max(F.when(F.col("kind") == 1, F.col("us"))).over(Window.partitionBy("order_id"))
    creates = held.select("order_id", F.col("ts_us").alias("us"), "kind").withColumn(
        "last_pay", F.coalesce(last_pay, F.lit(0))).where("kind = 0")
    deadline = F.col("us") + to_millis(within) * 1000
    return creates.where((F.col("us") > F.col("last_pay")) & (deadline > as_of_us)).select(
        "order_id", F.timestamp_micros("us").alias("create_ts"), F.timestamp_micros(deadline).alias("deadline_ts"),
        F.floor((as_of_us - F.col("us")) / 1_000_000).alias("waited_s"))


def reconcile_stream(raw_orders: DataFrame, raw_receipts: DataFrame, pay_delay_ms: int,
                     receipt_delay_ms: int, tolerance: str = "15 seconds") -> DataFrame:
    """Watermarked full outer stream-stream join of pays and receipts.

    Exact repeats are dropped per side (the event time is part of the
    de-duplication key, so that state expires with the watermark).  A matched
    pair is emitted as soon as both sides are seen; a leftover is emitted once
    the watermark passes its time plus the tolerance.
    """
    tol = to_millis(tolerance)
    pays = (ingest_orders(raw_orders).rows.where(F.col("event_type") == F.lit(PAY))
            .withWatermark("ts", _delay(pay_delay_ms))
            .dropDuplicates(["order_id", "tx_id", "ts"])
            .select(F.col("tx_id").alias("p_tx"), "order_id", F.col("ts").alias("pay_ts")))
    receipts = (ingest_receipts(raw_receipts).rows.withWatermark("ts", _delay(receipt_delay_ms))
                .dropDuplicates(["tx_id", "pay_channel", "ts"])
                .select(F.col("tx_id").alias("r_tx"), "pay_channel",
                        F.col("ts").alias("receipt_ts")))
    window = F.expr(f"INTERVAL {tol} MILLISECONDS")
    # Join key (transaction id, salt): the salt is 0 for a real id, so equal ids
    # still meet, and a hash of the row for a missing id, so such rows no longer
    # share one state partition.  Pay salts are even and receipt salts odd, so a
    # pay and a receipt that both lack an id can never meet either.
    p_key = F.struct(F.col("p_tx").alias("tx"),
                     F.when(F.col("p_tx").isNull(),
                            F.shiftleft(F.xxhash64("order_id", "pay_ts"), 1))
                     .otherwise(F.lit(0).cast("bigint")).alias("salt"))
    r_key = F.struct(F.col("r_tx").alias("tx"),
                     F.when(F.col("r_tx").isNull(),
                            F.shiftleft(F.xxhash64("pay_channel", "receipt_ts"), 1)
                            .bitwiseOR(F.lit(1)))
                     .otherwise(F.lit(0).cast("bigint")).alias("salt"))
    cond = ((p_key == r_key)
            & (F.col("receipt_ts") >= F.col("pay_ts") - window)
            & (F.col("receipt_ts") <= F.col("pay_ts") + window))
    joined = pays.join(receipts, cond, "full_outer")
    status = (F.when(F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull(),
                     F.lit("matched"))
              .when(F.col("pay_ts").isNotNull(), F.lit("unmatched_pay"))
              .otherwise(F.lit("unmatched_receipt")))
    return joined.select(F.coalesce("p_tx", "r_tx").alias("tx_id"), "order_id", "pay_ts",
                         "pay_channel", "receipt_ts", status.alias("status"))


def start_reconciliation(raw_orders: DataFrame, raw_receipts: DataFrame, pay_delay_ms: int,
                         receipt_delay_ms: int, base: str, tolerance: str = "15 seconds",
                         trigger: dict | None = None) -> StreamRun:
    """Matched pairs and each side's leftovers as three folders under one sink."""
    path = f"{base}/reconciliation"
    found = reconcile_stream(raw_orders, raw_receipts, pay_delay_ms, receipt_delay_ms, tolerance)
    q = start_file_sink(found, path, f"{base}/_checkpoints/reconciliation", partition_by=["status"],
                        trigger=trigger)
    return StreamRun({"reconciliation": path}, [q], schemas={"reconciliation": found.schema})


# ---------------------------------------------------------------- changelog

CHANGELOG_SCHEMA = "window_end timestamp, item_id long, cnt long, rnk long"
PANE_SCHEMA = "__pane long, item_id long, __n long, changed boolean"


def start_hot_items_changelog(spark: SparkSession, raw: DataFrame, delay_ms: int, base: str,
                              n: int = 5, size: str = "1 hour", slide: str = "5 minutes",
                              trigger: dict | None = None) -> StreamRun:
    """Top-``n`` items per window as a changelog of additions and retractions.

    The stream counts views per item and pane of ``slide`` in update mode, so each micro-batch
    carries the pane counts that changed.  They are stored with those of panes whose windows may
    still change, and the changed items are counted again in the windows of changed panes.
    Counts only grow, so a window's new top ``n`` lies among its previous top ``n`` and its
    changed items; each batch ranks just those, compares them with the previous snapshot of the
    same windows, and writes the differences (``is_add`` true for a row entering or changing,
    false for one leaving) beside the new snapshot, both under the batch id.
    Windows that the watermark has closed can't change: they leave the snapshot for
    the folder of closed windows, each once, so the snapshot stays as small as the
    allowed disorder.  :func:`current_top_items` reads both together.
    """
    size_ms, slide_ms = to_millis(size), to_millis(slide)
    paned = size_ms % slide_ms == 0  # otherwise each window is its own pane, numbered by its end
    unit_ms, first, last = (slide_ms, 1, size_ms // slide_ms) if paned else (1, 0, 0)
    views = page_views_of(behavior_events(raw).withWatermark("ts", _delay(delay_ms)))
    window = F.window("ts", *(f"{ms} milliseconds" for ms in ([slide_ms] if paned else [size_ms, slide_ms])))
    pane = F.floor(F.unix_millis("window.start" if paned else "window.end") / F.lit(unit_ms)).alias("__pane")
    counts = views.groupBy(window, "item_id").agg(F.count(F.lit(1)).alias("__n")).select(pane, "item_id", "__n")
    panes = f"{base}/panes"
    snapshots = f"{base}/snapshots"
    changes = f"{base}/hot_items_changelog"
    by_views = [F.col("cnt").desc(), F.col("item_id").asc()]
    running: list = []

    def closed_until() -> F.Column:
        """The watermark of the batch before, below which no row is accepted any more."""
        progress = running[0].lastProgress if running else None
        reached = progress and progress["eventTime"].get("watermark")
        return F.lit(reached or "1970-01-01T00:00:00Z").cast("timestamp")

    def previous(folder: str, schema: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id - 1}")

    def store_panes(batch: DataFrame, batch_id: int) -> DataFrame:
        """The panes of windows that may still change, each with its newest, largest count."""
        last_end = F.timestamp_millis((F.col("__pane") + last) * unit_ms)
        before = previous(panes, PANE_SCHEMA, batch_id).where(last_end > closed_until()).withColumn("changed", F.lit(False))
        newest = (before.unionByName(batch.withColumn("changed", F.lit(True)))
                  .groupBy("__pane", "item_id").agg(F.max("__n").alias("__n"), F.bool_or("changed").alias("changed")))
        newest.write.mode("overwrite").parquet(f"{panes}/batch_id={batch_id}")
        return spark.read.schema(PANE_SCHEMA).parquet(f"{panes}/batch_id={batch_id}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = store_panes(batch, batch_id)
        changed = known.where("changed")
        end = F.explode(F.sequence(F.col("__pane") + first, F.col("__pane") + last))
        touched = changed.select("__pane").distinct().select(end.alias("end")).distinct().select(
            F.timestamp_millis(F.col("end") * unit_ms).alias("window_end"))
        old = previous(snapshots, CHANGELOG_SCHEMA, batch_id)
        old_touched = old.join(touched, "window_end", "left_semi")
        if paned:
            items = known.join(changed.select("item_id").distinct(), "item_id", "left_semi")
            recounted = windows_of_panes(items, ["item_id"], size_ms, slide_ms).join(touched, "window_end", "left_semi")
        else:
            recounted = changed.select(F.timestamp_millis("__pane").alias("window_end"), "item_id", F.col("__n").alias("cnt"))
        candidates = (top_n(recounted, ["window_end"], by_views, n).drop("rnk")
                      .unionByName(old_touched.drop("rnk"))
                      .groupBy("window_end", "item_id").agg(F.max("cnt").alias("cnt")))
        reranked = top_n(candidates, ["window_end"], by_views, n)
        untouched = old.join(touched, "window_end", "left_anti")
        closed = F.col("window_end") <= closed_until()
        untouched.where(closed).write.mode("overwrite").parquet(f"{base}/closed_windows/batch_id={batch_id}")
        untouched.where(~closed).unionByName(reranked).write.mode("overwrite").parquet(
            f"{snapshots}/batch_id={batch_id}")
        snapshot = spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{snapshots}/batch_id={batch_id}")
        # only touched windows can differ from the previous snapshot
        new_touched = snapshot.join(touched, "window_end", "left_semi")
        adds = new_touched.exceptAll(old_touched).withColumn("is_add", F.lit(True))
        drops = old_touched.exceptAll(new_touched).withColumn("is_add", F.lit(False))
        (adds.unionByName(drops).select("is_add", "window_end", "item_id", "cnt", "rnk")
         .write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}"))

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", f"{base}/_checkpoints/changelog")
              .foreachBatch(on_batch))
    running.append(start_query(counts, writer, trigger))
    return StreamRun({"hot_items_changelog": changes, "snapshots": snapshots,
                      "closed_windows": f"{base}/closed_windows"}, running)


def current_top_items(spark: SparkSession, base: str) -> DataFrame:
    """The ranking that the changelog has led to: ``window_end, item_id, cnt, rnk``."""
    read = spark.read.schema(f"{CHANGELOG_SCHEMA}, batch_id long")
    last = spark.read.schema("batch_id long").parquet(f"{base}/snapshots").agg(F.max("batch_id")).first()[0]
    # A batch that failed after closing windows is repeated, so later closings don't count yet.
    closed = read.parquet(f"{base}/closed_windows").where(F.col("batch_id") <= last)
    return read.parquet(f"{base}/snapshots").where(F.col("batch_id") == last).unionByName(closed).drop("batch_id")


# ---------------------------------------------------------------- replay queries

def _replay_counts(spark, data_dir, table, job, build):
    base, feeds = rp.prepare(spark, data_dir, [table], job)
    delay = feeds[0].delay_ms

    run = rp.replay(spark, feeds, lambda stream: start_counts(build(stream, delay), base, job))
    return spark.read.parquet(run.outputs[job])


def page_views_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_counts(spark, data_dir, "behavior_log", "page_views_stream",
                          page_views_counts)


def unique_visitors_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_counts(spark, data_dir, "behavior_log", "unique_visitors_stream",
                          unique_visitors_counts)


def unique_visitors_bitmap_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_counts(spark, data_dir, "behavior_log", "unique_visitors_bitmap_stream",
                          unique_visitors_bitmap_counts)


def channel_stats_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_counts(spark, data_dir, "market_events", "channel_stats_stream",
                          channel_stats_counts)


def hot_items_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base, feeds = rp.prepare(spark, data_dir, ["behavior_log"], "hot_items_stream")
    run = rp.replay(spark, feeds, lambda clicks: start_hot_items(clicks, feeds[0].delay_ms, base))
    return spark.read.parquet(run.outputs["hot_items"]).drop("batch_id")


def hot_pages_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base, feeds = rp.prepare(spark, data_dir, ["access_log"], "hot_pages_stream")
    run = rp.replay(spark, feeds,
                    lambda lines: start_hot_pages(lines, feeds[0].delay_ms, base))
    return spark.read.parquet(run.outputs["hot_pages"]).drop("batch_id")


def _capped_replay(spark: SparkSession, data_dir: str, job: str):
    base, feeds = rp.prepare(spark, data_dir, ["ad_click_log"], job)
    run = rp.replay(spark, feeds,
                    lambda clicks: start_click_cap(clicks, feeds[0].delay_ms, base,
                                                   dropped=False))
    return base, feeds[0], run


def ad_blacklist_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, run = _capped_replay(spark, data_dir, "ad_blacklist_stream")
    capped = spark.read.parquet(run.outputs["capped_clicks"])
    return (capped.where(F.col("status") == F.lit(WARN))
            .select("user_id", "ad_id", "day", "ts", F.lit(WARNING_MESSAGE).alias("msg")))


def ad_clicks_by_province_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base, feed, run = _capped_replay(spark, data_dir, "ad_clicks_by_province_stream")
    closing = f"{base}/closing"
    (spark.createDataFrame([(rp.SENTINEL_ROWS["ad_click_log"]["province"],
                             rp.SENTINEL_EPOCH_S)], "province string, ts_s long")
     .select("province", F.timestamp_seconds("ts_s").alias("ts"))
     .write.parquet(closing))
    counts = _wait(start_province_counts(spark, run.outputs["capped_clicks"], feed.delay_ms, base,
                                         closing_path=closing))
    return spark.read.parquet(counts.outputs["ad_clicks_by_province"])


def order_timeouts_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base, feeds = rp.prepare(spark, data_dir, ["order_log"], "order_timeouts_stream")
    run = rp.replay(spark, feeds,
                    lambda orders: start_order_timeouts(orders, feeds[0].delay_ms, base))
    out = spark.read.parquet(run.outputs["order_timeouts"])
    return out.select("order_id", "create_ts", "pay_ts", "timeout_ts", "status", "message")


def orders_awaiting_payment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders waiting when the timeout job stops at the latest creation."""
    created = ingest_orders(read_raw(spark, data_dir, "order_log")).rows.where(F.col("event_type") == F.lit(CREATE))
    as_of_us = created.agg(F.coalesce(F.max(F.unix_micros("ts")), F.lit(0))).first()[0]
    base, (feed,) = rp.prepare(spark, data_dir, ["order_log"], "orders_awaiting_payment")
    feed.positioned = feed.positioned.where(F.col("ts_s") * 1_000_000 <= as_of_us)
    rp.replay(spark, [feed], lambda orders: start_order_timeouts(orders, feed.delay_ms, base), sentinel=False)
    return orders_awaiting_payment(spark, base, as_of_us)


def reconcile_payments_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base, feeds = rp.prepare(spark, data_dir, ["order_log", "receipt_log"],
                             "reconcile_payments_stream")
    pays, receipts = feeds
    run = rp.replay(spark, feeds,
                    lambda o, r: start_reconciliation(o, r, pays.delay_ms, receipts.delay_ms,
                                                      base))
    out = spark.read.parquet(run.outputs["reconciliation"])
    return out.select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", "status")


def hot_items_changelog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base, feeds = rp.prepare(spark, data_dir, ["behavior_log"], "hot_items_changelog")
    run = rp.replay(spark, feeds,
                    lambda clicks: start_hot_items_changelog(spark, clicks, feeds[0].delay_ms,
                                                             base),
                    sentinel=False)
    return spark.read.parquet(run.outputs["hot_items_changelog"])
