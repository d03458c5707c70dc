"""Streaming jobs: equal to batch, exactly once across a restart, late rows handled."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import items, pages, payments, traffic
from eventide.sources.schemas import RAW_SCHEMAS
from eventide.sources.tables import read_raw, with_stored_position
from eventide.streaming import jobs, replay
from tests.conftest import data_root
from tests.oracle import  spark_rows


def _same(a, b) -> bool:
    return sorted(map(repr, spark_rows(a))) == sorted(map(repr, spark_rows(b)))


def _small() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_page_views_stream_equals_batch(spark):
    data_dir = _small()
    assert _same(jobs.page_views_stream_query(spark, data_dir),
                 traffic.page_views_query(spark, data_dir))


def test_hot_items_stream_equals_batch(spark):
    data_dir = _small()
    assert _same(jobs.hot_items_stream_query(spark, data_dir),
                 items.hot_items_query(spark, data_dir))


def test_reconciliation_stream_equals_batch(spark):
    data_dir = os.path.join(data_root(), "odd")
    assert _same(jobs.reconcile_payments_stream_query(spark, data_dir),
                 payments.reconcile_payments_query(spark, data_dir))


def _write_chunk(spark, df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, scratch):
    data_dir = _small()
    raw = with_stored_position(read_raw(spark, data_dir, "behavior_log"))
    total = raw.count()
    source = f"{scratch}/source"
    first = raw.where(F.col("position") < total // 2).orderBy("position").drop("position")
    rest = raw.where(F.col("position") >= total // 2).orderBy("position").drop("position")
    disorder = replay.measured_disorder_ms(
        with_stored_position(read_raw(spark, data_dir, "behavior_log")), F.col("ts_s") * 1000)
    sentinel = spark.createDataFrame([replay.SENTINEL_ROWS["behavior_log"]],
                                     RAW_SCHEMAS["behavior_log"])

    def run():
        stream = (spark.readStream.schema(RAW_SCHEMAS["behavior_log"])
                  .option("maxFilesPerTrigger", 1).parquet(source))
        counts = jobs.item_counts(stream, disorder + 1)
        for q in jobs.start_ranking(counts, scratch, "hot_items", "item_id", 10).queries:
            replay.run_to_end(q)
        views = jobs.page_views_counts(
            spark.readStream.schema(RAW_SCHEMAS["behavior_log"]).parquet(source), disorder + 1)
        for q in jobs.start_counts(views, scratch, "page_views").queries:
            replay.run_to_end(q)

    _write_chunk(spark, first, source)
    run()
    half = spark.read.parquet(f"{scratch}/hot_items").count()
    _write_chunk(spark, rest, source)
    _write_chunk(spark, sentinel, source)
    run()
    ranked = spark.read.parquet(f"{scratch}/hot_items").drop("batch_id")
    assert half < ranked.count()
    assert _same(ranked, items.hot_items_query(spark, data_dir))
    assert _same(spark.read.parquet(f"{scratch}/page_views"),
                 traffic.page_views_query(spark, data_dir))


def test_late_row_counts_only_in_open_windows(spark, scratch):
    source = f"{scratch}/source"
    schema = RAW_SCHEMAS["behavior_log"]
    t0 = int(dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc).timestamp())

    def chunk(rows):
        _write_chunk(spark, spark.createDataFrame(rows, schema), source)

    chunk([(1, 7, 1, "pv", t0 + 10), (1, 7, 1, "pv", t0 + 7300)])
    chunk([(3, 7, 1, "pv", t0 + 7301)])
    # Spark judges lateness against the previous batch's watermark (02:01:39 here),
    # so this row, two batches after event time passed 02:01:40, hits a closed hour
    chunk([(2, 7, 1, "pv", t0 + 20)])
    chunk([replay.SENTINEL_ROWS["behavior_log"]])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    run = jobs.start_counts(jobs.page_views_counts(stream, 1000), scratch, "pv")
    jobs._wait(run)
    got = {(r.window_end, r.pv) for r in spark.read.parquet(run.outputs["pv"]).collect()}
    assert got == {(dt.datetime(2024, 3, 8, 1), 1), (dt.datetime(2024, 3, 8, 3), 2)}
    assert run.dropped_as_late == 1


def test_every_late_row_is_counted_however_many_batches(spark, scratch):
    source, schema = f"{scratch}/source", RAW_SCHEMAS["behavior_log"]
    t0 = 1_709_856_000
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, 2)  # the query itself remembers two batches only
    try:
        for hour in range(8):  # from the fourth batch on, one row of the first hour
            rows = [(1, 7, 1, "pv", t0 + hour * 7200)] + [(2, 7, 1, "pv", t0)] * (hour > 2)
            _write_chunk(spark, spark.createDataFrame(rows, schema), source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        run = jobs.start_counts(jobs.page_views_counts(stream, 1000), scratch, "pv")
        jobs._wait(run)
    finally:
        spark.conf.unset(kept)
    assert run.dropped_as_late == 5


def test_changelog_keeps_only_open_windows_at_hand(spark, scratch):
    source, schema = f"{scratch}/source", RAW_SCHEMAS["behavior_log"]
    t0 = 1_709_856_000
    rows = [(i, i * i % 11, 1, "pv", t0 + i * 600 + i * 977 % 300) for i in range(120)]
    for i in range(0, 120, 10):
        _write_chunk(spark, spark.createDataFrame(rows[i:i + 10], schema), source)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/data/behavior_log.parquet")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    run = jobs.start_hot_items_changelog(spark, stream, 300_000, scratch)
    jobs._wait(run)
    assert _same(jobs.current_top_items(spark, scratch), items.hot_items_sql_query(spark, f"{scratch}/data"))
    sizes = {r["batch_id"]: r["count"] for r in
             spark.read.parquet(run.outputs["snapshots"]).groupBy("batch_id").count().collect()}
    assert max(sizes.values()) < 2.2 * sizes[2]


def test_changelog_applies_to_the_batch_ranking(spark):
    data_dir = _small()
    changes = jobs.hot_items_changelog_query(spark, data_dir).toPandas()
    current: dict = {}
    for batch in sorted(changes["batch_id"].unique()):
        part = changes[changes["batch_id"] == batch]
        for r in part[~part["is_add"]].itertuples():
            key = (r.window_end, r.item_id, r.cnt, r.rnk)
            current[key] -= 1
            if current[key] == 0:
                del current[key]
        for r in part[part["is_add"]].itertuples():
            key = (r.window_end, r.item_id, r.cnt, r.rnk)
            current[key] = current.get(key, 0) + 1
    expected = items.hot_items_sql_query(spark, data_dir).toPandas()
    assert set(current) == {(r.window_end, r.item_id, r.cnt, r.rnk)
                            for r in expected.itertuples()}
    assert all(v == 1 for v in current.values())


def test_live_trigger_processes_new_files_as_they_land(spark, scratch):
    source = f"{scratch}/landing"
    schema = RAW_SCHEMAS["behavior_log"]
    t0 = int(dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc).timestamp())
    _write_chunk(spark, spark.createDataFrame([(1, 7, 1, "pv", t0 + 10)], schema), source)
    stream = spark.readStream.schema(schema).parquet(source)
    run = jobs.start_counts(jobs.page_views_counts(stream, 1000), scratch, "pv",
                            trigger=jobs.LIVE_TRIGGER)
    (query,) = run.queries
    try:
        query.processAllAvailable()
        _write_chunk(spark, spark.createDataFrame([(2, 7, 1, "pv", t0 + 7200)], schema), source)
        query.processAllAvailable()
        _write_chunk(spark, spark.createDataFrame([(3, 7, 1, "pv", t0 + 9000)], schema), source)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.window_end, r.pv) for r in spark.read.parquet(run.outputs["pv"]).collect()}
    assert (dt.datetime(2024, 3, 8, 1), 1) in got


def _state_rows(spark, checkpoint: str) -> int:
    return spark.read.format("statestore").load(checkpoint).count()


class _PartState:
    """Saved state of one part, as a state function sees it."""

    def __init__(self):
        self.get, self.watermark_ms, self.timeout_ms = None, 0, None

    exists = property(lambda self: self.get is not None)

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def setTimeoutTimestamp(self, moment_ms):
        self.timeout_ms = moment_ms

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None


def test_pages_are_ranked_from_panes_across_restarts(spark, scratch):
    start, schema = dt.datetime(2024, 3, 8), RAW_SCHEMAS["access_log"]
    lines = [(f"10.0.0.1 - - {start + dt.timedelta(seconds=i * 97 + i // 12 * 900):%d/%m/%Y:%H:%M:%S} +0000 "
              f"GET /{i * i % 7} 200 1",) for i in range(36)]
    spark.createDataFrame(lines, schema).write.parquet(f"{scratch}/data/access_log.parquet")
    closing = [tuple(replay.SENTINEL_ROWS["access_log"].values())]
    for chunk in (lines[:15], lines[15:], closing):
        _write_chunk(spark, spark.createDataFrame(chunk, schema), f"{scratch}/source")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/source")
        run = jobs._wait(jobs.start_hot_pages(stream, 3_600_000, scratch))
        assert _state_rows(spark, f"{scratch}/_checkpoints/hot_pages") <= len(lines)
    found = spark.read.parquet(run.outputs["hot_pages"]).drop("batch_id")
    assert _same(found, pages.hot_pages_query(spark, f"{scratch}/data"))


def test_changelog_holds_one_count_per_item_and_pane(spark, scratch):
    t0, schema = 1_709_856_000, RAW_SCHEMAS["behavior_log"]
    rows = [(i, i % 5, 1, "pv", t0 + i % 60) for i in range(40)]
    _write_chunk(spark, spark.createDataFrame(rows, schema), f"{scratch}/source")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/source")
    jobs._wait(jobs.start_hot_items_changelog(spark, stream, 1000, scratch))
    assert _state_rows(spark, f"{scratch}/_checkpoints/changelog") == 5
    assert jobs.current_top_items(spark, scratch).count() == 12 * 5
    jobs._wait(jobs.start_hot_items_changelog(spark, stream, 1000, f"{scratch}/uneven", size="50 minutes", slide="20 minutes"))
    assert {r.cnt for r in jobs.current_top_items(spark, f"{scratch}/uneven").collect()} == {8}
