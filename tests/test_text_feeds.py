"""Malformed text lines are set aside with a reason, and a restart repeats nothing."""

from __future__ import annotations

from eventide.sources.tables import stream_raw
from eventide.sources.text_feeds import parse_feed_lines
from eventide.streaming import jobs
from eventide.streaming.replay import finish
from eventide.streaming.text_feeds import start_text_feed

# Lines made up for the test, some deliberately damaged.
ORDERS = {
    "1,create,,1709856000": None,
    "1,pay,abc,-5": None,
    "1,pay,far,300000000000": None,
    "1,pay,abc,-9223372036854775808": "bad_value",
    "1,pay,abc": "field_count",
    "1,pay,abc,1,": "field_count",
    "": "field_count",
    ",refund,abc,x": "missing_field",
    "1,pay,abc,": "missing_field",
    "1,Pay,abc,1": "bad_value",
    "1,pay,abc, 1": "bad_value",
    "1.0,pay,abc,1": "bad_value",
    "99999999999999999999,pay,abc,1": "bad_value",
    "1,pay,abc,999999999999999": "bad_value",
}


def test_reasons(spark):
    lines = spark.createDataFrame([(line,) for line in ORDERS], "line string")
    parsed = parse_feed_lines(lines, "order_log")
    assert {r.line: r.reason for r in parsed.rejects.collect()} == {k: v for k, v in ORDERS.items() if v}
    assert sorted((r.order_id, r.event_type, r.tx_id) for r in parsed.rows.drop("ts").collect()) == \
        sorted([(1, "create", None), (1, "pay", "abc"), (1, "pay", "far")], key=str)


def test_restart_neither_loses_nor_repeats_lines(spark, tmp_path):
    landing, base = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for name in ("first", "second"):
        (landing / f"{name}.csv").write_text(f"{name},card,1709856000\n{name},card,soon\n")
        run = finish(start_text_feed(spark, str(landing), "receipt_log", base))
    rows, rejects = (spark.read.parquet(run.outputs[side]).collect() for side in ("rows", "rejects"))
    assert sorted(r.tx_id for r in rows) == ["first", "second"]
    assert sorted(r.line for r in rejects) == ["first,card,soon", "second,card,soon"]


def test_jobs_run_on_text(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "views.csv").write_text("1,5,2,pv,1709856000\n1,5,2,pv,soon\n1,5,2,pv,1709870000\n")
    raw = stream_raw(spark, str(tmp_path / "in"), "behavior_log", text=True)
    run = finish(jobs.start_counts(jobs.page_views_counts(raw, 0), str(tmp_path / "out"), "page_views"))
    assert [r.pv for r in spark.read.parquet(run.outputs["page_views"]).collect()] == [1]
