"""Edge cases on small hand-built rows, one rule at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.hashing import string_hash, string_hash_position
from eventide.plans import items, payments, traffic
from eventide.sources.ingest import ingest_access, ingest_orders
from eventide.sources.schemas import TYPED_SCHEMAS

T0 = dt.datetime(2024, 3, 8, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def clicks_df(spark, rows):
    return spark.createDataFrame(rows, TYPED_SCHEMAS["behavior_log"])


def test_window_edges_are_half_open(spark):
    # one view exactly on an hour boundary, one just before it
    df = clicks_df(spark, [(1, 7, 1, "pv", at(3600)), (2, 7, 1, "pv", at(3599))])
    got = {(r.window_end, r.pv) for r in traffic.page_views(df).collect()}
    assert got == {(at(3600), 1), (at(7200), 1)}


def test_sliding_windows_count_each_row_in_every_window(spark):
    df = clicks_df(spark, [(1, 7, 1, "pv", at(3600))])
    rows = items.item_window_counts(df).collect()
    ends = sorted(r.window_end for r in rows)
    # the row lies in the 12 one-hour windows ending after it, up to 55 minutes later
    assert ends == [at(3600 + 300 * i) for i in range(1, 13)]
    assert all(r.cnt == 1 for r in rows)


def test_panes_equal_plain_windows_when_size_is_not_a_multiple(spark):
    rows = [(u, u % 3, 1, "pv", at(u * 37)) for u in range(200)]
    df = clicks_df(spark, rows)
    panes = items.item_window_counts(df, "1 hour", "5 minutes")
    plain = (df.where("behavior = 'pv'")
             .groupBy(F.window("ts", "1 hour", "5 minutes"), "item_id").count()
             .select(F.col("window.end").alias("window_end"), "item_id",
                     F.col("count").alias("cnt")))
    assert sorted(panes.collect()) == sorted(plain.collect())
    odd = items.item_window_counts(df, "7 minutes", "3 minutes")
    odd_plain = (df.where("behavior = 'pv'")
                 .groupBy(F.window("ts", "7 minutes", "3 minutes"), "item_id").count()
                 .select(F.col("window.end").alias("window_end"), "item_id",
                         F.col("count").alias("cnt")))
    assert sorted(odd.collect()) == sorted(odd_plain.collect())


def test_empty_input_gives_no_rows(spark):
    df = clicks_df(spark, [])
    assert items.hot_items(df).count() == 0
    assert traffic.page_views(df).count() == 0


def test_only_exact_pv_counts(spark):
    df = clicks_df(spark, [(1, 7, 1, "PV", at(10)), (1, 7, 1, " pv", at(10)),
                           (1, 7, 1, None, at(10)), (1, 7, 1, "pv", at(10))])
    assert [r.pv for r in traffic.page_views(df).collect()] == [1]


def test_top_n_breaks_ties_by_key_and_allows_fewer_keys(spark):
    rows = [(1, item, 1, "pv", at(10)) for item in (5, 3, 9, 9)]
    df = clicks_df(spark, rows)
    top = items.hot_items(df, n=2).where(F.col("window_end") == at(300)).collect()
    assert [(r.item_id, r.cnt, r.rnk) for r in sorted(top, key=lambda r: r.rnk)] == [
        (9, 2, 1), (3, 1, 2)]
    few = items.hot_items(df, n=10).where(F.col("window_end") == at(300)).count()
    assert few == 3


def test_ranked_list_is_ordered_by_rank(spark):
    rows = [(1, item, 1, "pv", at(10)) for item in (5, 3, 9, 9, 3, 3)]
    lst = items.hot_items_list(clicks_df(spark, rows)).where(F.col("window_end") == at(300))
    (row,) = lst.collect()
    assert [(e.rnk, e.item_id, e.cnt) for e in row.top_items] == [(1, 3, 3), (2, 9, 2), (3, 5, 1)]


def test_unique_visitors_count_users_once_per_window(spark):
    rows = [(1, 7, 1, "pv", at(10)), (1, 8, 1, "pv", at(20)), (2, 7, 1, "cart", at(30)),
            (1, 7, 1, "pv", at(3700))]
    got = sorted((r.window_end, r.uv) for r in traffic.unique_visitors(clicks_df(spark, rows))
                 .collect())
    assert got == [(at(3600), 1), (at(7200), 1)]


def test_string_hash_vectors(spark):
    # the project's hash with seed 61: text, bit position in a 2^29-bit map
    vectors = [("", 0), ("7", 55), ("543462", 398203944), ("937166", 5543688),
               ("1234567890", 284360217)]
    df = spark.createDataFrame([(s,) for s, _ in vectors], "s string")
    got = df.select("s", string_hash_position(F.col("s"), 61, 2 ** 29).alias("p")).collect()
    assert {r.s: r.p for r in got} == dict(vectors)
    raw = df.select("s", string_hash(F.col("s"), 61).alias("h")).collect()
    expected = {}
    for s, _ in vectors:
        h = 0
        for ch in s:
            h = (h * 61 + ord(ch)) % 2 ** 32
        expected[s] = h
    assert {r.s: r.h for r in raw} == expected


def test_bitmap_visitors_never_exceed_exact_and_collide_in_small_maps(spark):
    rows = [(u, 1, 1, "pv", at(10)) for u in range(300)]
    df = clicks_df(spark, rows)
    (small,) = traffic.unique_visitors_bitmap(df, bits=64).collect()
    (big,) = traffic.unique_visitors_bitmap(df).collect()
    assert small.uv <= 64 < 300
    assert big.uv == 300


def _clicks(spark, rows):
    return spark.createDataFrame(rows, TYPED_SCHEMAS["ad_click_log"])


def _orders(spark, rows):
    return spark.createDataFrame(rows, TYPED_SCHEMAS["order_log"])


def test_reconciliation_tolerance_is_inclusive_both_ways(spark):
    pays = spark.createDataFrame(
        [(i, f"tx{i}", at(1000)) for i in range(5)] + [(9, None, at(1000)), (8, "lonely", at(5))],
        "order_id bigint, tx_id string, ts timestamp")
    gaps = [-16, -15, 0, 15, 16]
    receipts = spark.createDataFrame(
        [(f"tx{i}", "card", at(1000 + g)) for i, g in enumerate(gaps)]
        + [("orphan", "wallet", at(7))],
        "tx_id string, pay_channel string, ts timestamp")
    got = payments.reconcile(pays, receipts).collect()
    status = {(r.tx_id, r.status) for r in got}
    assert {("tx1", "matched"), ("tx2", "matched"), ("tx3", "matched")} <= status
    assert {("tx0", "unmatched_pay"), ("tx4", "unmatched_pay"),
            ("tx0", "unmatched_receipt"), ("tx4", "unmatched_receipt")} <= status
    assert (None, "unmatched_pay") in status
    assert ("lonely", "unmatched_pay") in status and ("orphan", "unmatched_receipt") in status
    assert len(got) == 3 + 2 + 2 + 1 + 1 + 1
    untimed = payments.reconcile(pays, receipts, tolerance=None).collect()
    assert sum(r.status == "matched" for r in untimed) == 5


def test_access_log_parsing_is_strict(spark):
    # made-up log lines for the test
    lines = [
        "10.0.0.1 - - 08/03/2024:10:00:05 +0000 GET /item/1 200 10",
        "10.0.0.2 42 - 08/03/2024:10:00:05 +0000 POST /cart",
        "10.0.0.3 - - 31/02/2024:10:00:05 +0000 GET /item/2 200 10",
        "10.0.0.4 - - 8/03/2024:10:00:05 +0000 GET /item/2 200 10",
        "10.0.0.5  - - 08/03/2024:10:00:05 +0000 GET /item/2 200 10",
        "10.0.0.6 - - 2024-03-08 10:00:05 +0000 GET /item/2",
        "short line",
        "",
    ]
    parsed = ingest_access(spark.createDataFrame([(x,) for x in lines], "line string"))
    ok = parsed.rows.collect()
    assert [(r.ip, r.user_id, r.ts, r.method, r.url) for r in ok] == [
        ("10.0.0.1", "-", dt.datetime(2024, 3, 8, 10, 0, 5), "GET", "/item/1"),
        ("10.0.0.2", "42", dt.datetime(2024, 3, 8, 10, 0, 5), "POST", "/cart"),
    ]
    reasons = {r.line: r.reason for r in parsed.rejects.collect()}
    assert reasons["short line"] == "too_few_fields"
    assert reasons[""] == "too_few_fields"
    assert reasons[lines[2]] == "bad_time"
    assert reasons[lines[3]] == "bad_time"
    assert reasons[lines[4]] == "bad_time"
    assert len(reasons) == 6


def test_parsing_does_not_depend_on_session_zone(spark):
    line = "10.0.0.1 - - 08/03/2024:10:00:05 +0000 GET /item/1"
    df = spark.createDataFrame([(line,)], "line string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        (row,) = ingest_access(df).rows.select(F.unix_seconds("ts").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == int((dt.datetime(2024, 3, 8, 10, 0, 5) - dt.datetime(1970, 1, 1))
                        .total_seconds())


def test_headerless_csv_is_read_with_declared_schema(spark, scratch):
    from eventide.sources.ingest import ingest_behavior
    from eventide.sources.tables import read_raw_csv, read_raw_lines

    # made-up clickstream lines: a good row, a short row, a non-numeric id, a quote
    path = f"{scratch}/behavior.csv"
    with open(path, "w") as fh:
        fh.write("1,42,7,pv,1709856016\n2,43,7,cart\nx,44,7,pv,1709856017\n3,45,7,\"pv,1709856018")
    result = ingest_behavior(read_raw_csv(spark, path, "behavior_log"))
    rows = result.rows.collect()
    assert [(r.user_id, r.item_id, r.behavior) for r in rows] == [(1, 42, "pv"), (3, 45, '"pv')]
    assert result.rejects.count() == 2
    lines = read_raw_lines(spark, path)
    assert lines.columns == ["line"] and lines.count() == 4
