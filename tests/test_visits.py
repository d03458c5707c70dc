"""Sessions, credited purchases, order settlement and the quarantine, on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.plans.conversions import ad_conversions
from eventide.plans.payments import order_settlement
from eventide.plans.shoppers import purchase_funnel
from eventide.plans.visits import user_sessions
from eventide.sources import ingest
from eventide.sources.tables import read_raw_csv

START = dt.datetime(2024, 3, 8, 23, 40)
EVENT = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
CLICK = "user_id long, ad_id long, province string, city string, ts timestamp"


def after(seconds: int) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_a_pause_of_exactly_the_gap_starts_a_session(spark):
    rows = [(1, 5, None, kind, after(s))
            for kind, s in [("pv", 0), ("pv", 0), ("buy", 1799), (None, 3598), ("pv", 5398)]]
    got = user_sessions(spark.createDataFrame(rows, EVENT)).orderBy("session_start").collect()
    assert [tuple(r) for r in got] == [(1, after(0), after(3598), 4, 2, 1),
                                       (1, after(5398), after(5398), 1, 1, 0)]


def test_purchases_go_to_the_last_ad_clicked_within_a_day(spark):
    day = 86400
    clicks = [(1, 8, "a", None, after(0)), (1, 7, "a", None, after(0)), (1, 9, "a", None, after(50)),
              (2, 9, "a", None, after(0))]
    buys = [(1, 5, 1, "buy", after(s)) for s in (0, 49, 50, 50 + day - 1, 50 + day)]
    buys += [(2, 5, 1, "buy", after(-1)), (2, 5, 1, "pv", after(1)), (3, 5, 1, "buy", after(1))]
    got = ad_conversions(spark.createDataFrame(clicks, CLICK), spark.createDataFrame(buys, EVENT))
    assert sorted(tuple(r) for r in got.collect()) == [(7, 1, 2, 1), (8, 1, 0, 0), (9, 2, 2, 1)]


def test_settlement_counts_distinct_charges_and_receipts(spark):
    orders = spark.createDataFrame(
        [(1, "create", None, after(5)), (1, "pay", "a", after(9)), (1, "pay", "a", after(9)),
         (1, "pay", "b", after(7)), (2, "pay", None, after(1)), (3, "create", "a", after(2)),
         (0, "pay", "a", after(3))],
        "order_id long, event_type string, tx_id string, ts timestamp")
    receipts = spark.createDataFrame([("a", None, after(0)), ("a", "card", after(1)), (None, "card", after(1))],
                                     "tx_id string, pay_channel string, ts timestamp")
    got = sorted((tuple(r) for r in order_settlement(orders, receipts).collect()), key=lambda r: r[0])
    assert got == [(0, None, after(3), 1, 1), (1, after(5), after(7), 2, 1),
                   (2, None, after(1), 0, 0), (3, after(2), None, 0, 0)]


@pytest.mark.parametrize("carts, bought, reached", [
    ((1, 20, 90), 50, (1, 1, 1)), ((1, 90), 50, (1, 1, 0)), ((1, 10, 90), 10, (1, 1, 1)),
    ((1, 5), 50, (1, 0, 0)), ((10,), 10, (1, 1, 1)), ((90,), 50, (1, 1, 0)), ((1, 20, 90), 5, (1, 1, 0)),
])
def test_any_cart_between_view_and_purchase_counts_once(spark, carts, bought, reached):
    steps = [("pv", 10), ("pv", 60), ("buy", bought), *(("cart", s) for s in carts)]
    rows = [(1, 5, None, kind, after(s)) for kind, s in steps * 2]
    assert [tuple(r) for r in purchase_funnel(spark.createDataFrame(rows, EVENT)).collect()] == [(5, *reached)]


@pytest.mark.parametrize("table, typed, good, bad", [
    ("ad_click_log", ingest.ingest_ad_clicks, "1,2,north,,1709856000", "1,2,north,town,soon"),
    ("order_log", ingest.ingest_orders, "1,create,,1709856000", "1,create,,soon"),
    ("receipt_log", ingest.ingest_receipts, "abc,card,1709856000", "abc,card,soon"),
    ("market_events", ingest.ingest_market, "u,view,,1709856000000", "u,view,store,soon"),
])
def test_lines_without_a_time_are_quarantined(spark, tmp_path, table, typed, good, bad):
    (tmp_path / "feed.csv").write_text(f"{good}\n{bad}\n")
    result = typed(read_raw_csv(spark, str(tmp_path), table))
    assert result.rows.count() == 1
    assert [r.reason for r in result.rejects.collect()] == ["missing_field"]
