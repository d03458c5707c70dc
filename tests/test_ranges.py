"""Estimates of frequent items stay within their stated error."""

from __future__ import annotations

import pytest

from eventide.plans import ranges
from eventide.sources.schemas import RAW_SCHEMAS
from eventide.sources.ingest import behavior_events
from tests.oracle import duck

DAY = 86_400


@pytest.fixture(scope="module")
def clicks(spark):
    """Made-up page views of three days: a few hot items and very many that occur a few times."""
    rows = spark.range(1_200_000).selectExpr(
        "1L AS user_id", "CASE WHEN id % 10 < 3 THEN id % 700 ELSE 1000 + xxhash64(id) % 300000 END AS item_id",
        "1 AS category_id", "CASE WHEN id % 50 = 0 THEN 'buy' ELSE 'pv' END AS behavior",
        f"1709856000L + pmod(xxhash64(id, 7), {3 * DAY}) AS ts_s")
    return rows.to(spark.createDataFrame([], RAW_SCHEMAS["behavior_log"]).schema)


def test_frequent_items_are_within_their_error(spark, clicks, scratch):
    clicks.write.parquet(f"{scratch}/behavior_log.parquet")
    found = {(r.first_day, r.last_day, r.item_id): r.cnt_estimate for r in
             ranges.frequent_items_by_day_range(ranges.item_sketches(behavior_events(clicks))).collect()}
    exact = duck(scratch).execute("""
        WITH daily AS (SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, item_id, count(*) AS c
                       FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL),
        days AS (SELECT DISTINCT day FROM daily)
        SELECT a.day, b.day, item_id, CAST(sum(c) AS BIGINT), CAST(sum(sum(c)) OVER (PARTITION BY a.day, b.day) AS BIGINT)
        FROM days a JOIN days b ON a.day <= b.day JOIN daily d ON d.day BETWEEN a.day AND b.day
        GROUP BY a.day, b.day, item_id""").fetchall()
    assert len({row[:2] for row in exact}) == 6
    reported = 0
    for first, last, item, count, total in exact:
        estimate = found.get((first, last, item))
        assert estimate is not None or count < total / 5_000
        if estimate is not None:
            reported += 1
            assert count >= total / 10_000
            assert abs(estimate - count) <= total / 10_000
    assert reported == len(found) > 1_000
