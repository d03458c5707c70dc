"""Skew-split operators agree with plain per-key windows and brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.operators import sequencing
from eventide.operators.progress import prior_max
from eventide.operators.sequencing import first_following, running_ordinal
from eventide.operators.windows import sliding_count

T0 = dt.datetime(2024, 3, 8)


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # key 0 is hot: about a third of all rows
        key = 0 if rnd.random() < 0.34 else rnd.randint(1, 12)
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        tie = rnd.choice(["a", "b", None])
        kind = rnd.choice(["create", "pay", "other"])
        rows.append((i, key, ts, tie, kind))
    return rows


def test_running_ordinal_matches_row_number_with_a_hot_key(spark):
    df = spark.createDataFrame(_rows(1), "seq long, key long, ts timestamp, tie string, kind string")
    df = df.withColumn("key", F.nullif("key", F.lit(3)))  # a missing key is a key of its own
    order = [F.col("ts").asc(), F.col("tie").asc_nulls_first(), F.col("seq").asc()]
    plain = df.withColumn("ordinal",
                          F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    for hot_rows in (None, 50, 0):  # no key spread, one, all
        got = running_ordinal(df, ["key"], order, "ordinal", hot_rows)
        assert got.columns == plain.columns
        assert sorted(got.select("seq", "ordinal").collect()) == \
            sorted(plain.select("seq", "ordinal").collect())


def test_clicks_of_one_second_spread_over_tasks(spark, monkeypatch):
    tables = []
    store = sequencing.stored
    monkeypatch.setattr(sequencing, "stored", lambda df, name: tables.append(store(df, name)) or tables[-1])
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key"), F.lit(T0).alias("ts"))
    hot = running_ordinal(rows, ["key"], [F.col("ts").asc()]).where("key = -1")
    assert hot.agg(F.min("ordinal"), F.max("ordinal"), F.count_distinct("ordinal")).first() == (1, 20_000, 20_000)
    shares = sorted(r["count"] for r in tables[-1].groupBy(F.shiftright("__at", 33)).count().collect())
    assert len(shares) == 8 and shares[-1] < 2 * shares[4]


def test_first_following_matches_brute_force_with_a_hot_key(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "seq long, key long, ts timestamp, tie string, kind string")
    got = first_following(df, ["key"], "ts", ["ts", "seq"], F.col("kind") == "pay", "next_ts",
                          split="7 minutes")
    result = {r.seq: r.next_ts for r in got.collect()}
    expected = {}
    for seq, key, ts, _, kind in rows:
        if kind == "pay":
            continue
        later = [t for s, k, t, _, kd in rows if k == key and kd == "pay" and (t, s) > (ts, seq)]
        expected[seq] = min(later) if later else None
    assert result == expected


def test_prior_max_over_blocks_matches_a_running_maximum(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 1000) for _ in range(500)]
    df = spark.createDataFrame([(i, v, i % 3 != 0) for i, v in enumerate(values)],
                               "position long, v long, counts boolean")
    got = prior_max(df, "position", F.col("v"), "pm", F.col("counts"), block_rows=37)
    result = {r.position: r.pm for r in got.collect()}
    best = None
    for i, v in enumerate(values):
        assert result[i] == best
        if i % 3 != 0:
            best = v if best is None else max(best, v)


def test_sliding_windows_are_finished_before_they_fan_out(spark):
    rows = [(key, T0 + dt.timedelta(seconds=s)) for key, s in [("a", 0), ("a", 7), ("a", 61), (None, 59), ("b", 60), ("b", 60)]]
    df = spark.createDataFrame(rows, "key string, ts timestamp")
    counts = sliding_count(df, "ts", ["key"], "60 seconds", "5 seconds")
    plain = df.groupBy(F.window("ts", "60 seconds", "5 seconds"), "key").count().select("window.end", "key", "count")
    assert sorted(map(repr, map(tuple, counts.collect()))) == sorted(map(repr, map(tuple, plain.collect())))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence(") < plan.index("Aggregate")  # no task gathers the windows again
