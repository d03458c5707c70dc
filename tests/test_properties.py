"""Property tests: the pane plan for sliding windows equals Spark's own ``window``."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.windows import sliding_count

T0 = dt.datetime(2024, 3, 8)

rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 7200)), min_size=0, max_size=60)
shapes = st.tuples(st.integers(1, 6), st.sampled_from([1, 7, 60, 300]))


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, shape=shapes)
def test_pane_counts_equal_window_counts(spark, data, shape):
    per_window, slide_s = shape
    size_s = per_window * slide_s
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s)) for k, s in data],
                               "k long, ts timestamp")
    got = sliding_count(df, "ts", ["k"], f"{size_s} seconds", f"{slide_s} seconds")
    plain = (df.groupBy(F.window("ts", f"{size_s} seconds", f"{slide_s} seconds"), "k")
             .count()
             .select(F.col("window.end").alias("window_end"), "k", F.col("count").alias("cnt")))
    assert sorted(got.collect()) == sorted(plain.collect())
