"""Arrival-order reports against pandas brute force; estimates within their bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from eventide.plans import arrival, pages, traffic
from eventide.sources.tables import read_raw, with_stored_position
from tests.conftest import data_root
from tests.oracle import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_behavior_rows_match_running_maximum(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = arrival.late_behavior_rows_query(spark, data_dir).toPandas()
    raw = pd.read_parquet(os.path.join(data_dir, "behavior_log.parquet"))
    prior = raw["ts_s"].cummax().shift(1)
    lateness = prior - raw["ts_s"]
    late = raw[lateness > 0]
    assert sorted(got["position"]) == list(late.index)
    got = got.set_index("position").sort_index()
    assert (got["lateness_s"].to_numpy() == lateness[late.index].astype("int64").to_numpy()).all()
    assert (got["user_id"].to_numpy() == late["user_id"].to_numpy()).all()


def test_stored_position_follows_file_order(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    got = with_stored_position(read_raw(spark, data_dir, "order_log")).toPandas()
    raw = pd.read_parquet(os.path.join(data_dir, "order_log.parquet"))
    got = got.sort_values("position").reset_index(drop=True)
    assert list(got["position"]) == list(range(len(raw)))
    assert (got["order_id"].to_numpy() == raw["order_id"].to_numpy()).all()


def _brute_late_lines(data_dir: str) -> pd.DataFrame:
    con = duck(data_dir)
    path = os.path.join(data_dir, "access_log.parquet")
    parsed = con.execute(f"""
        SELECT file_row_number AS position, f[6] AS method, f[7] AS url,
               epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS ms,
               len(f) >= 7 AND regexp_full_match(
                 f[4], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AS shaped
        FROM (SELECT file_row_number, string_split(line, ' ') AS f
              FROM read_parquet('{path}', file_row_number = true))
        ORDER BY position""").df()
    valid = parsed[parsed["shaped"] & parsed["ms"].notna()].copy()
    valid["prior"] = valid["ms"].cummax().shift(1)
    out = []
    for row in valid.itertuples():
        if row.method != "GET" or pd.isna(row.prior):
            continue
        last_start = (int(row.ms) // 5000) * 5000
        ends = [last_start + 600000 - 5000 * k for k in range(120)]
        missed = sum(e <= row.prior - 100 for e in ends)
        if missed:
            out.append((row.position, row.url, missed))
    return pd.DataFrame(out, columns=["position", "url", "windows_missed"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_pages_late_lines_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = arrival.hot_pages_late_lines_query(spark, data_dir).toPandas().sort_values("position")
    expected = _brute_late_lines(data_dir)
    assert list(got["position"]) == list(expected["position"])
    assert list(got["windows_missed"]) == list(expected["windows_missed"])
    assert list(got["url"]) == list(expected["url"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_visitors_estimate_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    est = traffic.unique_visitors_approx_query(spark, data_dir).toPandas()
    exact = traffic.unique_visitors_query(spark, data_dir).toPandas()
    merged = exact.merge(est, on="window_end", how="outer")
    assert len(merged) == len(exact) == len(est)
    assert (np.abs(merged["uv_estimate"] - merged["uv"]) <= 0.05 * merged["uv"]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_unique_ips_estimate_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    est = pages.page_unique_ips_approx_query(spark, data_dir).toPandas()
    exact = duck(data_dir).execute(pages.PAGE_UNIQUE_IPS_EXACT_SQL).df()
    est["window_end"] = pd.to_datetime(est["window_end"]).astype("datetime64[us]")
    exact["window_end"] = pd.to_datetime(exact["window_end"]).astype("datetime64[us]")
    merged = exact.merge(est, on=["window_end", "url"], how="outer", suffixes=("_x", "_e"))
    assert len(merged) == len(exact) == len(est)
    assert (np.abs(merged["ips_estimate_e"] - merged["ips_estimate_x"])
            <= 0.05 * merged["ips_estimate_x"]).all()
    assert (merged["ips_estimate_e"] >= 1).all()


def test_stored_position_continues_across_files_in_name_order(spark, scratch):
    from eventide.sources.schemas import RAW_SCHEMAS

    table = f"{scratch}/behavior_log.parquet"
    schema = RAW_SCHEMAS["behavior_log"]
    first = [(1, 10, 1, "pv", 100), (2, 11, 1, "pv", 90), (3, 12, 1, "pv", 95)]
    second = [(4, 13, 1, "pv", 80), (5, 14, 1, "pv", 200)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{table}/part-a")
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{table}/part-b")
    raw = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)
    got = sorted((r.position, r.user_id) for r in with_stored_position(raw).collect())
    assert got == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]
    late = arrival.late_rows(with_stored_position(raw), block_rows=2).collect()
    assert sorted((r.position, r.lateness_s) for r in late) == [(1, 10), (2, 5), (3, 20)]
