"""Publishing jobs write their tables and side outputs."""

from __future__ import annotations

import os

from eventide.plans import items, pages, payments
from eventide.sources import ingest
from eventide.sources.sinks import read_route
from tests.conftest import data_root


def _small() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_ingest_behavior_writes_partitioned_table_and_quarantine(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    out = ingest.publish_behavior_log(spark, data_dir, scratch)
    rows = spark.read.parquet(out["rows"])
    raw = spark.read.parquet(f"{data_dir}/behavior_log.parquet")
    assert "date" in rows.columns
    assert rows.count() + out["rejected"] == raw.count()
    assert out["rejected"] == raw.where(
        " OR ".join(f"{c} IS NULL" for c in raw.columns)).count()


def test_hot_items_job_writes_the_ranking(spark, scratch):
    path = items.write_hot_items(spark, _small(), scratch)
    assert spark.read.parquet(path).count() == items.hot_items_query(spark, _small()).count()


def test_hot_pages_job_writes_quarantine_and_ranking(spark, scratch):
    out = pages.write_hot_pages(spark, _small(), scratch)
    assert spark.read.parquet(out["rejects"]).count() == \
        ingest.access_log_rejects_query(spark, _small()).count()
    assert spark.read.parquet(out["hot_pages"]).count() == \
        pages.hot_pages_query(spark, _small()).count()


def test_reconciliation_job_writes_three_outputs(spark, scratch):
    out = payments.write_reconciliation(spark, _small(), scratch)
    sides = {s: read_route(spark, out["path"], "status", s).count()
             for s in ("matched", "unmatched_pay", "unmatched_receipt")}
    result = payments.reconcile_payments_query(spark, _small())
    assert sum(sides.values()) == result.count()
    assert all(v > 0 for v in sides.values())


def test_command_line_runs_a_job(spark, scratch, capsys):
    from eventide.cli import main

    main(["run", "hot_items", "--data", _small(), "--out", scratch])
    assert spark.read.parquet(f"{scratch}/hot_items").count() == \
        items.hot_items_query(spark, _small()).count()
    assert "hot_items" in capsys.readouterr().out
