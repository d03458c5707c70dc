"""Live jobs from the command line: several feeds, labelled printing, and restarts."""

from __future__ import annotations

import os

import pytest

from eventide import cli
from eventide.plans.quality import input_quality_report
from eventide.sources.schemas import RAW_SCHEMAS
from eventide.streaming.replay import SENTINEL_ROWS, finish

NOW = {"availableNow": True}
T0 = 1_709_856_000


def land(spark, folder: str, table: str, rows: list) -> None:
    closing = tuple(SENTINEL_ROWS[table].values())
    spark.createDataFrame([*rows, closing], RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def run_stream(spark, *words: str):
    parsed = []
    with pytest.MonkeyPatch.context() as patch:  # parse as the command line does, but stop at the end of input
        patch.setattr(cli, "build_session", lambda _: spark)
        patch.setattr(cli, "start_stream", lambda session, args, _: parsed.append(args) or (_ for _ in ()).throw(StopIteration))
        with pytest.raises(StopIteration):
            cli.main(["stream", *words])
    return finish(cli.start_stream(spark, parsed[0], NOW))


def test_reconciliation_reads_two_feeds_and_prints_its_results(spark, scratch, capfd):
    source, out = f"{scratch}/in", f"{scratch}/out"
    land(spark, f"{source}/order_log", "order_log", [(1, "pay", "a", T0), (2, "pay", "b", T0)])
    land(spark, f"{source}/receipt_log", "receipt_log", [("a", "card", T0 + 5), ("c", "card", T0 + 9)])
    command = ["reconcile_payments", "--source", source, "--out", out, "--delay", "1 minute", "--print"]
    for _ in range(3):  # results of one run are printed by the next at the latest, and once
        run = run_stream(spark, *command)
    found = {(r.tx_id, r.status) for r in spark.read.parquet(run.outputs["reconciliation"]).collect()}
    assert {("a", "matched"), ("b", "unmatched_pay"), ("c", "unmatched_receipt")} <= found
    printed = [line for line in capfd.readouterr().out.splitlines() if line.startswith("reconciliation> ")]
    assert len(printed) == len(set(printed)) == len(found)


def test_an_empty_feed_has_no_rows(spark):
    empty = spark.createDataFrame([], RAW_SCHEMAS["receipt_log"])
    assert tuple(input_quality_report({"receipt_log": empty}).first()) == ("receipt_log", 0, 0, 0)
