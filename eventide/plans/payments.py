"""Payment reconciliation: order payments against payment-provider receipts.

Pays are ``pay`` events of the order log, receipts the provider's rows; exact
repeated rows count once on each side.  A pay and a receipt match when their
transaction ids are equal (case-sensitive, non-NULL) and their times are at
most ``tolerance`` apart in either direction (fifteen seconds by default;
fifteen matches, sixteen does not).  The result has one row per matching pair
(``matched``), per pay with no match (``unmatched_pay``, NULL tx ids included)
and per receipt with no match (``unmatched_receipt``).

One full outer join on the transaction id, with the times as a condition, gives
pairs and both sides' leftovers; rows without an id are spread over its tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.durations import to_millis
from eventide.functions.eventtime import utc_day
from eventide.operators.intervals import match_left
from eventide.sources import sinks
from eventide.sources.ingest import ingest_orders, ingest_receipts
from eventide.sources.tables import read_raw

MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT = "matched", "unmatched_pay", "unmatched_receipt"
DEFAULT_TOLERANCE = "15 seconds"

RESULT_COLUMNS = ["tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", "status"]


def distinct_pays(orders: DataFrame) -> DataFrame:
    """``pay`` rows of the order log, exact repeats once: ``order_id, tx_id, ts``."""
    return (orders.where(F.col("event_type") == F.lit("pay"))
            .select("order_id", "event_type", "tx_id", "ts").distinct()
            .select("order_id", "tx_id", "ts"))


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.select("tx_id", "pay_channel", "ts").distinct()


def _joined(pays: DataFrame, receipts: DataFrame, tolerance: str | int | None, how: str) -> DataFrame:
    """Pays beside the receipts they match; ``paid`` and ``received`` tell which side a row has."""
    p = pays.select(F.col("tx_id").alias("p_tx"), "order_id", F.col("ts").alias("pay_ts"),
                    _spread_missing("order_id").alias("p_spread"), F.lit(True).alias("paid"))
    r = receipts.select(F.col("tx_id").alias("r_tx"), "pay_channel", F.col("ts").alias("receipt_ts"),
                        _spread_missing("pay_channel").alias("r_spread"), F.lit(True).alias("received"))
    same = (F.col("p_tx") == F.col("r_tx")) & (F.col("p_spread") == F.col("r_spread"))
    if tolerance is not None:
        apart = F.abs(F.unix_micros("pay_ts") - F.unix_micros("receipt_ts"))
        same &= apart <= F.lit(to_millis(tolerance) * 1000)
    return p.join(r, same, how)


def reconcile(pays: DataFrame, receipts: DataFrame,
              tolerance: str | int | None = DEFAULT_TOLERANCE) -> DataFrame:
    """Matched pairs and each side's leftovers, with a ``status`` column.

    ``pays`` has ``order_id, tx_id, ts``; ``receipts`` has ``tx_id, pay_channel,
    ts``; both should already be free of exact repeats.
    """
    status = (F.when(F.col("received").isNull(), F.lit(UNMATCHED_PAY))
              .when(F.col("paid").isNull(), F.lit(UNMATCHED_RECEIPT)).otherwise(F.lit(MATCHED)))
    return _joined(pays, receipts, tolerance, "full_outer").select(
        F.coalesce("p_tx", "r_tx").alias("tx_id"), "order_id", "pay_ts", "pay_channel",
        "receipt_ts", status.alias("status"))


def _spread_missing(by: str) -> Column:
    """0, or a number that spreads rows without a transaction id over the join's tasks."""
    return F.when(F.col("tx_id").isNull(), F.pmod(F.xxhash64(by, "ts"), F.lit(1024)) + 1).otherwise(F.lit(0))


def reconciliation_by_channel(pays: DataFrame, receipts: DataFrame,
                              tolerance: str | int | None = DEFAULT_TOLERANCE) -> DataFrame:
    """``day, pay_channel, receipts, matched, unmatched`` per receipt day and channel."""
    judged = _joined(pays, receipts, tolerance, "right_outer").groupBy(
        "r_tx", "r_spread", "pay_channel", "receipt_ts").agg(F.count("paid").alias("pays"))
    return (judged.groupBy(utc_day("receipt_ts").alias("day"), "pay_channel")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_if(F.col("pays") > 0).alias("matched"),
                 F.count_if(F.col("pays") == 0).alias("unmatched")))


def order_settlement(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """``order_id, create_ts, pay_ts, charges, confirmed``: where each order stands.

    An order's charges are its distinct transactions, and those with a receipt, whenever it
    came, are confirmed.
    """
    is_pay = F.col("event_type") == F.lit("pay")
    charges = orders.where(is_pay & F.col("tx_id").isNotNull()).select("order_id", "tx_id").distinct()
    receipted = receipts.where(F.col("tx_id").isNotNull()).select("tx_id").distinct().withColumn("receipted", F.lit(1))
    never = F.lit(None).cast("timestamp")
    charged = charges.join(receipted, "tx_id", "left").select(
        "order_id", never.alias("create_ts"), never.alias("pay_ts"), F.lit(1).alias("charge"), "receipted")
    none = F.lit(None).cast("int")
    # Only charges are joined; creations and payments need no more than their order.
    events = orders.select("order_id", F.when(~is_pay, F.col("ts")).alias("create_ts"),
                           F.when(is_pay, F.col("ts")).alias("pay_ts"), none.alias("charge"), none.alias("receipted"))
    return events.unionByName(charged).groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"), F.min("pay_ts").alias("pay_ts"),
        F.count("charge").alias("charges"), F.count("receipted").alias("confirmed"))


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = ingest_orders(read_raw(spark, data_dir, "order_log")).rows
    receipts = ingest_receipts(read_raw(spark, data_dir, "receipt_log")).rows
    return distinct_pays(orders), distinct_receipts(receipts)


def reconcile_payments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    pays, receipts = _inputs(spark, data_dir)
    return reconcile(pays, receipts)


def reconcile_payments_untimed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    pays, receipts = _inputs(spark, data_dir)
    return reconcile(pays, receipts, tolerance=None)


def reconciliation_by_channel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    pays, receipts = _inputs(spark, data_dir)
    return reconciliation_by_channel(pays, receipts)


def unmatched_pays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays with no receipt within the tolerance: the unmatched-pay output."""
    return (reconcile_payments_query(spark, data_dir)
            .where(F.col("status") == F.lit(UNMATCHED_PAY))
            .select("tx_id", "order_id", "pay_ts"))


def unmatched_receipts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with no pay within the tolerance: the unmatched-receipt output."""
    pays, receipts = _inputs(spark, data_dir)
    lonely = match_left(receipts, pays, "tx_id", "ts", DEFAULT_TOLERANCE, "left_anti")
    return lonely.select("tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))


def write_reconciliation(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write matched pairs, unmatched pays and unmatched receipts as three outputs."""
    return sinks.write_routed(reconcile_payments_query(spark, data_dir),
                              f"{out_dir}/reconciliation", "status")


def order_settlement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_settlement(ingest_orders(read_raw(spark, data_dir, "order_log")).rows,
                            ingest_receipts(read_raw(spark, data_dir, "receipt_log")).rows)


# ---------------------------------------------------------------- DuckDB statements

_RECONCILE_TEMPLATE = """
WITH pays AS (SELECT DISTINCT order_id, tx_id, ts_s FROM order_log WHERE event_type = 'pay'),
receipts AS (SELECT DISTINCT tx_id, pay_channel, ts_s FROM receipt_log),
pairs AS (
  SELECT p.tx_id, p.order_id, p.ts_s AS pay_s, r.pay_channel, r.ts_s AS receipt_s
  FROM pays p JOIN receipts r ON p.tx_id = r.tx_id {cond})
SELECT tx_id, order_id, make_timestamp(pay_s * 1000000) AS pay_ts, pay_channel,
       make_timestamp(receipt_s * 1000000) AS receipt_ts, 'matched' AS status FROM pairs
UNION ALL
SELECT p.tx_id, p.order_id, make_timestamp(p.ts_s * 1000000), NULL, NULL, 'unmatched_pay'
FROM pays p WHERE NOT EXISTS (SELECT 1 FROM pairs x WHERE x.tx_id = p.tx_id
                              AND x.order_id = p.order_id AND x.pay_s = p.ts_s)
UNION ALL
SELECT r.tx_id, NULL, NULL, r.pay_channel, make_timestamp(r.ts_s * 1000000), 'unmatched_receipt'
FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM pairs x WHERE x.tx_id = r.tx_id
                                  AND x.pay_channel IS NOT DISTINCT FROM r.pay_channel
                                  AND x.receipt_s = r.ts_s)
"""

RECONCILE_PAYMENTS_SQL = _RECONCILE_TEMPLATE.format(cond="AND abs(r.ts_s - p.ts_s) <= 15")

RECONCILE_PAYMENTS_UNTIMED_SQL = _RECONCILE_TEMPLATE.format(cond="")

UNMATCHED_PAYS_SQL = f"""
SELECT tx_id, order_id, pay_ts FROM ({RECONCILE_PAYMENTS_SQL}) WHERE status = 'unmatched_pay'
"""

UNMATCHED_RECEIPTS_SQL = f"""
SELECT tx_id, pay_channel, receipt_ts
FROM ({RECONCILE_PAYMENTS_SQL}) WHERE status = 'unmatched_receipt'
"""

RECONCILIATION_BY_CHANNEL_SQL = """
WITH pays AS (SELECT DISTINCT tx_id, ts_s FROM order_log
              WHERE event_type = 'pay' AND tx_id IS NOT NULL),
receipts AS (SELECT DISTINCT tx_id, pay_channel, ts_s FROM receipt_log),
flagged AS (
  SELECT r.*, EXISTS (SELECT 1 FROM pays p WHERE p.tx_id = r.tx_id
                      AND abs(r.ts_s - p.ts_s) <= 15) AS m
  FROM receipts r)
SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, pay_channel,
       count(*) AS receipts, count(*) FILTER (WHERE m) AS matched,
       count(*) FILTER (WHERE NOT m) AS unmatched
FROM flagged GROUP BY 1, 2
"""

ORDER_SETTLEMENT_SQL = """
SELECT order_id,
       min(make_timestamp(ts_s * 1000000)) FILTER (WHERE event_type = 'create') AS create_ts,
       min(make_timestamp(ts_s * 1000000)) FILTER (WHERE event_type = 'pay') AS pay_ts,
       count(DISTINCT tx_id) FILTER (WHERE event_type = 'pay') AS charges,
       count(DISTINCT tx_id) FILTER (WHERE event_type = 'pay'
         AND tx_id IN (SELECT tx_id FROM receipt_log WHERE tx_id IS NOT NULL)) AS confirmed
FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id
"""
