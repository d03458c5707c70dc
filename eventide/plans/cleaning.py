"""Repair the raw clickstream: known behaviours in one spelling, categories filled in, repeats removed."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.eventtime import from_epoch_seconds
from eventide.sources import sinks
from eventide.sources.tables import read_raw

BEHAVIORS = ("pv", "cart", "fav", "buy")


def _known_behavior() -> F.Column:
    """The behaviour without outer spaces and with A-Z lower-cased, if it is a known one."""
    plain = F.translate(F.btrim("behavior", F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain.isin(*BEHAVIORS), plain)


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """``user_id, item_id, category_id, behavior, ts`` of all rows with a known behaviour, each once.

    A missing category becomes the one that most rows of the item have.  Only rows without a
    category are joined, so an item with very many rows moves few.
    """
    known = raw.withColumn("behavior", _known_behavior()).where("behavior IS NOT NULL")
    counts = raw.where("category_id IS NOT NULL").groupBy("item_id", "category_id").count()
    usual = counts.groupBy("item_id").agg(
        F.min(F.struct((-F.col("count")).alias("rows"), "category_id")).alias("usual"))
    missing = known.where("category_id IS NULL").distinct()
    filled = missing.join(usual, "item_id", "left").withColumn("category_id", F.col("usual.category_id"))
    rows = known.where("category_id IS NOT NULL").unionByName(filled.select(known.columns)).distinct()
    return rows.select("user_id", "item_id", "category_id", "behavior", from_epoch_seconds("ts_s").alias("ts"))


def clean_clickstream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_clickstream(read_raw(spark, data_dir, "behavior_log"))


def write_clean_clickstream(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the repaired rows, and those without a known behaviour as they came."""
    raw = read_raw(spark, data_dir, "behavior_log")
    return {"rows": sinks.write_table(clean_clickstream(raw), f"{out_dir}/clean_clickstream"),
            "rejects": sinks.write_table(raw.where(_known_behavior().isNull()), f"{out_dir}/clickstream_rejects")}


# ---------------------------------------------------------------- DuckDB statements

CLEAN_CLICKSTREAM_SQL = """
WITH usual AS (SELECT item_id, category_id FROM behavior_log WHERE category_id IS NOT NULL GROUP BY item_id, category_id
               QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) = 1)
SELECT DISTINCT b.user_id, b.item_id, coalesce(b.category_id, u.category_id) AS category_id,
       translate(trim(behavior, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS behavior,
       make_timestamp(ts_s * 1000000) AS ts
FROM behavior_log b LEFT JOIN usual u ON u.item_id = b.item_id
WHERE translate(trim(behavior, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      IN ('pv', 'cart', 'fav', 'buy')
"""
