"""Order-sensitive operators over keyed event streams, safe under key skew.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of all rows would be processed by one task.

* :func:`running_ordinal` numbers rows 1, 2, 3... per key in order.  Rows of hot
  keys are range-partitioned by key and order, numbered inside each partition,
  and lifted by the key's rows in earlier partitions.
* :func:`first_following` finds, for each row, the first later row of the same
  key that satisfies a condition (an as-of lookup forward in time).  It splits
  each key by event-time bucket (``split``, one hour by default), works inside
  (key, bucket), and stitches buckets together with a small per-(key, bucket)
  summary table, which has at most one row per bucket for any key however hot.
  Event time must be the leading order column, so every row of an earlier bucket
  comes before every row of a later one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.durations import to_millis
from eventide.session import shuffle_partitions, stored

_LEAST_HOT_ROWS = 1_000
_PARTITION_BITS = 33  # monotonically_increasing_id: partition above these bits, row below

_SPLIT = "__split"


def _split_col(ts: str, split: str | int) -> Column:
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(to_millis(split))).alias(_SPLIT)


def _group_key(keys: Sequence[str]) -> Column:
    """One struct of the key columns and the bucket: ``(k0, k1, ..., split)``.

    Partitioning the in-bucket window and joining the bucket summary on this
    single column lets the join reuse the window's hash partitioning (only the
    small summary moves), and struct equality matches NULL fields, so NULL
    keys stay grouped as in ``partitionBy``.
    """
    fields = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    return F.struct(*fields, F.col(_SPLIT).alias("split"))


def _key_fields(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"__gk.k{i}") for i in range(len(keys))]


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality of ``keys`` with the columns ``__k0``, ``__k1``... of ``right``."""
    return reduce(and_, [left[k].eqNullSafe(right[f"__k{i}"]) for i, k in enumerate(keys)])


def _prefix_counts(rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   partitions: int, name: str) -> DataFrame:
    """Number the rows of a few keys without gathering a key in one task.

    After a range exchange and a sort inside partitions, a key's rows lie side by
    side over one or more partitions in a row.  Where a key starts in each
    partition, and how many rows it has before, is one row per key and partition
    boundary.  Equal rows are told apart by where they were read, so they spread too.
    """
    order = [*keys, *order_by, "__read"]
    placed = (rows.withColumn("__read", F.monotonically_increasing_id())
              .repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("__read")
              .withColumn("__at", F.monotonically_increasing_id()))
    placed = stored(placed, "hot-keys").withColumn("__part", F.shiftright("__at", _PARTITION_BITS))
    key_columns = [F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    parts = placed.groupBy(*key_columns, F.col("__part").alias("__p")).agg(
        F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__size"))
    earlier = (Window.partitionBy(*(f"__k{i}" for i in range(len(keys)))).orderBy("__p")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("__before", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
    joined = placed.join(F.broadcast(starts), _same_key(placed, starts, keys) & (F.col("__part") == F.col("__p")))
    return joined.select(*rows.columns, (F.col("__at") - F.col("__first") + F.col("__before") + 1).alias(name))


def running_ordinal(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    name: str = "ordinal", hot_rows: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order_by`` order.

    Keys with more than ``hot_rows`` rows, by default an eighth of a task's share,
    are spread over tasks.  There are at most eight such keys per task, so they
    are sent to every task.  Rows that tie on every order column get consecutive
    numbers in an unspecified order.
    """
    partitions = shuffle_partitions(df.sparkSession)
    if hot_rows is None:
        hot_rows = max(_LEAST_HOT_ROWS, df.count() // (8 * partitions))
    sizes = df.groupBy(*(F.col(k).alias(f"__k{i}") for i, k in enumerate(keys))).agg(
        F.count(F.lit(1)).alias("__size"))
    hot = stored(sizes.where(F.col("__size") > hot_rows).drop("__size"), "hot-keys")
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    if hot.isEmpty():
        return df.withColumn(name, number)
    same = _same_key(df, hot, keys)
    others = df.join(F.broadcast(hot), same, "left_anti").withColumn(name, number)
    spread = _prefix_counts(df.join(F.broadcast(hot), same, "left_semi"), keys, order_by, partitions, name)
    return others.unionByName(spread)


def first_following(df: DataFrame, keys: Sequence[str], ts: str, order_cols: Sequence[str],
                    is_target: Column, name: str = "next_ts",
                    split: str | int = "1 hour") -> DataFrame:
    """For each non-target row, the event time of the first target row after it.

    Rows are ordered by ``order_cols`` ascending (``ts`` first, then tie
    breakers such as a sequence number or an event-kind rank); "after" means a
    strictly larger order tuple within the same key.  Target rows are dropped
    from the output; non-target rows gain ``name`` (NULL when no target
    follows).

    Only the time of that first target is returned, and it is the smallest
    target time among the rows after the row, so plain minimums of a timestamp
    suffice (hash-aggregated, no struct ordering): the ordered window decides
    which rows count as "after" inside a bucket, and every row of a later bucket
    is after it anyway.
    """
    tagged = (df.withColumn(_SPLIT, _split_col(ts, split))
              .withColumn("__gk", _group_key(keys)).drop(_SPLIT)
              .withColumn("__target", is_target)
              .withColumn("__tts", F.when(F.col("__target"), F.col(ts))))
    later_first = [F.col(c).desc() for c in order_cols]
    after_row = (Window.partitionBy("__gk").orderBy(*later_first)
                 .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("__local", F.min("__tts").over(after_row))
    per_split = local.groupBy("__gk").agg(F.min("__tts").alias("__split_min"))
    later_splits = (Window.partitionBy(*_key_fields(keys)).orderBy(F.col("__gk.split").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_split.select("__gk", F.min("__split_min").over(later_splits).alias("__carry"))
    rows = local.where(~F.col("__target"))
    joined = rows.join(carry, "__gk")
    return (joined.withColumn(name, F.coalesce(F.col("__local"), F.col("__carry")))
            .drop("__target", "__tts", "__local", "__carry", "__gk"))
