"""Event-time progress in arrival (stored) order.

A stream's watermark follows the largest event time seen so far.  To replay
what a watermark would have seen on a stored table, each row needs the largest
event time among the rows stored before it, a prefix maximum over the whole
table in stored order.

A single ordered window over all rows would run in one task, so the prefix is
computed in two levels: rows are cut into fixed-size blocks of consecutive
positions; inside a block an ordered window gives the local prefix, and a
table with one row per block gives the maximum of all earlier blocks.  Work
per task is bounded by the block size, and the block table by
``rows / block_rows`` rows, which is why it may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BLOCK_ROWS = 1 << 22
MIN_BLOCK_ROWS = 1 << 16


def block_rows_for(total_rows: int, partitions: int) -> int:
    """Rows per block: enough blocks to use every partition, none over 4M rows.

    The per-block table then has at most ``max(partitions, total / 4M)`` rows.
    """
    wanted = -(-max(total_rows, 1) // max(partitions, 1))
    return max(MIN_BLOCK_ROWS, min(DEFAULT_BLOCK_ROWS, wanted))


def prior_max(df: DataFrame, position: str, value: Column, name: str,
              contributes: Column | None = None,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``name``: the largest ``value`` over rows at smaller positions.

    Only rows where ``contributes`` holds count towards the maximum (all rows
    when it is None).  The first row, or a row with no contributing earlier
    row, gets NULL.
    """
    contrib = F.when(contributes, value) if contributes is not None else value
    block = F.floor(F.col(position) / F.lit(block_rows)).alias("__block")
    with_block = df.withColumn("__block", block).withColumn("__contrib", contrib)
    earlier_in_block = (Window.partitionBy("__block").orderBy(position)
                        .rowsBetween(Window.unboundedPreceding, -1))
    local = with_block.withColumn("__local", F.max("__contrib").over(earlier_in_block))
    per_block = with_block.groupBy("__block").agg(F.max("__contrib").alias("__bmax"))
    earlier_blocks = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("__block", F.max("__bmax").over(earlier_blocks).alias("__carry"))
    joined = local.join(F.broadcast(carry), "__block", "left")
    return (joined.withColumn(name, F.greatest(F.col("__local"), F.col("__carry")))
            .drop("__block", "__contrib", "__local", "__carry"))
