"""Interval matching of two event tables on a shared key.

Two rows match when their keys are equal and non-NULL and their event times
differ by at most ``tolerance`` in either direction.  Each side is bucketed
by ``tolerance``-wide time buckets and the other side is replicated into the
three neighbouring buckets, so the join key is (key, bucket): a key that
holds a third of all rows is split across its time buckets instead of landing
in one task, and no pair further apart than one bucket is ever compared.
Rows with a NULL key cannot match and skip the join entirely (all NULL keys
would otherwise hash to one partition).

With ``tolerance=None`` any two rows with equal keys match; the join is then on
the key alone and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.durations import to_millis


def _bucket(ts: str, width_ms: int) -> Column:
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(width_ms))


def _spread(df: DataFrame, ts: str, width_ms: int, name: str) -> DataFrame:
    """Each row once per neighbouring bucket: its own, the one before and after."""
    b = _bucket(ts, width_ms)
    return df.withColumn(name, F.explode(F.array(b - F.lit(1), b, b + F.lit(1))))


def _within(left_ts: Column, right_ts: Column, tol_ms: int) -> Column:
    return F.abs(F.unix_millis(right_ts) - F.unix_millis(left_ts)) <= F.lit(tol_ms)


def match_left(left: DataFrame, right: DataFrame, key: str, ts: str,
               tolerance: str | int | None, how: str) -> DataFrame:
    """Join ``left`` to ``right`` with the interval condition.

    ``how`` is ``left`` (every left row with its matches, or one row with NULL
    right columns), ``left_semi`` or ``left_anti``.  Right columns are
    renamed with an ``r_`` prefix.
    """
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    has_key = left.where(F.col(key).isNotNull())
    no_key = left.where(F.col(key).isNull())
    if tolerance is None:
        cond = F.col(key) == F.col(f"r_{key}")
        joined = has_key.join(r, cond, how)
    else:
        tol_ms = to_millis(tolerance) if tolerance else 0
        width = max(tol_ms, 1)
        lb = has_key.withColumn("__b", _bucket(ts, width))
        rb = _spread(r.where(F.col(f"r_{key}").isNotNull()), f"r_{ts}", width, "__rb")
        cond = ((F.col(key) == F.col(f"r_{key}")) & (F.col("__b") == F.col("__rb"))
                & _within(F.col(ts), F.col(f"r_{ts}"), tol_ms))
        joined = lb.join(rb, cond, how).drop("__b", "__rb")
    if how == "left_semi":
        return joined
    if how == "left_anti":
        return joined.unionByName(no_key)
    missing = no_key
    for c in right.columns:
        missing = missing.withColumn(f"r_{c}", F.lit(None).cast(right.schema[c].dataType))
    return joined.unionByName(missing)
