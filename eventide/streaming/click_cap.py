"""The click cap as a stateful stream operator: numbers clicks across micro-batches.

Clicks arrive out of order, so each waits until the watermark has passed it; then every earlier
click is there and it gets its number.  A count that resets is forgotten when its day has ended.

Users and ads are dealt into a fixed number of parts by their hash, and the clicks of a part and
day are numbered together: most users click an ad once, and a call costs far more than a click.

Numbered clicks leave behind the watermark, so Spark accepts no event-time window after this
operator in the same query: it would drop them as late.  Windows over them are a second query.
"""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.eventtime import day_at_offset
from eventide.plans.ads import DROP, PASS, WARN
from eventide.streaming.state import STATE_PARTS

_KEY = ["user_id", "counted_ad"]
_CLICK = [*_KEY, "ts_us", "ad_id", "province", "city"]
_STATE = "counts binary, waiting binary"  # tables, packed: a row of long lists takes far longer to save
_NUMBERED = ("user_id long, counted_ad long, ts_us long, ad_id long, province string, city string, "
             "ordinal long, status string, day date")
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that a day's counts needn't fit the heap."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def _end_ms(day: dt.date | None, offset_hours: int) -> float:
    if day is None:
        return float("inf")
    return ((day - dt.date(1970, 1, 1)).days + 1) * 86_400_000 - offset_hours * 3_600_000


def _packed(frame: pd.DataFrame) -> bytes:
    buffer = io.BytesIO()
    frame.reset_index(drop=True).to_feather(buffer)
    return buffer.getvalue()


def _unpacked(saved: bytes) -> pd.DataFrame:
    return pd.read_feather(io.BytesIO(saved))


def click_cap_function(max_count: int, offset_hours: int, dropped: bool = True):
    """State function that numbers a day's clicks per key and marks them passed, warned or dropped.

    Clicks without a day are counted for ever.  At equal times the order is ad, province, city,
    missing text first.

    Without ``dropped`` clicks, those that can't pass or warn any more are thrown away as they
    come, so that a click farm keeps few clicks waiting.
    """

    def fn(key, batches: Iterator[pd.DataFrame], state):
        day = key[1]
        frames, counts = [batch[_CLICK] for batch in batches], None
        if state.exists:
            counts, waiting = map(_unpacked, state.get)
            frames.append(waiting)
        frames = [frame for frame in frames if len(frame)]
        clicks = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=_CLICK)
        clicks = clicks.sort_values(_CLICK, na_position="first", ignore_index=True)
        clicks["ordinal"] = clicks.groupby(_KEY).cumcount() + 1
        if counts is not None and len(counts) and len(clicks):
            before = clicks[_KEY].merge(counts, on=_KEY, how="left")["numbered"].fillna(0).astype("int64")
            clicks["ordinal"] += before
        if not dropped:
            clicks = clicks[clicks["ordinal"] <= max_count + 1]
        watermark_ms = state.getCurrentWatermarkMs()
        passed_by = clicks["ts_us"] < watermark_ms * 1000
        ready, later = clicks[passed_by], clicks.loc[~passed_by, _CLICK]
        end_ms = _end_ms(day, offset_hours)
        if len(later) or watermark_ms < end_ms:
            last = ready.drop_duplicates(_KEY, keep="last")[[*_KEY, "ordinal"]].set_axis([*_KEY, "numbered"], axis=1)
            if counts is not None and len(counts):
                last = pd.concat([counts, last]).drop_duplicates(_KEY, keep="last") if len(last) else counts
            state.update((_packed(last), _packed(later)))
            moment = min([end_ms, *([int(later["ts_us"].min()) // 1000] if len(later) else [])])
            if moment < float("inf"):
                state.setTimeoutTimestamp(max(moment, watermark_ms) + 1)
        elif state.exists:
            state.remove()
        if len(ready):
            place = ready["ordinal"]
            status = np.select([place <= max_count, place == max_count + 1], [PASS, WARN], DROP)
            yield ready.assign(status=status, day=day)

    return fn


def capped_clicks(clicks: DataFrame, max_count: int, per_ad: bool, reset_offset_hours: int | None,
                  dropped: bool) -> DataFrame:
    """A stream of clicks, with a watermark on ``ts``, numbered in event-time order.

    The count is kept for each user, or each user and ad, and starts anew each day at that offset
    from UTC, or never.
    """
    day = F.lit(None).cast("date") if reset_offset_hours is None else day_at_offset("ts", reset_offset_hours)
    keyed = clicks.select("user_id", (F.col("ad_id") if per_ad else F.lit(0).cast("long")).alias("counted_ad"),
                          day.alias("day"), "ad_id", "province", "city", "ts", F.unix_micros("ts").alias("ts_us"))
    dealt = keyed.withColumn("part", F.pmod(F.xxhash64(*_KEY), F.lit(STATE_PARTS)))
    numbered = dealt.groupBy("part", "day").applyInPandasWithState(
        click_cap_function(max_count, reset_offset_hours or 0, dropped), _NUMBERED, _STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return numbered.select("user_id", "ad_id", "province", "city", F.timestamp_micros("ts_us").alias("ts"),
                           "day", "ordinal", "status")
