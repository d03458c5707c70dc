"""Bounded replay of stored feeds through a streaming job, and the helpers to run it.

A live deployment points the streaming jobs at the real feed (a landing folder
or a message bus).  To replay a stored table through the same jobs, it is fed
to a landing folder the way a producer would fill it:

1. the table is cut, in stored order, into ``chunks`` slices of consecutive
   positions; each slice is written with an ordinary parallel write, and then
   the job runs with ``availableNow`` from its checkpoint, so the slice is one
   micro-batch and every run after the first is a restart from the checkpoint;
2. last, a sentinel row stamped far in the future that passes every filter of
   the job moves the watermark past every real window and deadline, so the end
   of input closes them (Spark does not flush state at the end of a finite
   source); the sentinel's own windows never close, so it never reaches a
   result;
3. the watermark delay is the table's measured disorder in stored order, the
   largest amount by which a row trails an earlier row's event time, so no
   row is dropped as late.

Because a slice is processed as one micro-batch, the order of rows inside it
does not matter and its write needs no single-task ordering.  Each slice is a
filtered scan of the table (stored positions cannot be pushed into the scan).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.operators.progress import block_rows_for, prior_max
from eventide.session import run_dir
from eventide.sources.schemas import RAW_SCHEMAS
from eventide.sources.tables import read_raw, with_stored_position
from eventide.streaming.late_rows import late_rows_of

# Event time of every sentinel row: 2100-01-01 00:00:00 UTC, in seconds.
SENTINEL_EPOCH_S = 4_102_444_800

# One sentinel row per feed; each passes the filters of the jobs over that feed.
SENTINEL_ROWS: dict[str, dict] = {
    "behavior_log": {"user_id": -1, "item_id": -1, "category_id": -1, "behavior": "pv",
                     "ts_s": SENTINEL_EPOCH_S},
    "access_log": {"line": "0.0.0.0 - - 01/01/2100:00:00:00 +0000 GET /end-of-replay 200 0"},
    "ad_click_log": {"user_id": -1, "ad_id": -1, "province": "~end-of-replay", "city": None,
                     "ts_s": SENTINEL_EPOCH_S},
    "order_log": {"order_id": -1, "event_type": "pay", "tx_id": "~end-of-replay-pay",
                  "ts_s": SENTINEL_EPOCH_S},
    "receipt_log": {"tx_id": "~end-of-replay-receipt", "pay_channel": None,
                    "ts_s": SENTINEL_EPOCH_S},
    "market_events": {"user_id": "~end-of-replay", "behavior": "view", "channel": None,
                      "ts_ms": SENTINEL_EPOCH_S * 1000},
}

# The raw event-time column of each feed and its unit in milliseconds.
EVENT_TIME_MS: dict[str, tuple[str, int]] = {
    "behavior_log": ("ts_s", 1000),
    "ad_click_log": ("ts_s", 1000),
    "order_log": ("ts_s", 1000),
    "receipt_log": ("ts_s", 1000),
    "market_events": ("ts_ms", 1),
}


@dataclass
class StreamRun:
    """Where a streaming job wrote, its queries, and rows its operators dropped as late.

    ``schemas`` has the columns of those outputs that can be followed while the job runs.
    """

    outputs: dict[str, str]
    queries: list = field(default_factory=list)
    dropped_as_late: int = 0
    schemas: dict[str, StructType] = field(default_factory=dict)


@dataclass
class Feed:
    """A stored feed being replayed into a landing folder."""

    table: str
    source: str
    delay_ms: int
    positioned: DataFrame
    bounds: list[int]

    @property
    def chunks(self) -> int:
        return len(self.bounds) - 1


def measured_disorder_ms(positioned: DataFrame, event_ms, block_rows: int | None = None) -> int:
    """Largest lag, in ms, of a row behind the latest earlier event time (0 if none)."""
    kwargs = {"block_rows": block_rows} if block_rows else {}
    with_prior = prior_max(positioned, "position", event_ms, "__prior", **kwargs)
    lag = F.max(F.col("__prior") - event_ms)
    value = with_prior.agg(F.coalesce(lag, F.lit(0)).alias("lag")).first()["lag"]
    return max(int(value), 0)


def _event_ms(table: str):
    if table == "access_log":
        from eventide.functions.logparse import parse_access_line

        return F.unix_millis(parse_access_line(F.col("line")).getField("ts"))
    name, unit = EVENT_TIME_MS[table]
    return F.col(name) * F.lit(unit)


def open_feed(spark: SparkSession, data_dir: str, table: str, source: str,
              chunks: int = 4) -> Feed:
    """Measure ``table``'s disorder and plan its slices; nothing is written yet."""
    positioned = with_stored_position(read_raw(spark, data_dir, table))
    total = read_raw(spark, data_dir, table).count()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    delay = measured_disorder_ms(positioned, _event_ms(table),
                                 block_rows_for(total, partitions))
    bounds = sorted({total * i // chunks for i in range(chunks + 1)})
    return Feed(table, source, delay + 1, positioned, bounds)


def feed_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    """The landing folder as a stream with the feed's raw schema."""
    return spark.readStream.schema(RAW_SCHEMAS[feed.table]).parquet(feed.source)


def write_slice(feed: Feed, index: int) -> None:
    lo, hi = feed.bounds[index], feed.bounds[index + 1]
    (feed.positioned.where((F.col("position") >= lo) & (F.col("position") < hi))
     .drop("position").write.mode("append").parquet(feed.source))


def write_sentinel(spark: SparkSession, feed: Feed) -> None:
    closing = spark.createDataFrame([SENTINEL_ROWS[feed.table]], RAW_SCHEMAS[feed.table])
    closing.write.mode("append").parquet(feed.source)


def finish(run: StreamRun) -> StreamRun:
    """Wait for every query of a run started with ``availableNow``."""
    for q in run.queries:
        run_to_end(q)
    run.dropped_as_late = sum(late_rows_of(q) for q in run.queries)
    return run


ROWS_PER_STATE_PARTITION = 1_000_000
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def state_partitions(spark: SparkSession, rows: int) -> int:
    """State partitions for a replay: one per core, more for big feeds, at most the
    session's shuffle partitions.

    A stream's state partition count is fixed when its checkpoint is created,
    and every micro-batch commits every state partition, so a small replay on
    hundreds of partitions would spend its time on empty commits.
    """
    session = int(spark.conf.get(_SHUFFLE_PARTITIONS, "200"))
    cores = spark.sparkContext.defaultParallelism
    wanted = max(cores, -(-rows // ROWS_PER_STATE_PARTITION))
    return max(1, min(session, wanted))


def replay(spark: SparkSession, feeds: Sequence[Feed],
           start: Callable[..., StreamRun], sentinel: bool = True) -> StreamRun:
    """Feed every slice, running ``start(*streams)`` to the end after each one.

    ``start`` receives one stream per feed and must start the job's queries
    with ``availableNow`` and fixed output and checkpoint folders, so each call
    resumes where the previous one stopped.  The first run creates the
    checkpoints with :func:`state_partitions` partitions; the session setting is
    restored afterwards.
    """
    dropped = 0
    run = None
    rounds = max(f.chunks for f in feeds)
    steps: list[list[Feed]] = [[f for f in feeds if i < f.chunks] for i in range(rounds)]
    if sentinel:
        steps.append([])
    previous = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    spark.conf.set(_SHUFFLE_PARTITIONS,
                   str(state_partitions(spark, sum(f.bounds[-1] for f in feeds))))
    try:
        for index, step in enumerate(steps):
            if index < rounds:
                for f in step:
                    write_slice(f, index)
            else:
                for f in feeds:
                    write_sentinel(spark, f)
            run = finish(start(*[feed_stream(spark, f) for f in feeds]))
            dropped += run.dropped_as_late
    finally:
        if previous is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS, previous)
    run.dropped_as_late = dropped
    return run


def prepare(spark: SparkSession, data_dir: str, tables: Sequence[str], job: str,
            chunks: int = 4) -> tuple[str, list[Feed]]:
    """A fresh run folder for ``job`` with a planned feed per table."""
    base = run_dir(spark, job)
    return base, [open_feed(spark, data_dir, t, f"{base}/source_{t}", chunks) for t in tables]


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
