"""Session helpers: the shared work folder and session settings jobs rely on.

Jobs that cut lineage or keep streaming checkpoints write into the folder the
cluster names in ``spark.checkpoint.dir``.  On a local session without that
setting (tests, a laptop) a fresh folder is created and registered; on a
cluster the setting is required, because a machine-local folder would vanish
with the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_CONF, None)
    if value:
        return value
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    return None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for local sessions."""
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(HDFS, S3, a shared mount) before running eventide jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="eventide-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/eventide-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so nothing before it runs again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ensure_utc(spark: SparkSession) -> None:
    """Show timestamps in UTC, the zone every event time in the feeds is stated in.

    Results do not depend on the session zone (times are built from epoch
    numbers and days from integer arithmetic); this only makes collected and
    printed timestamps read as UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(app_name: str = "eventide", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions; the UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
