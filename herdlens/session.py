"""Session settings and shared-storage helpers.

All tables carry UTC timestamps, so every job runs with the session time zone
set to UTC. Jobs that must cut lineage or stage files write under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Small dimension sides are broadcast only when their measured size is below this.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def use_utc(spark: SparkSession) -> SparkSession:
    """Make dates, hours and truncations UTC, as the tables define them."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold session settings for the jobs inside the block, then restore them."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only a local session without one gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="herdlens-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write rows under the checkpoint root and read them back, for loops that join their own results.

    A checkpoint keeps the planner's estimate of its size, and that of a join is a product. Over
    a few passes it grows into a number of millions of digits, which fills the driver's memory.
    Files have their true size, so small tables are also broadcast without a hint.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for a plan, or None when unknown."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is proven small; otherwise leave the
    choice to the planner and AQE, which fall back to a sort-merge join."""
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark would read it from."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def utc(moment: dt.datetime) -> Column:
    """A UTC moment as a timestamp column, whatever the time zone of the driver's clock.

    A datetime without a time zone counts as UTC.
    """
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((aware - EPOCH) // dt.timedelta(microseconds=1)))
