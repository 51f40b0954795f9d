"""Session settings and the shared folder that jobs write intermediate output to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI semantics, adaptive execution with skew
# handling, and a fixed session zone so wall-clock text parses the same way
# on every executor.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# State store for streams whose state (distinct message ids, word totals)
# outgrows executor memory: RocksDB keeps it on local disk, checkpointed.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def build_session(master: str | None = None, app_name: str = "sparkwright",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  large_state: bool = True) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``large_state`` (the default) selects the RocksDB state store for
    streaming queries, which keeps state on local disk instead of the JVM
    heap; a stream must keep the provider it was first started with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if large_state:
        conf[STATE_STORE] = ROCKSDB_STATE_STORE
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use the RocksDB state store, whatever the session is set to.

    State with initial values needs it; Spark's default store refuses such streams.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (routed records, catalog tables, stream checkpoints)
    place their output below it, so every executor sees the same files. A
    ``local`` session without one gets a fresh temporary folder; any other
    master must name a shared folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-JVM session shares its local disk with every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new catalog or database table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used when a job both writes a result and returns it, so the result is
    computed once; it also cuts the lineage, so a lost executor recomputes
    nothing upstream of the written files.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
