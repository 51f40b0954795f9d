"""Sources, sinks and run control for Structured Streaming jobs.

Running aggregates are emitted in update mode to a *changelog* sink: each
micro-batch writes its changed rows to its own folder ``batch_id=<n>``,
overwriting that folder if the batch is replayed after a failure, so the sink
is idempotent. ``latest_state`` reads the current value of every key back.
State lives in the query's checkpoint; a stopped query resumes from it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Stream the Parquet files of a table (a folder, or a single file) as they arrive."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_lines(spark: SparkSession, brokers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Message values of Kafka topics as text, with topic metadata.

    Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topics).option("startingOffsets", starting).load())
    return raw.select(F.col("value").cast("string").alias("value"), "topic", "partition", "offset",
                      F.col("timestamp").alias("ts"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (for demonstrations; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def _start(writer, checkpoint: str, trigger: str | None, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_changelog(updates: DataFrame, out: str, checkpoint: str, keys: Sequence[str],
                  trigger: str | None = None, output_mode: str = "update", name: str | None = None,
                  snapshot_every: int = 50) -> StreamingQuery:
    """Write each batch's changed rows to ``out/batch_id=<n>`` (idempotent per batch).

    After every ``snapshot_every`` batches the latest row of all ``keys`` is written
    beside them, so reading the state never goes back further than that.
    ``trigger=None`` processes what is available and stops; otherwise a
    processing-time interval such as ``"5 seconds"``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            state = latest_state(batch.sparkSession, out, batch.schema, keys, before=batch_id)
            state.write.mode("overwrite").parquet(f"{out}-snapshots/batch_id={batch_id}")

    return _start(updates.writeStream.outputMode(output_mode).foreachBatch(write_batch),
                  checkpoint, trigger, name)


def run_per_batch(df: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], checkpoint: str,
                  trigger: str | None = None, output_mode: str = "complete",
                  name: str | None = None) -> StreamingQuery:
    """Write one or more results of every batch, each to ``<path>/batch_id=<n>`` of its own path."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for path, fn in outputs.items():
            fn(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        batch.unpersist()

    return _start(df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
                  checkpoint, trigger, name)


def run_to_end(query: StreamingQuery, trigger: str | None = None) -> None:
    """Wait until the input at hand is processed; raise the query's error if it failed.

    A query on an interval ``trigger`` would go on for ever, so it is stopped then;
    its next run resumes from the checkpoint.
    """
    if trigger is None:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """All rows written by a per-batch sink, with ``batch_id``; empty if none yet."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(with_batch).parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)


def latest_state(spark: SparkSession, out: str, schema, keys: Sequence[str],
                 before: int | None = None) -> DataFrame:
    """The last written value of every key in a changelog sink.

    Read from the newest snapshot and the batches after it. With ``before``, only
    snapshots of earlier batches count, as when that batch's own is written.
    """
    snapshots = read_batches(spark, f"{out}-snapshots", schema)
    if before is not None:
        snapshots = snapshots.where(F.col("batch_id") < before)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    rows = read_batches(spark, out, schema)
    if last is not None:
        rows = rows.where(F.col("batch_id") > last).unionByName(snapshots.where(F.col("batch_id") == last))
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def last_batch(spark: SparkSession, out: str, schema) -> DataFrame:
    """Rows written by the most recent batch of a per-batch sink."""
    rows = read_batches(spark, out, schema)
    last = rows.agg(F.max("batch_id").alias("_last"))
    return rows.join(F.broadcast(last), rows["batch_id"] == last["_last"], "left_semi").drop("batch_id")
