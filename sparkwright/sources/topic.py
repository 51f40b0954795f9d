"""A partitioned message topic kept as files, so that no message server is needed.

Messages of a partition are numbered by ``offset`` from 0 without gaps. Every
publication writes its messages as Parquet to a folder of its own and then adds a
numbered entry to the topic's log, which names the folder and where each partition
ends. Readers follow the log, so a publication that broke off is never seen, and
repeating it leaves nothing double.

Streams read the topic with ``spark.readStream.format("file_topic")``. Their
checkpoints hold the next offset of each partition, so a stopped stream goes on
where it was.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sparkwright.operators.ordered import number_in_groups
from sparkwright.session import fresh_name

FORMAT = "file_topic"
MESSAGE = "partition int, offset long, key string, ts timestamp, value string"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, which may be a URI such as ``hdfs://...``, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _log(path: str, after: int = -1) -> list[dict]:
    """The topic's publications in order: ``number``, ``folder``, and per partition ``from`` and ``to``."""
    store, root = _storage(path)
    files = store.get_file_info(fs.FileSelector(f"{root}/log", allow_not_found=True))
    names = sorted(f.path for f in files if f.path.endswith(".json") and int(f.base_name[:-5]) > after)
    return [json.loads(store.open_input_stream(name).read()) for name in names]


def publish(messages: DataFrame, path: str) -> None:
    """Append ``messages(partition, key, ts, value)`` to the topic at ``path``, creating it if absent.

    Within a partition, offsets follow ``ts``, then ``key`` by length and text, which is
    the order of whole numbers. Repeated rows are messages of their own. One
    publication may run at a time.
    """
    spark = messages.sparkSession
    last = (_log(path) or [{"number": -1, "to": {}}])[-1]
    ends = spark.createDataFrame([(int(p), n) for p, n in last["to"].items()], "partition int, base long")
    rows = messages.select("partition", F.unix_micros("ts").alias("ts"), F.length("key").alias("width"), "key", "value")
    numbered = (number_in_groups(rows, ["partition"], ["ts", "width", "key"], "place")
                .join(F.broadcast(ends), "partition", "left")
                .withColumn("offset", F.coalesce("base", F.lit(0)) + F.col("place")))
    folder = fresh_name("messages")
    numbered.select("partition", "offset", "key", "ts", "value").write.partitionBy("partition").parquet(f"{path}/{folder}")
    written = spark.read.schema("partition int, offset long").parquet(f"{path}/{folder}")
    added = {str(r["partition"]): r["end"] for r in written.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    entry = {"number": last["number"] + 1, "folder": folder, "from": last["to"], "to": last["to"] | added}
    store, root = _storage(path)
    store.create_dir(f"{root}/log")
    # Renamed when complete, so a reader never meets half an entry.
    with store.open_output_stream(f"{root}/log/{folder}.part") as out:
        out.write(json.dumps(entry).encode())
    store.move(f"{root}/log/{folder}.part", f"{root}/log/{entry['number']:09d}.json")


class FileRange(InputPartition):
    """Messages of one file with ``start <= offset < end``."""

    def __init__(self, file: str, partition: int, start: int, end: int):
        self.file, self.partition, self.start, self.end = file, partition, start, end


class TopicReader(DataSourceStreamReader):
    """Offsets are the next message of each partition, and the number of the last publication read."""

    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {"number": -1, "to": {}}

    def latestOffset(self) -> dict:
        log = _log(self.path)
        return {k: log[-1][k] for k in ("number", "to")} if log else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[FileRange]:
        store, root = _storage(self.path)
        ranges = []
        for entry in _log(self.path, after=start["number"]):
            if entry["number"] > end["number"]:
                break
            for partition, to in entry["to"].items():
                first = entry["from"].get(partition, 0)
                if first < to:
                    files = store.get_file_info(fs.FileSelector(f"{root}/{entry['folder']}/partition={partition}"))
                    ranges += [FileRange(f.path, int(partition), first, to) for f in files if f.path.endswith(".parquet")]
        return ranges

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        store, _ = _storage(self.path)
        with store.open_input_file(partition.file) as file:
            for batch in pq.ParquetFile(file).iter_batches(10_000):
                offset = batch["offset"]
                inside = pc.and_(pc.greater_equal(offset, partition.start), pc.less(offset, partition.end))
                number = pa.array([partition.partition] * len(batch), pa.int32())
                times = batch["ts"].cast(pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays([number, offset, batch["key"], times, batch["value"]],
                                                 ["partition", "offset", "key", "ts", "value"]).filter(inside)


class FileTopic(DataSource):
    """The streaming source ``file_topic``; its option ``path`` is the topic's folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return MESSAGE

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options["path"])


def read_topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """The topic's messages as a stream: ``partition, offset, key, ts, value``."""
    spark.dataSource.register(FileTopic)
    return spark.readStream.format(FORMAT).option("path", path).load()
