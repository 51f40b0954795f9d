"""Exact duplicates by merging sorted runs of text digests up a tree.

Each stored partition becomes a run: its distinct digests in order, with the
smallest document and the number of rows of each. In every round, up to
``fan_in`` neighbouring runs are merged into one, which keeps the smallest
document of all; after about log(partitions) rounds one run is left. Digests are
sorted only once, at the start. The longer a run, the more digest ranges it is cut
into, so every merge handles a bounded piece, also in the last round. A text
that fills a third of the corpus is one entry per run from the start.

Two texts count as equal only if their SHA-256 digests, their lengths and an
independent 64-bit hash all agree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import materialize
from sparkwright.sources.tables import load

DIGEST = ["sha256", "length", "check"]

# A digest with its smallest document and its number of rows, in sorting order.
ENTRY = [*DIGEST, "no_id", "doc_id", "row", "n"]


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the digest of every text, its white space reduced to single spaces."""
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("plain")
    return docs.select("doc_id", plain).select(
        "doc_id", F.unhex(F.sha2("plain", 256)).alias("sha256"), F.length("plain").alias("length"),
        F.xxhash64("plain").alias("check"))


def merge(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Sorted runs of entries as one: each digest once, with its smallest document and all its rows."""
    for _, same in groupby(heapq.merge(*runs), key=itemgetter(0, 1, 2)):
        first = next(same)
        yield *first[:-1], first[-1] + sum(entry[-1] for entry in same)


def cut_run(run: int, entries: Iterable[tuple], ranges: int, fields: list[pa.Field]) -> pa.Table:
    """A sorted run as one row for each of ``ranges`` equal ranges of digests that it has entries in."""
    entries = list(entries)
    ids, starts = [], []
    for at, (digest, *_) in enumerate(entries):
        own = int.from_bytes(digest[:8]) * ranges >> 64
        if not ids or own != ids[-1]:
            ids.append(own)
            starts.append(at)
    columns = [pa.array(values, field.type) for values, field in zip(zip(*entries), fields)]
    pieces = pa.ListArray.from_arrays(pa.array([*starts, len(entries)], pa.int32()),
                                      pa.StructArray.from_arrays(columns, fields=fields))
    return pa.table({"run": pa.array([run] * len(ids), pa.int64()), "range": pa.array(ids, pa.int64()),
                     "entries": pieces})


def merge_runs(rows: DataFrame, fan_in: int = 16, piece: int = 200_000) -> DataFrame:
    """One sorted run out of ``rows(run, *ENTRY)``: each digest once, without ``run``.

    A merge takes about ``piece`` entries. Every round is stored, so a lost
    executor repeats one round at most.
    """
    sizes = rows.groupBy("run").count().agg(F.max("run"), F.max("count"), F.sum("count")).first()
    last, longest, total = (n or 0 for n in sizes)
    kind = ", ".join(f"{name}: {rows.schema[name].dataType.simpleString()}" for name in ENTRY)
    schema = f"run long, range long, entries array<struct<{kind}>>"

    def ranges(merged: int) -> int:
        """Into how many ranges a run is cut that was merged from ``merged`` of the first ones."""
        return max(1, -(-min(total, longest * merged) // piece))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = sorted(zip(*(values.to_pylist() for values in batch.columns)))
            for run, own in groupby(entries, key=itemgetter(0)):
                yield from cut_run(run // fan_in, merge([(entry[1:] for entry in own)]), ranges(fan_in),
                                   list(batch.schema)[1:]).to_batches()

    # ``run`` names the run that a piece is merged into next.
    level = materialize(rows.select("run", *ENTRY).mapInArrow(sort, schema), "runs")
    merged = fan_in
    while True:
        following = ranges(merged * fan_in)

        def join(pieces: pa.Table) -> pa.Table:
            runs = [zip(*(values.to_pylist() for values in piece.values.flatten())) for piece in pieces["entries"]]
            return cut_run(pieces["run"][0].as_py() // fan_in, merge(runs), following,
                           list(pieces.schema.field("entries").type.value_type))

        level = materialize(level.groupBy("run", "range").applyInArrow(join, schema), "runs")
        if merged > last:
            return level.select(F.inline("entries"))
        merged *= fan_in


def mark_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    ``keep_id`` is the smallest ``doc_id`` of the group (an id before none),
    ``group_size`` counts its rows, ``kept`` is true for exactly one of them, also
    when rows repeat, and ``text_sha256`` is the digest in hex. Texts are equal if
    they are the same after each run of white space is made one space; a null text
    counts as empty. An empty table gives an empty result.
    """
    # Stored with a number for every row, since ids may be null or repeated.
    rows = materialize(text_digests(docs).select(
        "*", F.spark_partition_id().cast("long").alias("run"), F.col("doc_id").isNull().alias("no_id"),
        F.monotonically_increasing_id().alias("row"), F.lit(1).cast("long").alias("n")), "digests")
    # Most texts are alone; only groups are looked up.
    groups = merge_runs(rows, fan_in).where("n > 1").select(
        *DIGEST, F.struct("doc_id", "row").alias("first"), F.col("n").alias("group_size"))
    return (rows.join(groups, DIGEST, "left")
                .select("doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
                        F.coalesce("group_size", "n").alias("group_size"),
                        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
                        F.lower(F.hex("sha256")).alias("text_sha256")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return mark_duplicates(load(spark, data_dir, "documents"))
