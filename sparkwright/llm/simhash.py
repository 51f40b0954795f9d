"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint holds one bit per majority vote over the hashes of a text's word
shingles, so similar texts differ in few bits. To link all fingerprints within
``max_bits`` of each other without comparing all of them, the 64 bits are cut
into blocks: two fingerprints within the radius agree on all bits of some
choice of blocks. Each choice deals the distinct fingerprints into shards by
the bits chosen, and every shard is searched with BK-trees, whose children are
keyed by their Hamming distance to the parent, so a search follows only the
edges within the radius.

A shard of more than ``tree_size`` fingerprints is cut into that many per tree,
and each tree goes to all the other pieces of its shard, one task per pair, so
no task holds more than two pieces. A search reports which fingerprints belong
together, at most one link per fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.components import connected_components
from sparkwright.llm.text import utf8
from sparkwright.session import materialize
from sparkwright.sources.tables import load

HASH_SEED = 42
_BITS_OF_BYTE = np.array([[v >> j & 1 for j in range(8)] for v in range(256)])


def fingerprint(text: bytes | None, shingle_words: int = 4, step: int = 1 << 16) -> int:
    """The 64-bit SimHash of a text, zero if it has no words.

    ``step`` bounds how many shingles are held at once for a very long text.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    starts = [0]
    for token in tokens:
        starts.append(starts[-1] + len(token) + 1)
    joined, width = memoryview(b" ".join(tokens)), min(shingle_words, len(tokens))
    n = len(tokens) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, step):
        to = min(at + step, n)
        digests = [xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                   for a, b in zip(starts[at:to], starts[at + width:to + width])]
        octets = np.array(digests, "<u8").view(np.uint8).reshape(-1, 8)
        seen = np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048)
        ones += (seen.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints in a tree whose edges are labelled with Hamming distances."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.children: list[dict[int, int]] = [{} for _ in prints]
        values = prints.tolist()
        for i in range(1, len(values)):
            node, value = 0, values[i]
            while (child := self.children[node].get(d := (values[node] ^ value).bit_count())) is not None:
                node = child
            self.children[node][d] = i

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every node reached with the indices of the queries within ``radius`` of it.

        All queries descend together; at each edge only those go on whose
        distance to the parent is within the radius of the edge's label.
        """
        todo = [(0, np.arange(len(queries)))]
        while todo:
            node, reach = todo.pop()
            away = np.bitwise_count(queries[reach] ^ self.prints[node]).astype(np.int64)
            if len(near := reach[away <= radius]):
                yield node, near
            for label, child in self.children[node].items():
                if len(on := reach[np.abs(away - label) <= radius]):
                    todo.append((child, on))


def _linked(tree: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within the radius: each one to its set's first."""
    prints = np.concatenate([tree, queries])
    label = np.arange(len(prints))
    for node, near in BKTree(tree).search(queries, radius):
        sets = np.unique(np.append(label[near + len(tree)], label[node]))
        if len(sets) > 1:
            label[np.isin(label, sets)] = sets[0]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def _search_shards(radius: int):
    """Arrow function over rows sorted by shard pair: the links found in each."""

    def links(table: pa.Table) -> pa.RecordBatch:
        prints = table["print"].to_numpy().view(np.uint64)
        side = table["side"].to_numpy()
        keys = np.stack([table[c].to_numpy() for c in ("choice", "bits", "one", "other")])
        edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        ends = np.append(edges[1:], len(prints))
        # Most shards hold one or two fingerprints; those need no tree.
        two = edges[(ends - edges == 2) & (keys[2, edges] == keys[3, edges])]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius]
        found = [(prints[two], prints[two + 1])]
        for a, b in zip(edges[ends - edges > 1], ends[ends - edges > 1]):
            if keys[2, a] != keys[3, a]:
                cut = side[a:b] == 0
                found.append(_linked(prints[a:b][cut], prints[a:b][~cut], radius))
            elif b - a > 2:
                found.append(_linked(prints[a:b], prints[a:b], radius))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            if not len(table):
                continue
            # The last shard pair may go on in the next batch.
            last = [table[c][-1].as_py() for c in ("choice", "bits", "one", "other")]
            same = np.ones(len(table), bool)
            for c, v in zip(("choice", "bits", "one", "other"), last):
                same &= table[c].to_numpy() == v
            cut = int(np.argmax(same))
            if cut:
                yield links(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None:
            yield links(rest)

    return run


def _choices(max_bits: int, blocks: int) -> list[int]:
    """Bit masks, one per choice of blocks that ``max_bits`` differences can leave equal."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = [sum(c) for c in combinations(masks, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def link_fingerprints(prints: DataFrame, max_bits: int = 4, blocks: int = 7,
                      tree_size: int = 4096) -> DataFrame:
    """``(node, root)`` over the distinct values of ``prints(print)`` that have a partner.

    Values within ``max_bits`` differing bits are linked, and ``root`` is the
    smallest value reachable. ``blocks`` must exceed ``max_bits``; more blocks
    make smaller shards and more copies of each value.
    """
    distinct = prints.select("print").where("print IS NOT NULL").distinct()
    shards = distinct.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(_choices(max_bits, blocks))])).alias("s")).select("print", "s.*")
    # Written first, so that Spark knows the size of this (mostly empty) table.
    large = materialize(shards.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") > tree_size)
                        .withColumn("pieces", F.ceil(F.col("n") / tree_size).cast("int")).drop("n"),
                        "large-shards")
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("print"), pieces).cast("int")
    pairs = (shards.join(large, ["choice", "bits"], "left")
             .withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), pieces - 1)))
             .select("choice", "bits", F.least("own", "with").alias("one"),
                     F.greatest("own", "with").alias("other"),
                     (F.col("own") > F.col("with")).cast("int").alias("side"), "print"))
    keys = ["choice", "bits", "one", "other"]
    links = (pairs.repartition(*keys).sortWithinPartitions(*keys)
                  .mapInArrow(_search_shards(max_bits), "a long, b long"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the
    document itself included. A null or blank text has fingerprint zero and is
    linked like any other. Repeated rows stay, with equal results; a null
    ``doc_id`` gets the smallest other id of its component, or null. An empty
    table gives an empty result.
    """
    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t, shingle_words) for t in utf8(text)], np.uint64)
        return pa.array(prints.view(np.int64))

    prints = materialize(docs.select("doc_id", simhash("text").alias("print")), "fingerprints")
    roots = link_fingerprints(prints, max_bits)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    # All three are stored, so that Spark can split a join where one component has very many
    # fingerprints, or one fingerprint very many documents.
    rooted = materialize(first.join(roots, first["print"] == roots["node"], "left")
                              .select("print", "doc_id", F.coalesce("root", "print").alias("root")), "rooted")
    smallest = materialize(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    by_print = materialize(rooted.join(smallest, "root").select("print", "component_id"), "groups")
    return (prints.join(by_print, "print")
                  .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                          "component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(load(spark, data_dir, "documents"))
