"""Resharding a Parquet table to near-equal sizes while moving the fewest bytes.

Whole files are dealt to the shards first, the largest ones first, each to the shard
that holds least. These are the old shards, and a flow network between them and the
new capacities says how many bytes each keeps and how many it hands on: what stays
costs nothing, every byte that moves costs one. The minimum-cost flow is then filled
with blocks of consecutive rows, the only thing that is ever moved. They come from the
file that a shard got last, so only a few files are rewritten, however many there are.

A row's shard and place follow from its file and row number alone, so rows are
never shuffled. The plan has at most ``max_blocks`` blocks, whatever the table's
size.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.text import column
from sparkwright.session import fresh_path
from sparkwright.sources.tables import table_path


def text_size() -> Column:
    """Bytes a row counts for: its text in UTF-8 and one more."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


class FlowNetwork:
    """Minimum-cost flow by successive cheapest augmenting paths."""

    def __init__(self):
        self.edges: list[list] = []  # [to, capacity left, cost]; the reverse edge is at index ^ 1
        self.out = defaultdict(list)

    def add(self, a, b, capacity: int, cost: int) -> int:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            self.out[x].append(len(self.edges))
            self.edges.append([y, c, w])
        return len(self.edges) - 2

    def flow(self, edge: int) -> int:
        return self.edges[edge ^ 1][1]

    def send(self, source, sink) -> int:
        """Push as much as fits from ``source`` to ``sink`` at the lowest cost; returns the cost."""
        price, total = defaultdict(int), 0
        while True:
            cost, came, heap, order = {source: 0}, {}, [(0, 0, source)], 0
            while heap:
                d, _, a = heapq.heappop(heap)
                if d > cost[a]:
                    continue
                for e in self.out[a]:
                    b, left, weight = self.edges[e]
                    new = d + weight + price[a] - price[b]
                    if left and (b not in cost or new < cost[b]):
                        cost[b], came[b] = new, e
                        heapq.heappush(heap, (new, order := order + 1, b))
            if sink not in cost:
                return total
            far = max(cost.values())
            for node in self.out:
                price[node] += cost.get(node, far)
            path, node = [], sink
            while node != source:
                path.append(came[node])
                node = self.edges[came[node] ^ 1][0]
            amount = min(self.edges[e][1] for e in path)
            for e in path:
                self.edges[e][1] -= amount
                self.edges[e ^ 1][1] += amount
                total += amount * self.edges[e][2]


@dataclass(frozen=True)
class Block:
    """Consecutive rows of one file, from row ``number * block_rows``."""

    file: str
    number: int
    rows: int
    size: int


def plan_moves(blocks: list[Block], shards: int) -> dict[Block, int]:
    """The new shard of every block; sizes end up as close to equal as whole blocks allow."""
    held = defaultdict(list)
    for block in blocks:
        held[block.file].append(block)
    sizes = {file: sum(b.size for b in own) for file, own in held.items()}
    total = sum(sizes.values())
    capacity = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    old, least = defaultdict(list), [(0, k) for k in range(shards)]
    for file in sorted(sizes, key=lambda f: (-sizes[f], f)):
        load, k = least[0]
        heapq.heapreplace(least, (load + sizes[file], k))
        old[k].append(file)

    net, stay = FlowNetwork(), {}
    for load, k in least:
        net.add("old", ("old", k), load, 0)
        stay[k] = net.add(("old", k), ("new", k), load, 0)
        # Bytes that leave a shard are alike, so they meet in one node on their way.
        net.add(("old", k), "moving", load, 1)
        net.add("moving", ("new", k), total, 0)
        net.add(("new", k), "new", capacity[k], 0)
    net.send("old", "new")

    plan, moving, room = {}, [], list(capacity)
    for k in range(shards):
        keep = net.flow(stay[k])
        # Files and blocks stay in order; small blocks behind them fill up what is left.
        for block in (b for file in old[k] for b in sorted(held[file], key=lambda b: b.number)):
            if block.size <= keep:
                plan[block], keep, room[k] = k, keep - block.size, room[k] - block.size
            else:
                moving.append(block)
    free = [(-r, k) for k, r in enumerate(room)]
    heapq.heapify(free)
    for block in sorted(moving, key=lambda b: (-b.size, b.file, b.number)):
        left, k = free[0]
        heapq.heapreplace(free, (left + block.size, k))
        plan[block] = k
    return plan


def reshard(spark: SparkSession, path: str, shards: int = 8, max_blocks: int = 65_536) -> DataFrame:
    """The Parquet table at ``path`` in ``shards`` new shards of near-equal size.

    Returns its rows with the columns ``shard`` and ``slot`` (the row's place in its
    shard, from 0), which replace columns so named. Rows of files that lose a
    block are written anew, by shard, below the shared folder; the others are read
    where they are. A row's size is that of its ``text`` in UTF-8 plus one, so null
    and empty texts count too. Repeated rows are rows of their own, and an empty
    table gives an empty result.
    """
    docs = spark.read.parquet(path)
    # The table's own columns travel as one, so none of them can clash with those of the plan.
    kept = [column(c) for c in docs.columns if c not in ("shard", "slot")]
    docs = docs.select(F.struct(*kept).alias("row"), "text", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    rows = docs.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()
    # Every file has a last, shorter block, hence the blocks left for whole ones.
    whole = max(max_blocks - len(rows), 1)
    block_rows = max(1, -(-sum(r.n for r in rows) // whole))
    number = F.floor(F.col("_row") / block_rows).cast("long")
    blocks = [Block(*r) for r in docs.groupBy("_file", number).agg(F.count(F.lit(1)), F.sum(text_size())).collect()]
    plan = plan_moves(blocks, shards)

    home = defaultdict(set)
    for block, shard in plan.items():
        home[block.file].add(shard)
    filled, places = defaultdict(int), []
    for block in sorted(plan, key=lambda b: (b.file, b.number)):
        places.append((block.file, block.number, plan[block], filled[plan[block]], len(home[block.file]) > 1))
        filled[plan[block]] += block.rows
    table = spark.createDataFrame(places, "_file string, _block long, shard int, _first long, _rewrite boolean")
    placed = (docs.withColumn("_block", number).join(F.broadcast(table), ["_file", "_block"])
                  .withColumn("slot", F.col("_first") + F.col("_row") % block_rows))
    target = fresh_path(spark, "shards")
    result = placed.select("row", "shard", "slot", "_rewrite")
    result.where("_rewrite").drop("_rewrite").write.partitionBy("shard").parquet(target)
    moved = spark.read.schema(result.drop("_rewrite").schema).parquet(target)
    return moved.unionByName(result.where("NOT _rewrite").drop("_rewrite")).select("row.*", "shard", "slot")


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in eight shards of near-equal bytes, with a checksum per text."""
    docs = reshard(spark, table_path(data_dir, "documents"))
    return docs.select("doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
