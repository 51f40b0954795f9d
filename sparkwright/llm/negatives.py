"""Hard negatives for contrastive training, found with an STR-packed R-tree.

For an anchor and one of its positives, a hard negative is a row of another
label whose inner product with the anchor lies in a window below the positive's:
close enough to teach something, not so close that its label is in doubt.

Vectors are packed by Sort-Tile-Recursive: Spark sorts all rows by their first
component, and every run of them is tiled by the next ones, so neighbouring rows
make small leaves. A leaf's bounding box limits each component, and with them the
inner product with any anchor. A search opens boxes in the order of their upper
limits and passes over those that lie outside its window or strictly below the
worst score it still keeps.

Anchors are searched for in blocks of bounded size, each sent to all tasks. A
task reads its packed rows a tree at a time and carries the best matches from one
tree to the next.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import fresh_path, materialize

# Values held at once per task: those of one tree, and those of one block of questions.
TREE_VALUES = 1 << 20
BLOCK_VALUES = 1 << 19
LEAF_ROWS = 256
_MATCH = "anchor_id long, positive_id long, other_id long, score long"


class BoxTree:
    """Bounding boxes over ``points``, whose leaves begin at ``starts``.

    ``levels[0]`` bounds the leaves, and every box of a higher level bounds
    ``fanout`` boxes of the one below.
    """

    def __init__(self, points: np.ndarray, starts: np.ndarray, fanout: int = 8):
        self.points, self.fanout = points, fanout
        self.edges = np.append(starts, len(points))
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        self.levels = [(low, high)]
        while len(low) > 1:
            at = np.arange(0, len(low), fanout)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))

    def limits(self, level: int, boxes: slice, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest inner product of each vector with any point of each box."""
        low, high = (side[boxes].T for side in self.levels[level])
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return up @ low + down @ high, up @ high + down @ low


class Questions:
    """Anchors with the window of scores wanted, and the ``k`` best matches found for each."""

    def __init__(self, table: pa.Table, k: int, same_label: bool):
        self.anchor, self.positive = table["anchor_id"], table["positive_id"]
        self.ids, self.labels = self.anchor.to_numpy(), table["label"].to_numpy()
        self.low, self.high = table["low"].to_numpy(), table["high"].to_numpy()
        self.vectors, self.same_label = matrix(table["codes"]), same_label
        self.scores = np.full((len(table), k), -np.inf)
        self.found = np.zeros((len(table), k), np.int64)

    def search(self, tree: BoxTree, ids: np.ndarray, labels: np.ndarray) -> None:
        """Take in the matches among the rows of ``tree``, best boxes first.

        All questions search at once; those that open the same box next share the work.
        """
        queues = [[(-np.inf, len(tree.levels) - 1, 0)] for _ in self.ids]
        waiting = range(len(queues))
        while waiting:
            opened = defaultdict(list)
            for q, worst in zip(waiting, self.scores[waiting, -1].tolist()):
                # Equal to the worst still counts: a smaller id wins a tie.
                if queues[q] and -queues[q][0][0] >= worst:
                    opened[heapq.heappop(queues[q])[1:]].append(q)
            waiting = [q for some in opened.values() for q in some]
            for (level, box), some in opened.items():
                if level:
                    self._push(tree, level - 1, box, np.array(some), queues)
                else:
                    rows = slice(*tree.edges[box:box + 2])
                    self._take(np.array(some), tree.points[rows], ids[rows], labels[rows])

    def _push(self, tree: BoxTree, level: int, box: int, some: np.ndarray, queues: list) -> None:
        first = box * tree.fanout
        least, most = tree.limits(level, slice(first, first + tree.fanout), self.vectors[some])
        useful = (most >= self.low[some, None]) & (least <= self.high[some, None])
        for i, j in zip(*np.nonzero(useful & (most >= self.scores[some, -1:]))):
            heapq.heappush(queues[some[i]], (-most[i, j], level, first + int(j)))

    def _take(self, some: np.ndarray, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        scores, k = self.vectors[some] @ points.T, self.scores.shape[1]
        fits = (labels == self.labels[some, None]) == self.same_label
        fits &= (scores >= self.low[some, None]) & (scores <= self.high[some, None]) & (ids != self.ids[some, None])
        scores[~fits] = -np.inf
        enough = self.scores[some, -1]
        if len(points) > k:
            enough = np.maximum(enough, np.partition(scores, -k, axis=1)[:, -k])
        at, row = np.nonzero((scores >= enough[:, None]) & fits)
        changed = np.unique(at)
        some, at = some[changed], np.searchsorted(changed, at)
        # Old and new matches of each question, best first; the first k stay.
        owner = np.concatenate([np.repeat(np.arange(len(some)), k), at])
        score = np.concatenate([self.scores[some].ravel(), scores[changed[at], row]])
        match = np.concatenate([self.found[some].ravel(), ids[row]])
        order = np.lexsort((match, -score, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        order, place = order[place < k], place[place < k]
        self.scores[some[owner[order]], place] = score[order]
        self.found[some[owner[order]], place] = match[order]

    def matches(self) -> pa.RecordBatch:
        q, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [self.anchor.take(pa.array(q)).combine_chunks(), self.positive.take(pa.array(q)).combine_chunks(),
             pa.array(self.found[q, place]), pa.array(self.scores[q, place].astype(np.int64))],
            ["anchor_id", "positive_id", "other_id", "score"])


def matrix(codes: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    values = codes.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(codes), -1 if len(codes) else 0).astype(float)


def tile(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Leaves of at most ``leaf_rows`` rows each, by Sort-Tile-Recursive.

    ``points`` are one slab of the first component, so tiling starts at the second.
    """
    def cut(rows: np.ndarray, at: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf_rows)
        if leaves > 1 and at < points.shape[1]:
            rows = rows[np.argsort(points[rows, at], kind="stable")]
            slabs = math.ceil(round(leaves ** (1 / (points.shape[1] - at)), 9))
            size = -(-leaves // slabs) * leaf_rows
            return [leaf for i in range(0, len(rows), size) for leaf in cut(rows[i:i + size], at + 1)]
        return [rows[i:i + leaf_rows] for i in range(0, len(rows), leaf_rows)]

    return cut(np.arange(len(points)), 1)


def _runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` again, ``rows`` at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            table = pa.Table.from_batches(held)
            for at in range(0, n - n % rows, rows):
                yield table.slice(at, rows)
            held, n = table.slice(n - n % rows).to_batches(), n % rows
    if n:
        yield pa.Table.from_batches(held)


def pack(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> tuple[DataFrame, int]:
    """``vectors(vec_id, embedding, label)`` as whole numbers in packing order, and their width.

    The stored rows are ``vec_id, label, anchor, codes, leaf``; a new value of
    ``leaf`` begins a leaf. See ``hard_negatives`` for the rows that take part.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
                     .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                             F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    width = max(usable.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    # Keeps 100 times any score exact in a double: components up to about 2,900 for 64 of them.
    most = math.isqrt((1 << 45) // width)
    code = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(most)), F.lit(-most)).cast("int")
    padded = F.concat(F.transform("embedding", code), F.array_repeat(F.lit(0), width - F.size("embedding")))
    row = F.struct("label", padded.alias("codes"), "anchor")
    rows = usable.groupBy("vec_id").agg(F.min(row).alias("r")).select("vec_id", "r.*")

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf = 0
        for slab in _runs(batches, max(TREE_VALUES // width, 1)):
            leaves = tile(matrix(slab["codes"]))
            numbers = np.repeat(np.arange(leaf, leaf + len(leaves)), [len(rows) for rows in leaves])
            leaf += len(leaves)
            yield from (slab.take(pa.array(np.concatenate(leaves)))
                            .append_column("leaf", pa.array(numbers)).combine_chunks().to_batches())

    packed = rows.orderBy(F.col("codes")[0], "vec_id").mapInArrow(
        tiled, "vec_id long, label long, codes array<int>, anchor boolean, leaf long")
    return materialize(packed, "packed-vectors"), width


def best_matches(packed: DataFrame, width: int, questions: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each of ``questions``: ``anchor_id, positive_id, other_id, score, rank``.

    A question has ``anchor_id, positive_id, label, codes`` and the scores wanted
    from ``low`` to ``high``; with ``same_label`` matches share its label, else none
    does. Higher scores come first, then smaller ids; the anchor itself never matches.
    """
    spark = packed.sparkSession
    questions = materialize(questions, "questions")
    out = fresh_path(spark, "matches")
    blocks = max(-(-questions.count() * width // BLOCK_VALUES), 1)
    block = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks))
    for number in range(blocks):
        asked = spark.sparkContext.broadcast(questions.where(block == number).toArrow())

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Questions(asked.value, k, same_label)
            for run in _runs(batches, max(TREE_VALUES // width, 1)):
                leaf = run["leaf"].to_numpy()
                tree = BoxTree(matrix(run["codes"]), np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1])))
                best.search(tree, run["vec_id"].to_numpy(), run["label"].to_numpy())
            yield best.matches()

        found = packed.select("vec_id", "label", "codes", "leaf").mapInArrow(find, _MATCH)
        found.write.parquet(f"{out}/block={number}")
        asked.unpersist()
    matches = spark.read.schema(_MATCH).parquet(f"{out}/block=*")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   from_percent: int = 30, to_percent: int = 90, scale: int = 256) -> DataFrame:
    """Negatives for every anchor and positive: ``anchor_id, positive_id, rank, negative_id`` and both scores.

    Components ``x`` count as ``floor(scale * x)``, so all scores are exact whole
    numbers. An anchor's positives are the ``positives`` best other rows of its label;
    the negatives of each are the ``negatives`` best rows of other labels that score
    from ``from_percent`` to ``to_percent`` of what the positive does. Ties go to the
    smaller ``vec_id``. A positive with a score below zero has an empty window.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part. Of rows with one id, the one with the smallest label and
    components counts. Shorter vectors are filled up with zeros. An empty table gives
    an empty result, and other columns are ignored.
    """
    packed, width = pack(vectors, is_anchor, scale)
    anchors = packed.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "codes")
    bound = lambda value: F.lit(float(value))
    near = best_matches(packed, width, anchors.select("*", F.lit(None).cast("long").alias("positive_id"),
                                                      bound("-inf").alias("low"), bound("inf").alias("high")),
                        positives, same_label=True)
    pairs = materialize(near.select("anchor_id", F.col("other_id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), "positives")
    share = lambda percent: F.col("positive_score") * percent / 100
    asked = anchors.join(pairs, "anchor_id").select(
        "anchor_id", "positive_id", "label", "codes", F.ceil(share(from_percent)).cast("double").alias("low"),
        F.floor(share(to_percent)).cast("double").alias("high"))
    found = best_matches(packed, width, asked, negatives, same_label=False)
    return (found.join(pairs, ["anchor_id", "positive_id"])
                 .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                         F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
