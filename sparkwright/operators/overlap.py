"""For every set, the sets that overlap most with it, counted in blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.relational import top_k_per_group
from sparkwright.session import materialize

BLOCK_MEMBERS = 8_000_000  # members of the sets of one block, about
BLOCK_SETS = 32_768
MIN_BLOCKS = 4  # so that small tables keep several tasks busy

CELLS = 4_000_000  # pairs of sets counted at once in a task


def top_overlaps(rows: DataFrame, item: str, member: str, k: int) -> DataFrame:
    """``item, similar_id, n_common, similarity, rank``: the ``k`` sets most similar to each (Jaccard).

    ``rows`` holds each pair of a set's id ``item`` and a ``member`` once. Sets without a
    common member don't meet; ties go to the lower id. Sets are dealt over blocks and
    every two blocks are compared in one task, so members of very many sets cost no more
    than others, and memory doesn't grow with the table.
    """
    sets = materialize(rows.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("id")).agg(
        F.count(F.lit(1)).alias("size"), F.collect_list(member).alias("members")), "sets")
    n_sets, n_members = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = max(MIN_BLOCKS, -(-n_members // BLOCK_MEMBERS), -(-n_sets // BLOCK_SETS))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # New names for the columns, since both sides come from one table.
    columns = lambda: [F.col(c).alias(c) for c in sets.columns]
    side = lambda a, b: sets.select(*columns(), own.alias(a), every.alias(b)).groupBy("left_block", "right_block")
    kind = dict(sets.dtypes)["id"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return closest(left, right, k)

    found = side("left_block", "right_block").cogroup(side("right_block", "left_block")).applyInArrow(
        compare, f"id {kind}, similar_id {kind}, n_common long, similarity double")
    best = top_k_per_group(found, ["id"], [F.desc("similarity"), F.asc("similar_id")], k, spread_by=["similar_id"])
    return best.withColumnRenamed("id", item)


def closest(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` sets of ``right`` most similar to each set of ``left``; both are ``id, size, members``."""
    right = right.sort_by("id")
    width = max(1, len(right))
    everyone, code = np.unique(_flat(right), return_inverse=True)
    order = np.argsort(code, kind="stable")
    columns = np.repeat(np.arange(len(right)), _lengths(right))[order]
    degree = np.bincount(code, minlength=len(everyone))
    first = np.cumsum(degree) - degree
    # Members of many sets are counted by a matrix product, the others pair by pair.
    busy = np.flatnonzero(degree > width // 16)
    busy = busy[np.argsort(-degree[busy])][:8 * min(CELLS // width, width)]
    place = np.full(len(everyone) + 1, -1)
    place[busy] = np.arange(len(busy))
    holds = np.zeros((len(busy), width), np.float32)
    for at, b in enumerate(busy):
        holds[at, columns[first[b]:first[b] + degree[b]]] = 1

    sizes, ids = right["size"].to_numpy(), right["id"]
    found = []
    step = max(1, CELLS // width)
    for start in range(0, len(left) if len(right) else 0, step):
        part = left.slice(start, step)
        members = _flat(part)
        row = np.repeat(np.arange(len(part)), _lengths(part))
        at = np.searchsorted(everyone, members)
        known = at < len(everyone)
        known[known] = everyone[at[known]] == members[known]
        row, at = row[known], at[known]
        dense = place[at] >= 0
        has = np.zeros((len(part), len(busy)), np.float32)
        has[row[dense], place[at[dense]]] = 1
        common = (has @ holds).astype(np.float64)
        _count_pairs(common, row[~dense], first[at[~dense]], degree[at[~dense]], columns)

        similarity = common / (part["size"].to_numpy()[:, None] + sizes - common)
        least = np.partition(similarity, -k - 1, axis=1)[:, -k - 1] if width > k + 1 else np.zeros(len(part))
        r, c = np.nonzero((similarity >= least[:, None]) & (common > 0))
        own, other = part["id"].take(pa.array(r)), ids.take(pa.array(c))
        differs = pc.not_equal(own, other).to_numpy()
        r, c = r[differs], c[differs]
        best = np.lexsort((c, -similarity[r, c], r))
        r, c = r[best], c[best]
        kept = np.arange(len(r)) - np.searchsorted(r, r) < k
        r, c = r[kept], c[kept]
        found.append(pa.table([part["id"].take(pa.array(r)), ids.take(pa.array(c)),
                               pa.array(common[r, c].astype(np.int64)), pa.array(similarity[r, c])],
                              ["id", "similar_id", "n_common", "similarity"]))
    return pa.concat_tables(found) if found else pa.table(
        [left["id"].slice(0, 0), right["id"].slice(0, 0), pa.array([], pa.int64()), pa.array([], pa.float64())],
        ["id", "similar_id", "n_common", "similarity"])


def _flat(sets: pa.Table) -> np.ndarray:
    return pc.list_flatten(sets["members"]).to_numpy()


def _lengths(sets: pa.Table) -> np.ndarray:
    return pc.list_value_length(sets["members"]).to_numpy()


def _count_pairs(common: np.ndarray, row: np.ndarray, first: np.ndarray, degree: np.ndarray, columns: np.ndarray) -> None:
    """Add 1 to ``common`` for each row and each of the ``degree`` columns from ``first`` on."""
    ends = np.cumsum(degree)
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, 2 * CELLS))
    for a, b in zip(cuts, [*cuts[1:], len(row)]):
        n = degree[a:b]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        cell = np.repeat(row[a:b] * common.shape[1], n) + columns[np.repeat(first[a:b], n) + within]
        common += np.bincount(cell, minlength=common.size).reshape(common.shape)
